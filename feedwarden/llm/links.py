"""Group similar items from shared signature keys: candidates, checks, union-find."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedwarden.storage import materialize

PORTION = 1_500  # members of one key that are compared at once with another portion
PORTION_SIZE = 1_000_000  # elements or characters of such a portion
RARE = 32  # members up to which an element's pairs are counted one by one
SKETCH_PORTION = 20_000  # members of one key whose sketches are compared at once with another portion
# Sketches are 64 bits, one from each of 64 MinHash coordinates. Of two items at similarity 0.8 they
# differ in 6.4 bits on average, and in more than this many with a probability of about 0.0007.
SKETCH_BITS = 14
BUNDLE = 500  # members of small groups that are compared in one go
FILTER_BITS = 27  # a membership filter has at most two million words, whatever it holds


def likely_in(df: DataFrame, keys: DataFrame, key: str, name: str = "_likely") -> DataFrame:
    """Add ``name``: false only where ``key`` certainly is not among ``keys``.

    The filter is a bitmap of fixed size over hashed keys, kept as words of 64 bits, so
    it can always be broadcast. It spares the rows it rules out a shuffle; the more keys
    it holds, the fewer rows it rules out, but a real join after it keeps the result exact.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << FILTER_BITS))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(63).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    joined = df.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    is_set = F.getbit("_bits", bit) == 1
    return joined.withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_word", "_bits")


def rows_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``keys`` (a table of distinct keys)."""
    return likely_in(df, keys, key).where("_likely").drop("_likely").join(keys, key, "left_semi")


def rows_not_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is null or not among ``keys``."""
    marked = likely_in(df, keys, key)
    doubtful = marked.where("_likely").join(keys, key, "left_anti")
    return marked.where("not _likely").unionByName(doubtful).drop("_likely")


def sketches(signature: np.ndarray) -> np.ndarray:
    """One bit from each of the first 64 coordinates of every signature, as one number."""
    bits = np.packbits((signature[:, :64] & 1).astype(bool), axis=1, bitorder="little")
    return bits.view(np.int64)[:, 0]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): ``node`` and ``component``, its least node.

    Distributed union-find: each round links every node to the least node it has
    heard of (union) and replaces a link by the link of its target (find), until
    every tree is a star. A node with many links is reduced on the map side first.
    Nodes are numbers; nodes without an edge to another node are not in the result.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = materialize(links, "links")
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        raised = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = raised.groupBy("u").agg(F.min("v").alias("m"))
        lowered = raised.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        links = materialize(lowered.distinct(), "links")
        nodes = links.groupBy("u").agg(F.count("*").alias("n"))
        unfinished = nodes.where("n > 1").select("u").unionByName(
            nodes.join(links.select(F.col("v").alias("u")).distinct(), "u", "left_semi").select("u")
        )
        if unfinished.isEmpty():
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def similar_groups(
    keyed: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    check: Callable[[DataFrame], DataFrame],
    as_sets: Callable[[list], list[np.ndarray]],
    threshold: float,
) -> DataFrame:
    """Components of items that share a key and pass ``check``: ``node``, ``component``.

    ``keyed`` has ``node`` (a number), ``keys`` (an array of numbers) and ``sketch`` (see
    ``SKETCH_BITS``). ``fetch`` takes a table of ``node`` and returns the ``content`` to compare; ``check`` takes
    pairs (a, b) with their contents (of_a, of_b) and returns the similar ones. ``as_sets``
    turns contents into arrays of distinct numbers, whose Jaccard similarity has to reach
    ``threshold``.

    First, every member of a key is compared with one leader, the member that shares most
    keys with others and so tends to be the original of its copies. Where a key still
    spans several components, its members in different components are compared, inside
    tasks of bounded size that return only the pairs needed to connect them. Items that
    merely happen to share a key are told apart by their sketches, so contents are
    only fetched for items that have a likely partner.
    """
    flat = keyed.select("node", "sketch", F.explode("keys").alias("key"))
    # Short hashes of the nodes are enough to see that a key has several.
    short = F.hash("node")
    shared = flat.groupBy("key").agg(F.min(short).alias("lo"), F.max(short).alias("hi")).where("lo < hi").select("key")
    shared = materialize(shared, "shared-keys")
    members = materialize(rows_in(flat, shared, "key").distinct(), "key-members")

    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    ties = members.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("ties"))
    leaders = members.join(ties, "node").groupBy("key").agg(
        F.max_by(F.struct("node", "sketch"), F.struct(F.col("ties"), -F.col("node"))).alias("leader")
    )
    likely = F.bit_count(F.col("sketch").bitwiseXOR(F.col("leader.sketch"))) <= SKETCH_BITS
    pairs = members.join(leaders, "key").where((F.col("node") != F.col("leader.node")) & likely)
    pairs = pairs.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
    pairs = materialize(pairs.distinct(), "likely-pairs")
    named = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    contents = materialize(fetch(named), "contents")
    both = pairs.join(contents.toDF("a", "of_a"), "a").join(contents.toDF("b", "of_b"), "b")
    links = materialize(check(both).select("a", "b"), "links")

    found = components(links)
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialize(placed, "placed-members")
    # Two members have met already, and keys with the same members need only one of them.
    spread = placed.groupBy("key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")
    )
    several = spread.where("lo < hi and n > 2").groupBy("n", "who").agg(F.min("key").alias("key")).select("key")
    still = materialize(with_likely_partner(placed.join(several, "key")), "open-members")
    contents = fetch(still.select("node").distinct()).toDF("of", "content")
    still = still.join(contents, F.col("node") == F.col("of")).drop("of")
    more = materialize(connecting_pairs(materialize(still, "open-contents"), as_sets, threshold), "links")
    if more.isEmpty():
        return found
    return components(links.unionByName(more))


def in_portions(members: DataFrame, portions: Column) -> DataFrame:
    """``members`` behind the ``work`` they take part in: every two portions of a key meet in one piece.

    ``portions`` is an aggregate that says into how many portions a key's members are dealt.
    """
    dealt = members.join(members.groupBy("key").agg(F.ceil(portions).cast("int").alias("portions")), "key")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("portions")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    work = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(work.alias("work"), *members.columns).repartition("work").sortWithinPartitions("work")


def with_likely_partner(members: DataFrame) -> DataFrame:
    """The ``members`` (key, node, component, sketch) whose sketch is close to one of another component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, node, component, sketch in grouped(batches):
            label, bits = np.array(component), np.array(sketch)
            near = np.zeros(len(node), bool)
            step = max(1, 4_000_000 // len(node))
            for start in range(0, len(node), step):
                part = slice(start, start + step)
                close = np.bitwise_count(bits[part, None] ^ bits) <= SKETCH_BITS
                near[part] = (close & (label[part, None] != label)).any(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(c)[near], pa.int64()) for c in (key, node, component)], names=["key", "node", "component"]
            )

    dealt = in_portions(members.select("key", "node", "component", "sketch"), F.count("*") / SKETCH_PORTION)
    return dealt.mapInArrow(run, "key bigint, node bigint, component bigint").distinct()


def connecting_pairs(members: DataFrame, as_sets: Callable[[list], list[np.ndarray]], threshold: float) -> DataFrame:
    """Similar pairs (a, b) that connect the components of each key's ``members``.

    ``members`` has ``key``, ``node``, ``component`` and ``content``. A key with many or
    large members is dealt out in portions, two of which meet at a time.
    """
    size = F.size("content") if isinstance(members.schema["content"].dataType, ArrayType) else F.length("content")
    portions = F.greatest(F.count("*") / PORTION, F.sum(size) / PORTION_SIZE, F.lit(1))
    dealt = in_portions(members.select("key", "node", "component", "content"), portions).drop("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, node, in_component, held in bundles(grouped(batches)):
            label = np.unique(in_component, return_inverse=True)[1]
            # Elements are told apart by group, so members of different groups share none.
            turn = np.random.default_rng(0).integers(0, 1 << 63, group[-1] + 1, np.uint64)
            sets = [s.astype(np.uint64) ^ turn[g] for s, g in zip(as_sets(held), group, strict=True)]
            i, j = similar_pairs(sets, threshold, label)
            at = spanning(label[i], label[j])
            a, b = node[i[at]], node[j[at]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def similar_pairs(sets: list[np.ndarray], threshold: float, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets with different labels whose Jaccard similarity reaches ``threshold``."""
    n = len(sets)
    size = np.array([len(s) for s in sets], np.float32)
    element, owner = np.concatenate(sets), np.repeat(np.arange(n), size.astype(int))
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    _, place, count = np.unique(element, return_inverse=True, return_counts=True)
    common = np.zeros((n, n), np.float32)
    rare = count[place] <= RARE
    few, of = element[rare], owner[rare]
    for gap in range(1, RARE):
        same = few[gap:] == few[:-gap]
        if not same.any():
            break
        np.add.at(common.reshape(-1), of[:-gap][same] * n + of[gap:][same], np.float32(1))
    # Elements of many sets: the products of their columns count the common ones.
    column = (np.cumsum(count > RARE) - 1)[place[~rare]]
    of = owner[~rare]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        lo, hi = np.searchsorted(column, [start, start + 1024])
        has = np.zeros((n, 1024), np.float32)
        has[of[lo:hi], column[lo:hi] - start] = 1
        common += has @ has.T
    alike = common * (1 + threshold) >= threshold * (size[:, None] + size) - 1e-3
    alike &= label[:, None] != label
    return np.nonzero(np.triu(alike, 1))


def spanning(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions of edges (a, b) that suffice to connect what all edges connect."""
    top = int(max(a.max(initial=0), b.max(initial=0))) + 1
    first = np.unique(np.minimum(a, b) * top + np.maximum(a, b), return_index=True)[1]
    root, kept = list(range(top)), []
    for at, x, y in zip(first.tolist(), a[first].tolist(), b[first].tolist(), strict=True):
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[x] = y
            kept.append(at)
    return kept


def bundles(groups: Iterator[list[list]]) -> Iterator[tuple[list, np.ndarray, np.ndarray, list]]:
    """Members with their group's number, several small groups at a time.

    Groups within one component are left out. The number of common elements is worked
    out for all members of a bundle at once, which for small groups costs far less than
    one by one.
    """
    number, group, nodes, components, contents, size = 0, [], [], [], [], 0
    for node, component, content in groups:
        if min(component) == max(component):
            continue
        own_size = sum(map(len, content))
        if group and (len(node) > RARE or len(group) + len(node) > BUNDLE or size + own_size > PORTION_SIZE):
            yield group, np.array(nodes), np.array(components), contents
            number, group, nodes, components, contents, size = 0, [], [], [], [], 0
        group += [number] * len(node)
        nodes += node
        components += component
        contents += content
        size += own_size
        number += 1
    if group:
        yield group, np.array(nodes), np.array(components), contents


def values_of(column: pa.Array) -> list:
    """The values of a column; lists of numbers come as NumPy arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    flat, at = column.values.to_numpy(), column.offsets.to_numpy().tolist()
    return [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The rows of each value of the first column, which arrive one after another, as lists by column."""
    current, held = None, None
    for batch in batches:
        columns = [values_of(c) for c in batch.columns]
        keys = columns[0]
        start = 0
        while start < len(keys):
            end = bisect_right(keys, keys[start], start) if keys[start] != keys[-1] else len(keys)
            part = [c[start:end] for c in columns[1:]]
            if held is not None and keys[start] == current:
                held = [x + y for x, y in zip(held, part, strict=True)]
            else:
                if held is not None:
                    yield held
                current, held = keys[start], part
            start = end
    if held is not None:
        yield held
