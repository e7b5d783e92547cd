"""Find near-duplicate documents with DartMinHash signatures.

A document is the set of its runs of five words. Hashed darts are thrown at a plane
of weight by time for every element; a document is hit by the darts that land inside
its elements' weights. Each dart names one coordinate of the signature, and the
earliest dart of a coordinate is kept. Two documents agree in a coordinate with the
probability of their (weighted) Jaccard similarity, and a signature takes only a few
darts per element however long the document is.

Signatures are cut into bands. Documents that share a band are compared by the exact
similarity of their sets, and linked documents form groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.batches import map_texts
from feedwarden.llm.links import rows_in, rows_not_in, similar_groups, sketches
from feedwarden.sources.tables import read_table
from feedwarden.storage import materialize

WORDS = 5  # words in an element
SIMILAR = 0.8
BANDS, ROWS = 20, 6  # a pair at 0.8 shares a band with probability 0.997
_FIRST = -12  # darts are thrown in time spans ending at 2**-12, 2**-11, ..., 1, 2, 3, ...

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct numbers of ``x``, which is not empty; faster than np.unique on short arrays."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])]


class Powers:
    """Powers of the hash base and of its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            self.up = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE)), dtype=np.uint64)
            self.down = np.cumprod(np.append(np.uint64(1), np.full(n, inverse)), dtype=np.uint64)
        return self.up, self.down


def elements(texts: list[str], powers: Powers) -> list[np.ndarray]:
    """The distinct elements of each text, as sorted 64-bit hashes.

    Words are separated by ASCII white space. A text of fewer than five words has one
    element, all its words; a text without words has none.
    """
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    up, down = powers.upto(len(data) + WORDS + 1)
    # The hash of any stretch of bytes is a difference of two running sums.
    total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)))
    blank = np.concatenate(([True], _SPACE[data]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edges[::2], edges[1::2]
    word = mix((total[end] - total[start]) * down[start])
    sizes = np.array([len(r) + 1 for r in raw])
    bounds = np.searchsorted(start, np.concatenate(([0], np.cumsum(sizes))))
    padded = np.append(word, np.zeros(WORDS, np.uint64))
    full = sum((padded[i : i + len(word)] * up[i + 1] for i in range(WORDS)), np.zeros(len(word), np.uint64))
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= WORDS:
            found.append(distinct(mix(full[a : b - WORDS + 1])))
        else:
            found.append(mix(np.sum(word[a:b] * up[1 : b - a + 1], keepdims=True)) if b > a else word[:0])
    return found


def signatures(sets: list[np.ndarray], size: int, weights: list[np.ndarray] | None = None) -> np.ndarray:
    """A DartMinHash signature of ``size`` numbers for each set of hashed elements.

    ``weights`` gives each element a weight (1 by default). Sets without weight get zeros.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate([*sets, np.zeros(0, np.uint64)])
    weight = np.ones(len(element)) if weights is None else np.concatenate(weights)
    # The plane is thrown at in strips of weight 1; an element covers its last strip in part.
    strips = np.ceil(weight).astype(np.int64)
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    owner, element, part = (np.repeat(x, strips) for x in (owner, element, weight))
    part = np.minimum(part - strip, 1.0)
    element = mix(element + strip.astype(np.uint64) * _BASE)

    result = np.zeros(len(sets) * size, np.uint64)
    empty = np.ones(len(result), bool)
    span = 0
    while len(owner):
        upto = 2.0 ** (_FIRST + span) if span <= -_FIRST else span + _FIRST + 1.0
        since = 0.0 if span == 0 else 2.0 ** (_FIRST + span - 1) if span <= -_FIRST else upto - 1.0
        cell = mix(element ^ mix(np.uint64([span + 1])))
        # Number of darts in the cell: Poisson with mean upto - since, from the cell's hash.
        chance = (cell >> np.uint64(11)) * 2.0**-53
        term = reached = np.exp(since - upto)
        count = np.zeros(len(cell), np.int64)
        k = 0
        while (more := chance >= reached).any() and k < 20:
            count += more
            k += 1
            term *= (upto - since) / k
            reached += term
        hit = np.repeat(np.flatnonzero(count), count[count > 0])
        if len(hit):
            n = count[count > 0]
            number = np.arange(len(hit)) - np.repeat(np.cumsum(n) - n, n)
            dart = mix(cell[hit] + (number.astype(np.uint64) + np.uint64(1)) * _BASE)
            place = mix(dart ^ _BASE)
            inside = (place >> np.uint64(40)) * 2.0**-24 < part[hit]
            dart, place, hit = dart[inside], place[inside], hit[inside]
            slot = owner[hit] * size + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            still = empty[slot]
            dart, slot = dart[still], slot[still]
            # Within a span a dart's own hash is its time: the least one is the earliest.
            order = np.argsort(dart)[::-1]
            result[slot[order]] = dart[order]
            empty[slot] = False
        open_sets = empty.reshape(-1, size).any(1)
        keep = open_sets[owner]
        owner, element, part = owner[keep], element[keep], part[keep]
        span += 1
    return result.reshape(-1, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ``ROWS`` coordinates."""
    bands = signature.reshape(len(signature), -1, ROWS)
    turns = mix(np.arange(1, ROWS + 1, dtype=np.uint64))
    number = mix(np.arange(101, 101 + bands.shape[1], dtype=np.uint64))
    return mix((bands * turns).sum(2, dtype=np.uint64) ^ number).view(np.int64)


def near_duplicate_groups(docs: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """The group of every document: ``doc_id``, ``group_id``, ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of five-word
    runs is at least ``threshold``; groups are what links connect. ``group_id`` is the
    least ``doc_id`` of the group and ``kept`` marks that document. Null texts are
    empty, and texts without words are copies of each other. Rows that repeat a
    ``doc_id`` count as one document; rows without one are left out.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")

    def start():
        powers = Powers()

        def sign(values: list[str]) -> list[pa.Array]:
            sets = elements(values, powers)
            signature = signatures(sets, BANDS * ROWS)
            digest = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(band_keys(signature).ravel()))
            return [pa.array(digest, pa.int64()), keys, pa.array(sketches(signature))]

        return sign

    signed = materialize(map_texts(texts, "text", start, "digest bigint, keys array<bigint>, sketch bigint", limit=500_000), "signatures")
    # Documents with equal sets are one node, so copies cost nothing from here on.
    nodes = signed.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = materialize(nodes, "distinct-documents")
    keyed = signed.join(nodes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    keyed = keyed.select(F.col("doc_id").alias("node"), "keys", "sketch").where("digest <> 0")

    def fetch(named: DataFrame) -> DataFrame:
        def begin():
            powers = Powers()
            return lambda values: [pa.array([s.view(np.int64) for s in elements(values, powers)], pa.list_(pa.int64()))]

        wanted = rows_in(texts.select(F.col("doc_id").alias("node"), "text"), named, "node")
        return map_texts(wanted, "text", begin, "elements array<bigint>", limit=500_000).dropDuplicates(["node"])

    def check(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.where(common >= threshold * (F.size("of_a") + F.size("of_b") - common))

    found = similar_groups(keyed, fetch, check, list, threshold)
    groups = nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("group_id"))
    members = signed.select("doc_id", "digest").join(groups, "digest")
    per_document = members.groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return per_document.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; rows without an id stay.

    Of rows that repeat a ``doc_id``, one stays.
    """
    groups = near_duplicate_groups(docs)
    dropped = materialize(groups.where("not kept").select("doc_id"), "dropped-documents")
    kept = rows_not_in(docs, dropped, "doc_id")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = materialize(repeated, "repeated-ids")
    once = rows_in(kept, repeated, "doc_id").dropDuplicates(["doc_id"])
    return rows_not_in(kept, repeated, "doc_id").unionByName(once)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, one document of each group kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
