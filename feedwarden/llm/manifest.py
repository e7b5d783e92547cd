"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Documents of one language form a tree, ordered by id: every eight digests in a row are
hashed into their parent, level by level, until one is left. The digests of all languages
form one more tree in the same way. Its root stands for the whole dataset.

A parent keeps a copy of its hash state before each child. To find the root that a changed document
would give, its parent's matching state is resumed with the new digest and the siblings to the
right only, and so on upwards.

Trees are cut into blocks of a fixed number of neighbouring nodes, so that a task holds one block
at a time, however many documents a language has. Only the tops of blocks take part in the
levels above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedwarden.functions.joins import bounded_broadcast
from feedwarden.functions.numbering import number_rows
from feedwarden.llm.links import grouped
from feedwarden.storage import materialize

FAN_OUT = 8
BLOCK_LEVELS = 4  # levels of a tree that one task holds at once, above 4,096 nodes
HEX = 64  # characters of a digest


def fields_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its size in bytes, a colon and its text, or ``-`` if null."""

    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def document_digest(text: Column | None = None) -> Column:
    """Digest of a document's columns, optionally with another text in place of its own."""
    own = F.col("text") if text is None else text
    return fields_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), own])


class Parent:
    """A node with the hash state before each of its children."""

    def __init__(self, children: list[bytes]):
        self.children = b"".join(children)
        self.states = []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def before(self, slot: int) -> bytes:
        return self.children[: slot * HEX]

    def after(self, slot: int) -> bytes:
        return self.children[(slot + 1) * HEX :]

    def fold(self, slot: int, digest: bytes) -> bytes:
        """This node's digest if the child in ``slot`` were ``digest``."""
        state = self.states[slot].copy()
        state.update(digest)
        state.update(self.after(slot))
        return state.hexdigest().encode()


class Block:
    """Neighbouring nodes of a tree with their parents up to the block's top."""

    def __init__(self, number: int, digests: list[str], levels: int):
        nodes = [d.encode() for d in digests]
        self.levels: list[list[Parent]] = []
        # A later block stands beside a full first one, so it has as many levels, however short it is.
        while len(nodes) > 1 or (number and len(self.levels) < levels):
            parents = [Parent(nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
            self.levels.append(parents)
            nodes = [p.digest for p in parents]
        self.top = nodes[0]

    def way_up(self, at: int) -> Iterator[tuple[Parent, int]]:
        """The parents above node ``at``, each with the slot that leads down to it."""
        for parents in self.levels:
            at, slot = divmod(at, FAN_OUT)
            yield parents[at], slot


class Above:
    """The parents above a block, each with the one hash state that the block needs.

    ``path`` has one line for each parent, from the lowest up: the digests of its children,
    with ``*`` in place of the one that leads down to the block.
    """

    def __init__(self, path: str):
        lines = [line.encode().split(b"*") for line in path.splitlines()]
        self.steps = [(sha256(before), after) for before, after in lines]
        self.siblings = b"".join(before + after for before, after in lines)

    def fold(self, digest: bytes) -> bytes:
        for state, after in self.steps:
            resumed = state.copy()
            resumed.update(digest)
            resumed.update(after)
            digest = resumed.hexdigest().encode()
        return digest


def in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes behind their ``block``, all of one block in a row in one task and ordered by ``at``.

    A row without a digest comes first of its place.
    """
    block = F.concat(F.floor(F.col("at") / FAN_OUT**levels).cast("string"), F.lit("/"), F.col("tree"))
    named = nodes.select(block.alias("block"), *nodes.columns)
    return named.repartition("block").sortWithinPartitions("block", "at", F.col("digest").isNotNull())


def block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of each block as a node of the next tree: ``tree``, ``at``, ``digest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees, places, digests in grouped(batches):
            number = places[0] // FAN_OUT**levels
            yield pa.RecordBatch.from_pylist([{"tree": trees[0], "at": number, "digest": Block(number, digests, levels).top.decode()}])

    full = in_blocks(nodes.select("tree", "at", "digest"), levels).select("block", "tree", "at", "digest")
    return full.mapInArrow(run, "tree string, at bigint, digest string")


def above_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """What lies above each block of ``nodes``: ``tree``, ``at`` (the block), ``path``, ``root``."""
    tops = materialize(block_tops(nodes, levels), "block-tops")
    if tops.where("at > 0").isEmpty():
        return tops.select("tree", "at", F.lit("").alias("path"), F.col("digest").alias("root"))
    return paths(tops, above_blocks(tops, levels), levels)


def with_headers(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` in blocks; before each block comes a row without a digest that says what lies above it."""
    header = above.withColumn("at", F.col("at") * FAN_OUT**levels)
    return in_blocks(nodes.unionByName(header, allowMissingColumns=True), levels)


def paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The siblings of every node up to its tree's root: ``tree``, ``at``, ``path`` (see ``Above``), ``root``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees, places, digests, upper, roots in grouped(batches):
            first = places[0]
            block = Block(first // FAN_OUT**levels, digests[1:], levels)
            rows = []
            for place in places[1:]:
                own = b"".join(p.before(s) + b"*" + p.after(s) + b"\n" for p, s in block.way_up(place - first))
                rows.append({"tree": trees[0], "at": place, "path": own.decode() + upper[0], "root": roots[0]})
            yield pa.RecordBatch.from_pylist(rows)

    full = with_headers(nodes.select("tree", "at", "digest"), above, levels).select("block", "tree", "at", "digest", "path", "root")
    return full.mapInArrow(run, "tree string, at bigint, path string, root string")


def verify_documents(signed: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check each document of a copy against the manifest of the original.

    ``signed`` has ``doc_id``, ``lang``, ``leaf`` (the original's digest) and ``claimed`` (the
    copy's). The result has, for every row, ``leaf``, the root of its language's tree ``subroot``,
    the dataset's ``root``, the digest of all siblings on the way up ``proof_sha256``, the root
    that the claimed digest leads to ``folded_root``, and whether both agree, ``verified``.

    Documents are ordered by ``doc_id`` (nulls first), then by digest, so repeated rows and
    ids have a fixed place. A null ``lang`` is a language of its own and comes first. An
    empty table gives no rows. ``levels`` of a tree are held in memory at once.
    """
    # The languages' names keep their order, with null in front.
    tree = F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0"))
    rows = signed.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "claimed")
    leaves = number_rows(rows, ["doc_id", "digest", "claimed"], ["tree"], "at").withColumn("at", F.col("at").cast("bigint") - 1)
    leaves = materialize(leaves, "leaves")

    above = materialize(above_blocks(leaves, levels), "above-leaves")
    subroots = above.where("at = 0").select("tree", F.col("root").alias("digest"))
    subroots = number_rows(subroots, ["tree"], [], "at").select(
        F.col("tree").alias("name"), F.lit("").alias("tree"), (F.col("at").cast("bigint") - 1).alias("at"), "digest"
    )
    subroots = materialize(subroots, "subroots")
    top = paths(subroots, above_blocks(subroots, levels), levels).select("at", F.col("path").alias("top_path"), F.col("root").alias("top"))
    languages = subroots.join(top, "at").select(F.col("name").alias("tree"), "top_path", "top")
    above = above.join(bounded_broadcast(materialize(languages, "languages"), 10_000), "tree").select(
        "tree", "at", F.concat("path", "top_path").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, ids, digests, claims, path, subroots, roots in grouped(batches):
            first, upper = places[0], Above(path[0])
            block = Block(first // FAN_OUT**levels, digests[1:], levels)
            proofs, folded = [], []
            for place, claim in zip(places[1:], claims[1:], strict=True):
                proof, digest = sha256(), claim.encode()
                for parent, slot in block.way_up(place - first):
                    proof.update(parent.before(slot))
                    proof.update(parent.after(slot))
                    digest = parent.fold(slot, digest)
                proof.update(upper.siblings)
                proofs.append(proof.hexdigest())
                folded.append(upper.fold(digest).decode())
            n = len(proofs)
            columns = [ids[1:], digests[1:], [subroots[0]] * n, [roots[0]] * n, proofs, folded]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    id_type = signed.schema["doc_id"].dataType
    types = [to_arrow_type(id_type), *[pa.string()] * 5]
    full = with_headers(leaves, above, levels).select("block", "at", "doc_id", "digest", "claimed", "path", "subroot", "root")
    out = full.mapInArrow(run, f"doc_id {id_type.simpleString()}, " + ", ".join(f"{n} string" for n in names[1:]))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
