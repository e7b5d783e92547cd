"""Find near-duplicate embeddings by comparing blocks of vectors with each other.

Two unit vectors with cosine c are sqrt(2 - 2c) apart. Vectors are sorted into blocks along
the main directions of the data, and every two blocks meet, unless the boxes
around them are further apart than that. Blocks are read anew where they are needed, so
the vectors are kept once, however many blocks they have to meet.

A task holds two blocks at a time, and the counts and groups of the vectors it has seen.
Results are counts and component labels per vector, never lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.links import components
from feedwarden.sources.tables import read_table
from feedwarden.storage import materialize

SIMILAR = 0.9
BLOCK = 4_000  # vectors that are compared at once with another block
STRIP = 1_000  # vectors of a block whose cosines are held at the same time
DIRECTIONS = 4  # main directions along which vectors are sorted into blocks
SAMPLE_VECTORS = 5_000  # vectors from which the rotation is learned; it affects only the cost


def rotation(sample: np.ndarray, size: int) -> np.ndarray:
    """An orthogonal matrix that puts the main directions of the sample first."""
    spread = np.cov(sample.T).reshape(size, size) if len(sample) > 1 else np.eye(size)
    return np.linalg.eigh(spread)[1][:, ::-1]


def far_apart(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether the boxes around the rows of ``a`` and ``b`` leave no room for a similar pair."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return gap @ gap > 2 - 2 * threshold + 1e-9


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of similar rows of ``a`` and ``b``; single precision decides only the clear cases."""
    margin = 2e-7 * (a.shape[1] + 2)
    cosine = a.astype(np.float32) @ b.astype(np.float32).T
    i, j = np.nonzero(cosine >= threshold - margin)
    similar = cosine[i, j] >= threshold + margin
    doubtful = np.flatnonzero(~similar)
    for start in range(0, len(doubtful), 50_000):
        at = doubtful[start : start + 50_000]
        similar[at] = (a[i[at]] * b[j[at]]).sum(1) >= threshold - 1e-12
    return i[similar], j[similar]


class FoundLinks:
    """Number of links and group of every vector that one task has seen."""

    def __init__(self, threshold: float):
        self.threshold = threshold
        self.starts: dict[int, int] = {}
        self.ids = self.links = self.group = np.zeros(0, np.int64)

    def place(self, block: Row) -> tuple[int, np.ndarray, np.ndarray]:
        """Where the block's vectors begin among those seen, their weights and coordinates."""
        ids, weights = np.frombuffer(block.ids, np.int64), np.frombuffer(block.weights, np.int64)
        if block.name not in self.starts:
            start = self.starts[block.name] = len(self.ids)
            self.ids = np.append(self.ids, ids)
            self.links = np.append(self.links, np.zeros_like(ids))
            self.group = np.append(self.group, np.arange(start, start + len(ids)))
        return self.starts[block.name], weights, np.frombuffer(block.x).reshape(len(ids), -1)

    def meet(self, one: Row, two: Row) -> None:
        """Count the links between two blocks, or within one."""
        at_a, weight_a, a = self.place(one)
        at_b, weight_b, b = self.place(two)
        if far_apart(a, b, self.threshold):
            return
        for start in range(0, len(a), STRIP):
            i, j = linked(a[start : start + STRIP], b, self.threshold)
            i = i + start
            if one.name == two.name:
                i, j = i[i < j], j[i < j]
            if len(i):
                self.links[at_a : at_a + len(a)] += np.bincount(i, weight_b[j], len(a)).astype(np.int64)
                self.links[at_b : at_b + len(b)] += np.bincount(j, weight_a[i], len(b)).astype(np.int64)
                self.unite(self.group[at_a + i], self.group[at_b + j])

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give the groups ``a`` and ``b``, which are linked one by one, the name of the least they reach."""
        apart = a != b
        if not apart.any():
            return
        a, b = np.divmod(np.unique(a[apart] * len(self.ids) + b[apart]), len(self.ids))
        name = np.arange(len(self.ids))
        while (name[a] != name[b]).any():
            least = np.minimum(name[a], name[b])
            np.minimum.at(name, a, least)
            np.minimum.at(name, b, least)
        self.group = name[self.group]

    def rows(self) -> Iterator[tuple[int, int, int]]:
        hit = np.flatnonzero(self.links)
        return zip(self.ids[hit].tolist(), self.links[hit].tolist(), self.ids[self.group[hit]].tolist(), strict=True)


def vector_links(vectors: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """Links of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link when their cosine is at least ``threshold``. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the least ``vec_id`` that links
    reach, and ``kept`` marks that vector. Vectors that are null, empty, zero, or hold a
    null or non-finite number link with nothing. A shorter vector counts as filled up
    with zeros. Rows that repeat a ``vec_id`` stay separate rows and link with each
    other; rows without one are left out.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null")
    usable = (
        F.col("v").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    rows = rows.withColumn("v", F.when(F.coalesce(usable, F.lit(False)), F.transform("v", lambda x: x + F.lit(0.0))))
    # Equal vectors are one node with a weight.
    nodes = rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("n"))
    # Their digests stand for them later, so that vectors themselves are not shuffled again.
    digest = F.when(F.col("v").isNotNull(), F.unhex(F.sha2(F.concat_ws(",", F.col("v").cast("array<string>")), 256)))
    nodes = materialize(nodes.select("v", digest.alias("digest"), F.xxhash64("node", "v").alias("id"), "node", "n"), "distinct-vectors")
    size = nodes.agg(F.max(F.size("v"))).first()[0] or 0
    if not size:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def unit(values: list[list[float]]) -> np.ndarray:
        if min(map(len, values)) == size:
            x = np.array(values)
        else:
            x = np.array([[*v, *[0.0] * (size - len(v))] for v in values])
        x = x / np.abs(x).max(1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    sample = [r[0] for r in nodes.orderBy("id").select("v").limit(SAMPLE_VECTORS).collect()]
    turn = rotation(unit(sample), size)
    width = float(np.sqrt(2 - 2 * threshold))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unit(batch.column("v").to_pylist()) @ turn
            slabs = np.floor(x[:, :DIRECTIONS] / width).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n"), pa.array([r.tobytes() for r in x], pa.binary()), pa.array([*slabs], pa.list_(pa.int32()))],
                names=["id", "n", "x", "slabs"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of a partition as one block, or as several if there are many."""
        held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for part in np.array_split(np.arange(held.num_rows), max(1, round(held.num_rows / BLOCK))) if held else []:
            ids, n, x = (held.column(c).slice(part[0], len(part)) for c in ("id", "n", "x"))
            packed = [ids.to_numpy().tobytes(), n.to_numpy().tobytes(), b"".join(x.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[0].as_py()]), *(pa.array([p], pa.binary()) for p in packed)], names=["name", "ids", "weights", "x"]
            )

    def compare(pairs: Iterator[tuple[Row, Row]]) -> Iterator[tuple[int, int, int]]:
        """Links between the blocks of a task. Every two blocks come in both orders, and one of them is taken."""
        found = FoundLinks(threshold)
        for one, two in pairs:
            if one.name == two.name or (one.name < two.name) == ((one.name + two.name) % 2 == 0):
                found.meet(one, two)
        return found.rows()

    spark = vectors.sparkSession
    placed = nodes.select("v", "id", "n").mapInArrow(rotate, "id bigint, n bigint, x binary, slabs array<int>")
    # The id comes last, so that many vectors in one place are still dealt to several blocks.
    order = [*(F.get("slabs", F.lit(i)) for i in range(min(DIRECTIONS, size))), F.col("id")]
    placed = placed.repartitionByRange(-(-nodes.count() // BLOCK), *order).select("id", "n", "x")
    blocks = materialize(placed.mapInArrow(pack, "name bigint, ids binary, weights binary, x binary"), "vector-blocks").rdd
    found = spark.createDataFrame(blocks.cartesian(blocks).mapPartitions(compare), "id bigint, links bigint, other bigint", verifySchema=False)
    found = materialize(found, "vector-links")

    names = nodes.select("id", "digest", "node", "n")
    totals = names.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    groups = names.join(components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id"), "id")
    least = groups.groupBy("component").agg(F.min("node").alias("component_id"))
    named = groups.join(least, "component").select("id", "component_id")
    result = totals.join(named, "id", "left").select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    full = rows.select("vec_id", digest.alias("digest")).join(result, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return full.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicates and the component of every embedding."""
    return vector_links(read_table(spark, data_dir, "embeddings"))
