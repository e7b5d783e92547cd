"""Find the nearest vectors by inner product with a block matrix join.

Queries and candidates are dealt into blocks, and every query block meets every candidate
block in one piece of work. There both are rounded to 8-bit integers. The product of two such tiles gives
all inner products up to a known rounding error, which rules out nearly every
pair. The pairs left are computed again from the original numbers, and a heap per query
keeps the best. So the result is exact, whatever the rounding.

The work is the number of queries times the number of candidates. Memory is bounded by the
size of a query block and a tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.sources.tables import read_table
from feedwarden.storage import materialize

QUERY_BLOCK = 8_192
CANDIDATE_BLOCK = 65_536
TILE = 4_000_000  # products held at once
EXACT = 100_000  # pairs computed from the original numbers at once


class Rounded:
    """Vectors as 8-bit integers with a scale each, and the length of what rounding left out."""

    def __init__(self, x: np.ndarray):
        self.scale = np.maximum(np.abs(x).max(1), np.finfo(float).tiny) / 127
        self.whole = np.rint(x / self.scale[:, None]).astype(np.int8)
        self.length = np.linalg.norm(x, axis=1)
        rest = np.linalg.norm(x - self.whole * self.scale[:, None], axis=1)
        self.rest = rest + 1e-9 * self.length  # room for rounding in the products themselves

    def wide(self) -> np.ndarray:
        """The integers in a type whose products and sums stay exact."""
        return self.whole.astype(np.float32 if 127 * 127 * self.whole.shape[1] < 1 << 24 else np.float64)


class QueryBlock:
    """The queries of one piece of work, each with a heap of its nearest candidates so far."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.k = ids, x, k
        self.rounded = Rounded(x)
        self.wide = self.rounded.wide()
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.worst = np.full(len(ids), -np.inf)

    def meet(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Offer candidates to all queries, one tile at a time."""
        step = max(1, TILE // len(self.ids))
        for start in range(0, len(ids), step):
            self._tile(ids[start : start + step], x[start : start + step])

    def _tile(self, ids: np.ndarray, x: np.ndarray) -> None:
        own, other = self.rounded, Rounded(x)
        score = (self.wide @ other.wide().T) * own.scale[:, None] * other.scale
        error = own.rest[:, None] * other.length + (own.length + own.rest)[:, None] * other.rest
        # A query without k results yet needs no candidate below k others that are surely
        # better; one more is counted because the query itself may be among them.
        floor = self.worst.copy()
        short = np.flatnonzero(np.isneginf(floor))
        if len(short) and len(ids) > self.k:
            surely = score[short] - error[short]
            floor[short] = np.partition(surely, len(ids) - self.k - 1, axis=1)[:, len(ids) - self.k - 1]
        query, candidate = np.nonzero(score + error >= floor[:, None])
        for start in range(0, len(query), EXACT):
            self._keep(query[start : start + EXACT], candidate[start : start + EXACT], ids, x)

    def _keep(self, query: np.ndarray, candidate: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        exact = (self.x[query] * x[candidate]).sum(1)
        good = (exact >= self.worst[query]) & (self.ids[query] != ids[candidate])
        query, exact, found = query[good], exact[good], ids[candidate[good]]
        for q, score, vec in zip(query.tolist(), exact.tolist(), found.tolist(), strict=True):
            heap = self.heaps[q]
            if len(heap) < self.k:
                heappush(heap, (score, -vec))
            else:
                heappushpop(heap, (score, -vec))
        for q in set(query.tolist()):
            if len(self.heaps[q]) == self.k:
                self.worst[q] = self.heaps[q][0][0]

    def found(self) -> pa.RecordBatch:
        query = np.repeat(self.ids, [len(h) for h in self.heaps])
        best = [item for heap in self.heaps for item in heap]
        return pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int64()), pa.array([-v for _, v in best], pa.int64()), pa.array([s for s, _ in best], pa.float64())],
            names=["query_id", "vec_id", "score"],
        )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` of the vectors that take part, each id once."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(usable)
    # Adding 0 turns -0 into 0, so that equal vectors are equal as arrays.
    return rows.groupBy("vec_id").agg(F.min(F.transform("v", lambda x: x + F.lit(0.0))).alias("v"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows that meet ``is_query``, a condition on ``vec_id``; every other row
    is a candidate for them. Nearest is the largest inner product in double precision; ties go to the
    smaller ``vec_id``. With fewer than ``k`` candidates all are returned. Vectors that are null,
    empty, zero, or hold a null or non-finite number take no part, nor do rows without an
    id. Rows that repeat an id count once, with the least of their vectors. A shorter
    vector counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    rows = materialize(usable_vectors(vectors), "search-vectors")
    size, n, n_queries = rows.agg(F.max(F.size("v")), F.count("*"), F.count(F.when(is_query, 1))).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("v")))
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), filled.alias("v"))
    # Of equal vectors, no result needs more than the first k and the query itself.
    copies = Window.partitionBy("v").orderBy("vec_id")
    candidates = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)

    strips = -(-n_queries // QUERY_BLOCK)
    blocks = max(-(-n // CANDIDATE_BLOCK), -(-spark.sparkContext.defaultParallelism // strips))

    def dealt(side: DataFrame, strip: Column, block: Column, second: bool) -> DataFrame:
        placed = side.select("vec_id", "v", strip.alias("strip")).withColumn("block", block)
        return placed.select((F.col("strip") * blocks + F.col("block")).cast("bigint").alias("work"), F.lit(second).alias("second"), "vec_id", "v")

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    both = dealt(rows.where(is_query), own(strips), every(blocks), False).unionByName(dealt(candidates, every(strips), own(blocks), True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the queries of each piece of work, then stream its candidates past them."""
        current, waiting, block = None, [], None
        for batch in batches:
            work, second, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("work", "second", "vec_id"))
            x = batch.column("v").flatten().to_numpy().reshape(-1, size)
            ends = np.flatnonzero((work[1:] != work[:-1]) | (second[1:] != second[:-1])) + 1
            for start, end in zip([0, *ends], [*ends, len(work)], strict=True):
                if start == end:
                    continue
                if work[start] != current:
                    if block:
                        yield block.found()
                    current, waiting, block = work[start], [], None
                if not second[start]:
                    waiting.append((ids[start:end], x[start:end]))
                elif waiting or block:
                    if block is None:
                        block = QueryBlock(*(np.concatenate(part) for part in zip(*waiting, strict=True)), k)
                        waiting = []
                    block.meet(ids[start:end], x[start:end])
        if block:
            yield block.found()

    found = both.repartition("work").sortWithinPartitions("work", "second").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
