"""Gap-free numbering of sorted rows without funnelling a group into one task.

``row_number()`` over a window puts each window partition (or, with no
partition key, the whole table) into one task. Here rows are range-partitioned
on the sort key instead, numbered by position inside each Spark partition, and
shifted by the row counts of the partitions before them. Only the small table
of per-partition counts is windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.joins import bounded_broadcast
from feedwarden.storage import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group_cols`` group in ``order_cols`` order.

    ``order_cols`` must give a total order within a group.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    placed = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    )
    # Positions must not change between the two uses below, so pin them.
    placed = materialize(placed)
    counts = placed.groupBy(*group_cols, "_pid").agg(
        F.count("*").alias("_n"), F.min("_local").alias("_first")
    )
    w = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_pid")
    w = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per (group, Spark partition) that holds rows of the group.
    offsets = bounded_broadcast(offsets.select(*group_cols, "_pid", "_offset", "_first"))
    numbered = placed.join(offsets, [*group_cols, "_pid"]).withColumn(
        name, F.col("_offset") + F.col("_local") - F.col("_first") + 1
    )
    return numbered.drop("_mid", "_pid", "_local", "_offset", "_first")
