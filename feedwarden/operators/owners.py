"""Which feed, policy or local file owns a rule id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.joins import bounded_broadcast
from feedwarden.functions.lookup import range_owner_expr, small_rows
from feedwarden.functions.ranges import ranges_holding


def attribute_sids(
    df: DataFrame, sid_col: str, sid_ranges: DataFrame, out_col: str = "owner", sids: DataFrame | None = None
) -> DataFrame:
    """Add ``out_col``: the owner of the narrowest range holding ``sid_col``, NULL without one (ties by owner).

    A table of a few ranges becomes part of the expression, so the rows need no join. Beyond that the
    owner of each distinct id is looked up by a join. ``sids`` may name all ids that occur (a column ``sid``), which
    saves reading ``df`` twice.
    """
    ranges = sid_ranges.select("owner", "lo", "hi").where("lo <= hi")
    rows = small_rows(ranges)
    if rows is not None:
        return df.withColumn(out_col, range_owner_expr(F.col(sid_col), [tuple(r) for r in rows]))
    ids = (df.select(F.col(sid_col).alias("sid")) if sids is None else sids.select("sid")).distinct()
    narrowest = F.min(F.struct((F.col("hi") - F.col("lo")).alias("width"), "owner"))["owner"]
    owners = ranges_holding(ids, "sid", ranges).groupBy(F.col("sid").alias("_sid")).agg(narrowest.alias(out_col))
    return df.join(bounded_broadcast(owners), F.col(sid_col) == F.col("_sid"), "left").drop("_sid")
