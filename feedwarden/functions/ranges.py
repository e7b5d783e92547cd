"""Joining values with the ranges that hold them, and comparing lists of ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.joins import bounded_broadcast


def _block(value: Column, level: Column) -> Column:
    return F.call_function("shiftright", value, level)


def ranges_holding(values: DataFrame, value: str, ranges: DataFrame) -> DataFrame:
    """Each row of ``values`` once for every range (``lo`` to ``hi``, inclusive) that holds its ``value``.

    A range is filed under the blocks of about its own width that it touches, two at most, and
    a value looks up one block for each width that occurs (64 at most). So this is a join
    on equal keys, in which a value meets only ranges near it. ``lo`` must not be negative.
    """
    width = F.length(F.bin(F.col("hi") - F.col("lo"))).cast("int")
    filed = ranges.where("lo <= hi").withColumn("_level", width)
    touched = F.array_distinct(F.array(_block(F.col("lo"), F.col("_level")), _block(F.col("hi"), F.col("_level"))))
    filed = filed.withColumn("_block", F.explode(touched))
    levels = [r[0] for r in filed.select("_level").distinct().collect()] or [0]
    probes = [F.struct(F.lit(n).alias("_level"), _block(F.col(value).cast("bigint"), F.lit(n)).alias("_block")) for n in levels]
    probed = values.select("*", F.inline(F.array(*probes)))
    found = probed.join(bounded_broadcast(filed), ["_level", "_block"])
    return found.where(F.col(value).between(F.col("lo"), F.col("hi"))).drop("_level", "_block")


def joined_ranges(ranges: Column) -> Column:
    """The same values as few ranges in ascending order: overlapping and adjacent ones become one."""

    def add(done: Column, r: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["lo"].alias("lo"), F.greatest(last["hi"], r["hi"]).alias("hi"))
        touches = F.coalesce(last["hi"] + 1 >= r["lo"], F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(r)))

    return F.aggregate(F.array_sort(ranges), F.array().cast("array<struct<lo:bigint,hi:bigint>>"), add)


def ranges_cover(joined: Column, ranges: Column) -> Column:
    """Whether every value of ``ranges`` lies in ``joined`` (from ``joined_ranges``). NULL stands for any value."""
    inside = F.forall(ranges, lambda r: F.exists(joined, lambda j: (j["lo"] <= r["lo"]) & (r["hi"] <= j["hi"])))
    return joined.isNull() | F.coalesce(inside, F.lit(False))
