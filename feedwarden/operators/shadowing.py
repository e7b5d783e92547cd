"""Rules that can never decide traffic because a stronger rule matches all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions import ipv4
from feedwarden.functions.ranges import joined_ranges, ranges_cover
from feedwarden.operators import traffic

RANGE_FIELDS = ["src_ranges", "dest_ranges", "src_ports", "dest_ports"]


def shadowed_rules(published: DataFrame) -> DataFrame:
    """Each pass or drop rule that one stronger rule covers in every header field.

    Columns: sid, file, action, shadowed_by (the strongest such rule) and contradicts
    (whether their actions differ).

    A rule that covers another also matches any single record that the other matches. So each rule
    is looked up in the rule index by one such record, and only the rules found are compared in full.
    Of rules with the same header only the strongest can be the answer, so the others are not in the index.
    """
    deciding = published.where(F.col("evaluable") & F.col("action").isin("pass", "drop"))
    code = traffic.candidate_code()
    kept = F.struct("sid", "action", "file_priority", "file", "evaluable", code.alias("code"))
    strongest = deciding.groupBy("proto", *RANGE_FIELDS).agg(F.min_by(kept, code).alias("r")).select("proto", *RANGE_FIELDS, "r.*")
    covering = F.struct("code", *[joined_ranges(F.col(f)).alias(f) for f in RANGE_FIELDS])
    index = traffic.rule_index(strongest.withColumn("stronger", covering), ["stronger"])

    fields = F.struct("sid", "file", "action", code.alias("code"), *RANGE_FIELDS)
    samples = deciding.select(
        fields.alias("rule"),
        ipv4.long_to_quad(_first("src_ranges")).alias("src_ip"),
        ipv4.long_to_quad(_first("dest_ranges")).alias("dest_ip"),
        _first("src_ports").alias("src_port"),
        _first("dest_ports").alias("dest_port"),
        "proto",
        F.col("proto").alias("app_proto"),
    )
    found = traffic.match_rules(samples, index).where(F.col("stronger.code") < F.col("rule.code"))
    for f in RANGE_FIELDS:
        found = found.where(ranges_cover(F.col(f"stronger.{f}"), F.col(f"rule.{f}")))
    by = found.groupBy("rule.sid", "rule.file", "rule.action").agg(F.min("stronger.code").alias("_by"))
    action, sid = traffic.decode_verdict(F.col("_by"))
    return by.select("sid", "file", "action", sid.alias("shadowed_by"), (action != F.col("action")).alias("contradicts"))


def _first(ranges: str) -> Column:
    """A value of the field, NULL if it may have any."""
    return F.get(F.col(ranges), 0)["lo"]
