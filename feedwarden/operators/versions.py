"""Many versions of the rule set in one table: judging them, comparing them, and their rules over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.catalog import GENERATED_RULE_FILE
from feedwarden.functions.joins import bounded_broadcast
from feedwarden.functions.text import strip_ws
from feedwarden.functions.timeutil import utc_day
from feedwarden.operators.ruleset import gate_failures
from feedwarden.sources.rules import RULE_COLUMNS, is_rule_candidate, parse_rule_text

BY = ["version_id"]
# What makes a rule the same in two versions, apart from its wording and place.
RULE_IDENTITY = [
    "sid", "action", "proto", "file", "file_priority", "gen_source", "evaluable", "src_ranges", "src_ports", "dest_ranges", "dest_ports"
]


def scan_versions(lines: DataFrame) -> DataFrame:
    """``rule_scan`` columns of every version's rule lines, with version_id and gen_source (the line's owner)."""
    rules = lines.where(is_rule_candidate(F.col("line")))
    rules = rules.select("version_id", F.col("owner").alias("gen_source"), "file", "line_no", strip_ws(F.col("line")).alias("text"))
    return parse_rule_text(rules).select("version_id", *RULE_COLUMNS, "gen_source")


def owner_ranges(sid_ranges: DataFrame) -> DataFrame:
    """Documented id ranges in the shape of a source catalogue: source, base_sid, max_sid."""
    return sid_ranges.select(F.col("owner").alias("source"), F.col("lo").alias("base_sid"), F.col("hi").alias("max_sid"))


def judge_versions(versions: DataFrame, kept: DataFrame, problems: DataFrame) -> DataFrame:
    """Every version with ``passed`` and ``fallback``, the latest earlier version that passed.

    A version passes if its generated file keeps a drop rule and none of its problems
    concerns that file. Versions follow each other by created_at, then version_id; there is one row
    per version, so one task orders them.
    """
    is_drop = (F.col("file") == GENERATED_RULE_FILE) & ~F.col("malformed") & (F.lower("action") == "drop")
    drops = kept.where(is_drop).select("version_id").distinct().withColumn("_drops", F.lit(True))
    blocked = gate_failures(problems).select("version_id").distinct().withColumn("_blocked", F.lit(True))
    judged = versions.select("version_id", "created_at").join(drops, "version_id", "left").join(blocked, "version_id", "left")
    judged = judged.withColumn("passed", F.col("_drops").isNotNull() & F.col("_blocked").isNull())
    earlier = Window.orderBy("created_at", "version_id").rowsBetween(Window.unboundedPreceding, -1)
    fallback = F.last(F.when(F.col("passed"), F.col("version_id")), ignorenulls=True).over(earlier)
    return judged.select("version_id", "created_at", "passed", fallback.alias("fallback"))


def rollback_changes(scanned: DataFrame, judged: DataFrame) -> DataFrame:
    """Rule lines that change when each failing version is replaced by its fallback.

    A line counts once per version, by its file and exact text. ``withdrawn`` lines are in the failing version only,
    ``restored`` ones in the fallback only.
    """
    sides = F.explode(
        F.array(
            F.struct(F.col("version_id").alias("side"), F.lit(True).alias("failing")),
            F.struct(F.col("fallback").alias("side"), F.lit(False).alias("failing")),
        )
    )
    pairs = judged.where(~F.col("passed") & F.col("fallback").isNotNull()).select(
        F.col("version_id").alias("failed_version_id"), F.col("fallback").alias("restored_version_id"), sides.alias("s")
    )
    pairs = bounded_broadcast(pairs.select("failed_version_id", "restored_version_id", F.col("s.side").alias("version_id"), "s.failing"))
    both = scanned.select("version_id", "file", F.col("text").alias("line"), "sid").join(pairs, "version_id")
    found = both.groupBy("failed_version_id", "restored_version_id", "file", "line").agg(
        F.max("failing").alias("_failing"), F.min("failing").alias("_only"), F.max("sid").alias("sid")
    )
    change = F.when(F.col("_failing"), "withdrawn").otherwise("restored")
    return found.where(F.col("_failing") == F.col("_only")).select(
        "failed_version_id", "file", "line", "restored_version_id", change.alias("change"), "sid"
    )


def rules_by_version(published: DataFrame) -> DataFrame:
    """Published rules of several versions, each rule once with the ``versions`` that hold it."""
    return published.groupBy(*RULE_IDENTITY).agg(F.array_sort(F.collect_set("version_id")).alias("versions"))


def live_periods(judged: DataFrame) -> DataFrame:
    """When each passing version was live: version_id, live_from, live_to (exclusive, NULL for the last).

    Of versions created at one moment the highest id counts.
    """
    passing = judged.where("passed").groupBy(F.col("created_at").alias("live_from")).agg(F.max("version_id").alias("version_id"))
    return passing.withColumn("live_to", F.lead("live_from").over(Window.orderBy("live_from")))


def with_live_version(records: DataFrame, periods: DataFrame) -> DataFrame:
    """``records`` with the ``version_id`` that was live at their ``ts``, NULL before the first.

    Periods are listed by the days they touch, so a record meets only those of its own day.
    """
    spans = periods.select(utc_day(F.col("live_from")).alias("first"), "live_from", "live_to", "version_id")
    last_day = records.agg(F.max(utc_day(F.col("ts")))).first()[0]
    if last_day is None:
        return records.withColumn("version_id", F.lit(None).cast("bigint"))
    last = F.coalesce(utc_day(F.col("live_to")), F.lit(last_day))
    days = spans.where(F.col("first") <= last).withColumn("day", F.explode(F.sequence("first", last))).drop("first")
    days = bounded_broadcast(days)
    live = (utc_day(F.col("ts")) == F.col("day")) & (F.col("ts") >= F.col("live_from")) & (
        F.col("live_to").isNull() | (F.col("ts") < F.col("live_to"))
    )
    return records.join(days, live, "left").drop("day", "live_from", "live_to")
