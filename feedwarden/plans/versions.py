"""Jobs over the stored history of rule versions: roll back, dry run, and enforcement over time."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.joins import bounded_broadcast
from feedwarden.operators import addresses, analytics, ruleset, traffic, versions
from feedwarden.operators.versions import BY
from feedwarden.sinks import publish_pointer
from feedwarden.sources.events import event_log_scan
from feedwarden.sources.tables import Tables
from feedwarden.storage import materialize, new_run_dir

log = logging.getLogger(__name__)
RECORD_COLUMNS = ["record_id", "ts", "src_ip", "dest_ip", "proto"]


class VersionHistory:
    """Shared intermediate results over all stored rule versions, built at most once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.t = Tables(spark, data_dir)

    @cached_property
    def groups(self) -> DataFrame:
        return addresses.address_group_expand(self.t.address_groups)

    @cached_property
    def scanned(self) -> DataFrame:
        known = bounded_broadcast(self.t.rule_versions.select("version_id"))
        return materialize(versions.scan_versions(self.t.rule_version_lines.join(known, "version_id", "left_semi")), "version-rules")

    @cached_property
    def kept(self) -> DataFrame:
        return ruleset.rule_filter_protocols(self.scanned, self.t.app_protocols)

    @cached_property
    def resolved(self) -> DataFrame:
        return materialize(ruleset.rule_resolve_variables(self.kept, self.groups, BY), "version-ranges")

    @cached_property
    def problems(self) -> DataFrame:
        ranges = versions.owner_ranges(self.t.sid_ranges)
        return materialize(ruleset.ruleset_validate(self.kept, self.resolved, ranges, BY), "version-problems")

    @cached_property
    def judged(self) -> DataFrame:
        return materialize(versions.judge_versions(self.t.rule_versions, self.kept, self.problems), "judged-versions")

    def published(self, chosen: DataFrame) -> DataFrame:
        """The rules that the versions in ``chosen`` (version_id) would publish."""
        files = bounded_broadcast(ruleset.listed_priorities(self.t.rule_files), ruleset.SMALL_ROWS)
        wanted = bounded_broadcast(chosen.select("version_id").distinct())
        listed = self.kept.join(wanted, "version_id", "left_semi").join(files, "file")
        return ruleset.published_rules(listed, self.resolved, BY)


def rule_version_rollback(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Judge every stored rule version, fall back from failing ones, and report what changes back.

    Writes the validation report of each failing version, the judgement of all versions with
    what each fell back to, and the rule lines of the version that is live in the end, which the
    pointer then names. Without any passing version the pointer stays as it is.
    """
    h = VersionHistory(spark, data_dir)
    out = output_dir or new_run_dir(spark, "rule_version_rollback")
    failing = h.judged.where("not passed")
    h.problems.join(bounded_broadcast(failing.select("version_id")), "version_id", "left_semi").write.mode("overwrite").partitionBy(
        "version_id"
    ).parquet(f"{out}/validation")
    h.judged.write.mode("overwrite").parquet(f"{out}/judged")
    stranded = failing.where("fallback is null").count()
    if stranded:
        log.warning("%s failing versions had no earlier version to fall back to (see %s/judged)", stranded, out)
    live = h.judged.where("passed").agg(F.max_by("version_id", F.struct("created_at", "version_id"))).first()[0]
    if live is not None:
        lines = h.t.rule_version_lines.where(F.col("version_id") == live).select("file", "line_no", "line")
        lines.write.mode("overwrite").parquet(f"{out}/versions/{live}/lines")
        publish_pointer(spark, out, str(live))
    return versions.rollback_changes(h.scanned, h.judged)


def rule_version_impact(
    spark: SparkSession, data_dir: str, new_version: int | None = None, old_version: int | None = None
) -> DataFrame:
    """Dry run of a rollout: the records that ``new_version`` would judge differently from ``old_version``.

    By default the latest version is compared with the latest earlier one that passed its
    checks. Both versions' rules share one index, so the traffic is read and matched once.
    """
    h = VersionHistory(spark, data_dir)
    if new_version is None:
        new_version = h.t.rule_versions.agg(F.max_by("version_id", F.struct("created_at", "version_id"))).first()[0]
    if old_version is None:
        found = h.judged.where(F.col("version_id") == F.lit(new_version)).select("fallback").first()
        old_version = found[0] if found else None
    chosen = spark.createDataFrame([(v,) for v in {new_version, old_version} - {None}], "version_id bigint")
    rules = versions.rules_by_version(h.published(chosen))
    index = materialize(traffic.rule_index(rules, ["versions"]), "two-version-index")

    pairs = traffic.match_rules(h.t.traffic_records.select(*traffic.MATCH_COLUMNS), index)

    def code(version: int | None):
        holds = F.array_contains("versions", F.lit(version).cast("bigint")) if version is not None else F.lit(False)
        return F.min(F.when(holds, traffic.candidate_code()))

    both = pairs.groupBy("record_id", "src_ip", "dest_ip", "proto").agg(code(old_version).alias("_old"), code(new_version).alias("_new"))
    (old_action, old_sid), (new_action, new_sid) = (traffic.decode_verdict(F.col(c)) for c in ("_old", "_new"))
    return both.select(
        "record_id",
        "src_ip",
        "dest_ip",
        "proto",
        old_action.alias("old_action"),
        old_sid.alias("old_sid"),
        new_action.alias("new_action"),
        new_sid.alias("new_sid"),
    ).where("old_action <> new_action")


def historic_enforcement(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Judge every record by the rule version that was live at its time.

    Also writes, for each live version, how many records each of its rules decided, rules without any
    included. Rules that stay the same over many versions are matched once.
    """
    h = VersionHistory(spark, data_dir)
    out = output_dir or new_run_dir(spark, "historic_enforcement")
    periods = materialize(versions.live_periods(h.judged), "live-periods")
    published = materialize(h.published(periods), "live-rules")
    # Rules with one header that were live in the same versions hold the same records, so the strongest stands for all.
    rules = traffic.rule_index(versions.rules_by_version(published), ["versions"])
    index = materialize(traffic.deciding_index(rules, by=["versions"]), "live-index")

    records = versions.with_live_version(h.t.traffic_records.select(*dict.fromkeys([*RECORD_COLUMNS, *traffic.MATCH_COLUMNS])), periods)
    matched = traffic.match_rules(records, index, how="left")
    in_force = F.array_contains("versions", F.col("version_id"))
    judged = matched.groupBy(*RECORD_COLUMNS, "version_id").agg(F.min(F.when(in_force, F.col("code"))).alias("_code"))
    action, sid = traffic.decode_verdict(F.col("_code"))
    verdicts = judged.select(*RECORD_COLUMNS, "version_id", action.alias("action"), sid.alias("sid"))
    owners = published.select("version_id", "sid", F.col("gen_source").alias("owner"))
    verdicts = verdicts.join(bounded_broadcast(owners, traffic.INDEX_BROADCAST_ROWS), ["version_id", "sid"], "left")
    verdicts = verdicts.select("record_id", "ts", "src_ip", "dest_ip", "proto", "version_id", "action", "sid", "owner")
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    written = spark.read.parquet(f"{out}/verdicts")
    analytics.version_rule_hits(published, written).write.mode("overwrite").partitionBy("version_id").parquet(f"{out}/rule_hits")
    return written


def event_rule_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule behind each logged alert and drop as it stood at that moment, and what its id means now.

    Updates give rule ids to other indicators, so an event's id alone doesn't tell which rule it was.
    """
    h = VersionHistory(spark, data_dir)
    periods = materialize(versions.live_periods(h.judged), "live-periods")
    rules = h.published(periods).select("version_id", F.col("sid").alias("signature_id"), F.col("gen_source").alias("owner"), F.col("text").alias("rule"))
    rules = materialize(rules, "live-rule-texts")
    scanned = event_log_scan(h.t.event_lines, ("alert", "drop")).where(~F.col("corrupt") & F.col("signature_id").isNotNull())
    events = materialize(scanned.select("log_file", "line_no", "ts", "signature_id"), "signature-events")
    last = bounded_broadcast(periods.where("live_to is null").select("version_id"))
    current = rules.join(last, "version_id", "left_semi").select("signature_id", F.col("rule").alias("current_rule"))
    named = versions.with_live_version(events, periods).join(bounded_broadcast(rules), ["version_id", "signature_id"], "left")
    return named.join(bounded_broadcast(current), "signature_id", "left").select(
        "log_file", "line_no", "ts", "signature_id", "version_id", "owner", "rule", "current_rule"
    )
