"""Event-log jobs: decoding, ownership, de-duplication and daily/hourly reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.catalog import ENABLED_EVENT_TYPES
from feedwarden.operators import events as ev
from feedwarden.operators.owners import attribute_sids
from feedwarden.sources.events import distinct_lines, event_log_scan as scan_events
from feedwarden.sources.tables import Tables
from feedwarden.storage import new_run_dir

log = logging.getLogger(__name__)

# Reference SQL (DuckDB, tables registered as views under their names).
EVENT_LOG_DEDUP_SQL = r"""
SELECT log_file, min(line_no) AS first_line_no, line, CAST(count(*) AS INTEGER) AS n_copies
FROM event_lines
WHERE NOT regexp_full_match(line, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
GROUP BY log_file, line
"""


def event_log_scan(
    spark: SparkSession, data_dir: str, types: tuple[str, ...] = ENABLED_EVENT_TYPES, output_dir: str | None = None
) -> DataFrame:
    """Decoded events of the enabled types plus corrupt lines, which are also quarantined."""
    t = Tables(spark, data_dir)
    scanned = scan_events(t.event_lines, types)
    out = output_dir or new_run_dir(spark, "event_log_scan")
    scanned.where("corrupt").select("log_file", "line_no", "raw").write.mode("overwrite").parquet(f"{out}/quarantine")
    # Per-file counts stay a table beside the quarantine; only the totals reach the log.
    per_file = spark.read.parquet(f"{out}/quarantine").groupBy("log_file").agg(F.count("*").alias("n_corrupt"))
    per_file.write.mode("overwrite").parquet(f"{out}/quarantine_by_file")
    totals = spark.read.parquet(f"{out}/quarantine_by_file").agg(
        F.count("*").alias("files"), F.sum("n_corrupt").alias("lines")
    ).collect()[0]
    if totals["files"]:
        log.warning(
            "%s corrupt event lines in %s log files quarantined under %s", totals["lines"], totals["files"], out
        )
    return scanned


def event_sid_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner (feed, pass policy or local file) of each event's signature id."""
    t = Tables(spark, data_dir)
    e = scan_events(t.event_lines).where(~F.col("corrupt") & F.col("signature_id").isNotNull())
    return attribute_sids(e, "signature_id", t.sid_ranges).select(
        "log_file", "line_no", "event_type", "signature_id", "owner"
    )


def event_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line of a log file once, with its first line number and copy count."""
    d = distinct_lines(Tables(spark, data_dir).event_lines)
    return d.select("log_file", F.col("line_no").alias("first_line_no"), "line", "n_copies")


def alert_summary_by_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert and drop events per signature."""
    t = Tables(spark, data_dir)
    return ev.alert_summary_by_signature(ev.unique_valid_events(t.event_lines, ("alert", "drop")), t.sid_ranges)


def drop_events_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly drop events per owning feed or policy."""
    t = Tables(spark, data_dir)
    return ev.drop_events_hourly(ev.unique_valid_events(t.event_lines, ("drop",)), t.sid_ranges)


def flow_volume_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flow-event volume per transport protocol."""
    t = Tables(spark, data_dir)
    return ev.flow_volume_by_protocol(ev.unique_valid_events(t.event_lines, ("flow",)))


def event_traffic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: events that link to recorded traffic by flow id, and those that do not."""
    t = Tables(spark, data_dir)
    events = ev.unique_valid_events(t.event_lines, ENABLED_EVENT_TYPES)
    return ev.event_traffic_reconciliation(events, t.traffic_records)
