"""Reports over the decoded event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.timeutil import utc_day, utc_hour
from feedwarden.operators.owners import attribute_sids
from feedwarden.sources.events import FLOW_SCHEMA, decode_events

LATE_LIMIT_US = 5 * 60 * 1_000_000


def unique_valid_events(lines: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Decoded, non-corrupt events of ``types``, each distinct (log_file, line) once."""
    valid = decode_events(lines).where(~F.col("corrupt") & F.col("event_type").isin(*types))
    return valid.drop("line_no", "corrupt", "raw").distinct()


def alert_summary_by_signature(events: DataFrame, sid_ranges: DataFrame) -> DataFrame:
    """Daily alert and drop events per signature with blocked share, sources and owner."""
    e = events.where(F.col("signature_id").isNotNull())
    g = e.groupBy(utc_day(F.col("ts")).alias("day"), "signature_id").agg(
        F.count("*").alias("n_events"),
        F.count(F.when(F.col("alert_action") == "blocked", 1)).alias("n_blocked"),
        F.count_distinct("src_ip").alias("n_src"),
    )
    return attribute_sids(g, "signature_id", sid_ranges).select("day", "signature_id", "owner", "n_events", "n_blocked", "n_src")


def drop_events_hourly(events: DataFrame, sid_ranges: DataFrame) -> DataFrame:
    """Hourly drop events per owning feed or policy (unknown owners form their own group)."""
    e = attribute_sids(events, "signature_id", sid_ranges)
    return e.groupBy(utc_hour(F.col("ts")).alias("hour"), "owner").agg(
        F.count("*").alias("n_drops"),
        F.count_distinct("src_ip").alias("n_src"),
        F.count_distinct("dest_ip").alias("n_dest"),
    )


def flow_volume_by_protocol(events: DataFrame) -> DataFrame:
    """Daily flow-event volume per lower-cased transport protocol."""
    f = events.withColumn("_f", F.from_json(F.col("line"), FLOW_SCHEMA)["flow"])

    def total(name: str):
        return F.coalesce(F.sum(F.coalesce(F.col(f"_f.{name}"), F.lit(0))), F.lit(0)).cast("bigint").alias(name)

    return f.groupBy(utc_day(F.col("ts")).alias("day"), F.lower("proto").alias("proto")).agg(
        F.count("*").alias("n_flows"),
        total("pkts_toserver"),
        total("bytes_toserver"),
        total("bytes_toclient"),
        F.count(F.when(F.col("_f.state") == "closed", 1)).alias("n_closed"),
    )


def event_traffic_reconciliation(events: DataFrame, records: DataFrame) -> DataFrame:
    """Per event type: events linked to a recorded traffic record by flow id, and how."""
    rec = records.select(
        F.col("record_id").alias("flow_id"),
        F.col("src_ip").alias("_rsrc"),
        F.col("dest_ip").alias("_rdst"),
        F.col("ts").alias("_rts"),
        F.col("received_at").alias("_rrecv"),
    ).dropDuplicates(["flow_id"])
    with_id = events.where(F.col("flow_id").isNotNull())
    linked = with_id.join(rec, "flow_id", "left")
    is_linked = F.col("_rts").isNotNull() | F.col("_rrecv").isNotNull() | F.col("_rsrc").isNotNull()
    per = linked.groupBy("event_type").agg(
        F.count("*").alias("_with_id"),
        F.count(F.when(is_linked, 1)).alias("n_linked"),
        F.count(
            F.when(is_linked & (F.col("src_ip") == F.col("_rsrc")) & (F.col("dest_ip") == F.col("_rdst")), 1)
        ).alias("n_same_endpoints"),
        F.count(
            F.when(is_linked & ((F.unix_micros("_rrecv") - F.unix_micros("_rts")) > LATE_LIMIT_US), 1)
        ).alias("n_linked_late"),
    )
    totals = events.groupBy("event_type").agg(
        F.count("*").alias("n_events"), F.count(F.when(F.col("flow_id").isNull(), 1)).alias("n_no_flow_id")
    )
    out = totals.join(per, "event_type", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "event_type",
        z("n_events").alias("n_events"),
        z("n_no_flow_id").alias("n_no_flow_id"),
        z("n_linked").alias("n_linked"),
        (z("_with_id") - z("n_linked")).alias("n_unlinked"),
        z("n_same_endpoints").alias("n_same_endpoints"),
        z("n_linked_late").alias("n_linked_late"),
    )
