"""Incident and audit jobs over recorded traffic, the event log and the history of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators import incidents, indicators
from feedwarden.plans.fetch import current_snapshots, indicator_history
from feedwarden.plans.pipeline import Pipeline
from feedwarden.sources.events import event_log_scan
from feedwarden.sources.tables import Tables
from feedwarden.storage import materialize


def _logged_outcomes(t: Tables) -> DataFrame:
    return incidents.logged_outcomes(event_log_scan(t.event_lines, ("alert", "drop")).where(~F.col("corrupt")))


def enforcement_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records for which the engine's log contradicts the verdict of the published rules."""
    p = Pipeline(spark, data_dir)
    return incidents.contradicted_records(p.t.traffic_records, _logged_outcomes(p.t), p.verdict_index, p.t.sid_ranges)


def ioc_retro_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts of protected hosts with addresses that feeds listed only later, so that no rule could catch them."""
    p = Pipeline(spark, data_dir)
    life = materialize(indicator_history(spark, data_dir).select("source", "indicator", "first_seen"), "first-seen")
    return incidents.contacts_before_listing(p.t.traffic_records, life, p.home)


def compromise_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protected hosts that a listed address could have reached, directly or through other protected hosts.

    Listed is what the current feed snapshots hold, without a cap. Traffic that the engine logged as dropped
    did not get through.
    """
    p = Pipeline(spark, data_dir)
    lines = current_snapshots(spark, data_dir).select("source", F.lit(None).cast("string").alias("file"), "line_no", "line")
    blocks = materialize(indicators.valid_indicators(lines).select("prefix_len", "lo").distinct(), "listed-blocks")
    dropped = _logged_outcomes(p.t).where("logged_action = 'drop'")
    return incidents.reached_hosts(incidents.possible_steps(p.t.traffic_records, dropped, blocks, p.home))
