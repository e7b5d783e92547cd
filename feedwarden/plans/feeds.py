"""Feed-file jobs: scanning, cleaning, validation, de-duplication and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators import indicators as ind
from feedwarden.operators import analytics
from feedwarden.plans.pipeline import Pipeline
from feedwarden.sources.feeds import sources_without_lines
from feedwarden.storage import new_run_dir

# Reference SQL (DuckDB, tables registered as views under their names).
FEED_SCAN_LINES_SQL = """
SELECT s.source, l.file, l.line_no, l.line
FROM feed_lines l JOIN ioc_sources s ON l.file = s.file
"""

FILE_LINE_COUNTS_SQL = """
WITH feed AS (
  SELECT file FROM feed_lines UNION SELECT file FROM ioc_sources
), rule AS (
  SELECT file FROM rule_lines UNION SELECT file FROM rule_files
)
SELECT 'feed' AS kind, f.file, (SELECT count(*) FROM feed_lines l WHERE l.file = f.file) AS n_lines FROM feed f
UNION ALL
SELECT 'rule' AS kind, r.file, (SELECT count(*) FROM rule_lines l WHERE l.file = r.file) AS n_lines FROM rule r
"""


def feed_scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines tagged with their catalogue source; warns for sources without a file."""
    p = Pipeline(spark, data_dir)
    sources_without_lines(p.t.feed_lines, p.t.ioc_sources)
    return p.scanned


def feed_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candidate token per line that is not blank, a comment or a leading comma."""
    return ind.feed_clean_lines(Pipeline(spark, data_dir).scanned)


def indicator_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose token is a strict IPv4 host."""
    return ind.indicator_hosts(Pipeline(spark, data_dir).scanned)


def indicator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose token is an address with a length, netmask or hostmask."""
    return ind.indicator_networks(Pipeline(spark, data_dir).scanned)


def indicator_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical indicators per source."""
    return Pipeline(spark, data_dir).dedup


def indicator_cap(spark: SparkSession, data_dir: str, max_rules: int | None = 1000) -> DataFrame:
    """At most ``max_rules`` indicators per source, lowest addresses first, with their rank."""
    return Pipeline(spark, data_dir, max_rules).capped


def rule_assign_sids(spark: SparkSession, data_dir: str, max_rules: int | None = 1000) -> DataFrame:
    """Rule ids numbered from each source's base id."""
    return Pipeline(spark, data_dir, max_rules).numbered.select("source", "indicator", "sid")


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line counts per feed and rule file, zero for listed files without lines."""
    p = Pipeline(spark, data_dir)
    return analytics.file_line_counts(p.t.feed_lines, p.t.rule_lines, p.t.ioc_sources, p.t.rule_files)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped, rejected, valid and distinct counts per catalogue source."""
    p = Pipeline(spark, data_dir)
    return analytics.feed_quality_report(p.classified, p.dedup, p.t.ioc_sources)


def rejected_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Lines that are neither blank, comments nor valid indicators, with a reason.

    The quarantined rows are also written as their own Parquet table.
    """
    p = Pipeline(spark, data_dir)
    rejected = p.classified.where(F.col("status") == "rejected").select(
        "source", "file", "line_no", "line", "token", "reason"
    )
    out = output_dir or new_run_dir(spark, "rejected_line_quarantine")
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def special_indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators that would block the protected network, private or loopback space, or /8 and wider."""
    p = Pipeline(spark, data_dir)
    return analytics.special_indicator_report(p.dedup, p.home)
