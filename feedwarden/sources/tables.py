"""Access to the input tables, stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "ioc_sources",
    "rule_files",
    "address_groups",
    "app_protocols",
    "sid_ranges",
    "feed_payloads",
    "feed_lines",
    "rule_lines",
    "traffic_records",
    "event_lines",
    "rule_versions",
    "rule_version_lines",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for every input table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
