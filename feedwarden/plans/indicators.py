"""Set reports over each source's indicators: overlap, containment, collapse, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators import analytics
from feedwarden.plans.pipeline import Pipeline


def indicator_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators listed by two or more feeds."""
    p = Pipeline(spark, data_dir)
    return analytics.indicator_feed_overlap(p.dedup, p.t.ioc_sources)


def indicator_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators already covered by another indicator of the same source."""
    return analytics.indicator_containment(Pipeline(spark, data_dir).dedup)


def cidr_collapse_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimal CIDR blocks whose union equals each source's indicators."""
    return analytics.cidr_collapse(Pipeline(spark, data_dir).dedup)


def address_coverage_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses each source (and all together) would block."""
    p = Pipeline(spark, data_dir)
    return analytics.address_coverage(p.dedup, p.t.ioc_sources)
