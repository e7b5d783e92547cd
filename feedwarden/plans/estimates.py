"""Approximate reports, the review sample and the behaviour classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators import classifier, estimates, traffic
from feedwarden.plans.pipeline import Pipeline


def approx_distinct_sources_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and estimated distinct sources per deciding rule."""
    return estimates.approx_distinct_sources_per_rule(Pipeline(spark, data_dir).verdicts)


def approx_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter source addresses by record count."""
    return estimates.approx_top_talkers(Pipeline(spark, data_dir).t.traffic_records)


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of record size per protocol and verdict action."""
    return estimates.approx_bytes_quantiles(Pipeline(spark, data_dir).verdicts)


def approx_feed_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of each pair of feeds' indicator sets."""
    p = Pipeline(spark, data_dir)
    return estimates.feed_similarity(p.dedup, p.t.ioc_sources)


def verdict_review_sample(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 17) -> DataFrame:
    """A seeded uniform sample of judged records per verdict action and deciding source."""
    return estimates.verdict_review_sample(Pipeline(spark, data_dir).verdicts, k, seed)


def listed_source_addresses(p: Pipeline) -> DataFrame:
    """Source addresses of recorded traffic that some indicator (uncapped) holds."""
    listed = traffic.listed_addresses(p.t.traffic_records.select("src_ip"), traffic.indicator_block_index(p.dedup))
    return listed.select(F.col("address").alias("src_ip")).distinct()


def listed_behavior_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlisted external sources by resemblance to listed ones (higher is closer)."""
    p = Pipeline(spark, data_dir)
    home = p.home
    feats = classifier.source_features(
        p.t.traffic_records, listed_source_addresses(p), lambda c: traffic.in_home(c, home)
    ).cache()
    model = classifier.fit_scorer(feats)
    scored = classifier.score_sources(model, feats)
    return scored.where(F.col("label") == 0).select("src_ip", "n_records", "n_targets", "score")
