"""The fetch job and its extractors: landed payloads to per-source feed snapshots."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators import history, indicators, snapshots
from feedwarden.plans.generate import DEFAULT_GENERATED_AT, publish_generated_rules
from feedwarden.plans.pipeline import Pipeline
from feedwarden.sinks import EmptyRuleSetError, GateFailedError
from feedwarden.sources import payloads as pl
from feedwarden.sources.tables import Tables
from feedwarden.storage import materialize, new_run_dir

log = logging.getLogger(__name__)


def _payloads(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, data_dir)
    return t, pl.with_extractor(t.feed_payloads, t.ioc_sources)


def _by(p: DataFrame, attempt: int, column: str, names: tuple[str, ...]) -> DataFrame:
    return p.where((F.col("attempt") == attempt) & F.col(column).isin(*names) & F.col("body").isNotNull())


def feed_extract_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quad in host-list documents and host-list mirrors."""
    _, p = _payloads(spark, data_dir)
    docs = _by(p, 0, "extractor", ("hosts",)).unionByName(_by(p, 1, "backup_extractor", ("hosts",)))
    return pl.extract_hosts(docs).select(*pl.CANDIDATE_COLUMNS)


def feed_extract_cidrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quad/length in range-list documents and in documents reached through a landing page."""
    t, p = _payloads(spark, data_dir)
    direct = _by(p, 0, "extractor", ("cidrs",)).select("payload_id", "run_id", "source", "attempt", "body")
    links = pl.follow_links(p, t.feed_payloads).where(F.col("doc_payload_id").isNotNull())
    linked = p.select("payload_id", "run_id", "attempt", "body").join(
        links.select(F.col("doc_payload_id").alias("payload_id"), "source").distinct(), "payload_id"
    )
    docs = direct.unionByName(linked.select("payload_id", "run_id", "source", "attempt", "body"))
    return pl.extract_cidrs(docs.where(F.col("body").isNotNull())).select(*pl.CANDIDATE_COLUMNS)


def feed_json_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the source's field in the prefixes array of cloud range documents."""
    _, p = _payloads(spark, data_dir)
    return pl.extract_json_prefixes(_by(p, 0, "extractor", ("json_prefixes",))).select(*pl.CANDIDATE_COLUMNS)


def feed_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null ip values of registry API records."""
    _, p = _payloads(spark, data_dir)
    return pl.extract_json_records(_by(p, 0, "extractor", ("json_records",))).select(*pl.CANDIDATE_COLUMNS)


def feed_json_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text scrape of quoted key values in JSON documents, tolerant of truncation."""
    _, p = _payloads(spark, data_dir)
    docs = _by(p, 0, "extractor", ("json_prefixes", "json_records"))
    return pl.extract_json_scrape(docs).select(*pl.CANDIDATE_COLUMNS)


def feed_csv_first_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """First comma field of CSV mirror lines that start with a quad."""
    _, p = _payloads(spark, data_dir)
    return pl.extract_csv_first_column(_by(p, 1, "backup_extractor", ("csv_first_column",))).select(
        *pl.CANDIDATE_COLUMNS
    )


def feed_registry_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quads with optional length from the first two fields of the registry dump."""
    _, p = _payloads(spark, data_dir)
    return pl.extract_registry_dump(_by(p, 0, "extractor", ("registry_dump",))).select(*pl.CANDIDATE_COLUMNS)


def feed_follow_link(spark: SparkSession, data_dir: str, link_prefix: str = pl.DEFAULT_LINK_PREFIX) -> DataFrame:
    """Landing pages resolved to the linked range document of the same run."""
    t, p = _payloads(spark, data_dir)
    return pl.follow_links(p, t.feed_payloads, link_prefix).select(
        "page_payload_id", "run_id", "source", "link", "doc_payload_id"
    )


def _run_candidates(t: Tables, p: DataFrame, scrape_json: bool = False) -> DataFrame:
    return snapshots.run_candidates(pl.extractor_candidates(p, t.feed_payloads, scrape_json=scrape_json), t.ioc_sources)


def feed_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror used only when the primary fetch of the run gave no candidate."""
    t, p = _payloads(spark, data_dir)
    return snapshots.feed_fallback(pl.extractor_candidates(p, t.feed_payloads), t.ioc_sources)


def feed_sort_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text formats' candidates sorted as text with repeats removed, per run and source."""
    t, p = _payloads(spark, data_dir)
    return snapshots.feed_sort_unique(_run_candidates(t, p), t.ioc_sources)


def current_snapshots(
    spark: SparkSession, data_dir: str, upto: tuple | None = None, scrape_json: bool = False
) -> DataFrame:
    """Each catalogue source's current snapshot: source, run_id, line_no, line."""
    t, p = _payloads(spark, data_dir)
    lines = snapshots.snapshot_lines(_run_candidates(t, p, scrape_json), t.ioc_sources)
    return snapshots.latest_snapshots(lines, snapshots.run_order(t.feed_payloads), upto)


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run, source and attempt: whether the download failed, came back empty or gave indicators."""
    t = Tables(spark, data_dir)
    return _outcomes(t.feed_payloads, t.ioc_sources)


def feed_staleness_report(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per source: time since its last successful fetch run, and whether its snapshot is stale.

    ``as_of`` is the time of the last download by default; later ones are ignored.
    """
    t = Tables(spark, data_dir)
    if as_of is None:
        latest = t.feed_payloads.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
        moment = F.timestamp_micros(F.lit(latest).cast("bigint"))
    else:
        moment = F.lit(as_of)
    payloads = t.feed_payloads.where(F.col("fetched_at") <= moment)
    return snapshots.feed_staleness(_outcomes(payloads, t.ioc_sources), snapshots.run_order(payloads), t.ioc_sources, moment)


def _outcomes(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    candidates = pl.extractor_candidates(pl.with_extractor(payloads, sources), payloads).select(
        "run_id", "source", "attempt", F.lit(None).cast("string").alias("file"), F.col("pos").alias("line_no"), F.col("candidate").alias("line")
    )
    valid = indicators.classify_lines(candidates).where(F.col("status") == "valid")
    return snapshots.fetch_outcomes(payloads, sources, valid)


def indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life of every listed indicator over all fetch runs.

    A run without any valid indicator of a source is passed over for that source, so a
    failed download neither ends nor interrupts a listing.
    """
    t, p = _payloads(spark, data_dir)
    candidates = _run_candidates(t, p).select(
        "source", "run_id", F.lit(None).cast("string").alias("file"), F.col("pos").alias("line_no"), F.col("candidate").alias("line")
    )
    valid = indicators.classify_lines(candidates).where(F.col("status") == "valid")
    listed = materialize(valid.select("source", "run_id", "indicator").distinct(), "listed-indicators")
    counted = materialize(history.number_counted_runs(listed, snapshots.run_order(t.feed_payloads)), "counted-runs")
    return history.indicator_history(history.listing_stretches(listed, counted), counted)


def write_snapshots(spark: SparkSession, snaps: DataFrame, output_dir: str) -> None:
    """Write one folder per source, replacing only the sources present in ``snaps``."""
    (
        snaps.repartition("source")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source")
        .parquet(output_dir)
    )
    written = spark.read.schema(snaps.schema).parquet(output_dir)
    for r in written.groupBy("source", "run_id").agg(F.count("*").alias("n")).collect():
        log.info("snapshot %s from run %s: %s lines", r["source"], r["run_id"], r["n"])


def warn_stale_sources(spark: SparkSession, t: Tables, snaps: DataFrame) -> list[str]:
    """Sources whose snapshot is older than the latest run (logged as warnings)."""
    runs = snapshots.run_order(t.feed_payloads)
    last = runs.orderBy(F.col("run_start").desc(), F.col("run_id").desc()).limit(1).collect()
    if not last:
        return []
    stale = [
        r["source"]
        for r in snaps.select("source", "run_id").distinct().where(F.col("run_id") != last[0]["run_id"]).collect()
    ]
    for s in stale:
        log.warning("source %s produced nothing in the latest run; keeping its older snapshot", s)
    return stale


def fetch_feed_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, scrape_json: bool = False
) -> DataFrame:
    """Whole fetch job: current per-source snapshots, written one folder per source."""
    t, _ = _payloads(spark, data_dir)
    snaps = current_snapshots(spark, data_dir, scrape_json=scrape_json)
    out = output_dir or new_run_dir(spark, "fetch_feed_snapshots")
    write_snapshots(spark, snaps, out)
    # The schema is given, as a fetch without any candidate leaves an empty folder.
    written = spark.read.schema(snaps.schema).parquet(out)
    warn_stale_sources(spark, t, written)
    return written.select("source", "run_id", "line_no", "line")


def fetch_feed_snapshots_text_mode(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The fetch job with JSON documents searched as text, so that truncated ones still refresh their source."""
    snaps = fetch_feed_snapshots(spark, data_dir, output_dir, scrape_json=True)
    return snaps.select("source", "line_no", "run_id", "line")


def snapshot_feed_lines(snaps: DataFrame, sources: DataFrame) -> DataFrame:
    """Snapshot lines as the feed files of their sources (file, line_no, line)."""
    return snaps.join(sources.select("source", "file"), "source").select("file", "line_no", "line")


def refresh_rules_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch then generate: snapshots from landed payloads, then the rule set from them.

    The generated file is validated before it is published; any failure
    keeps the previous rule file.
    """
    t = Tables(spark, data_dir)
    out = output_dir or new_run_dir(spark, "refresh_rules_end_to_end")
    snaps = fetch_feed_snapshots(spark, data_dir, f"{out}/snapshots")
    p = Pipeline(spark, data_dir, feed_lines=snapshot_feed_lines(snaps, t.ioc_sources))
    try:
        if not p.gate_passed:
            raise GateFailedError("generated rules failed validation")
        publish_generated_rules(p, f"{out}/rules", DEFAULT_GENERATED_AT)
    except (EmptyRuleSetError, GateFailedError) as exc:
        log.error("%s; the previous rule file stays live", exc)
        return p.assembled.limit(0)
    return p.assembled


def _run_key(spark: SparkSession, t: Tables, run_id: int) -> tuple:
    row = snapshots.run_order(t.feed_payloads).where(F.col("run_id") == run_id).collect()
    if not row:
        raise ValueError(f"unknown run {run_id}")
    return (row[0]["run_start"], run_id)


def rules_as_of(spark: SparkSession, data_dir: str, run_key: tuple) -> DataFrame:
    """Drop rules (source, indicator, sid) the refresh would produce using runs up to ``run_key``."""
    t = Tables(spark, data_dir)
    snaps = current_snapshots(spark, data_dir, upto=run_key)
    p = Pipeline(spark, data_dir, feed_lines=snapshot_feed_lines(snaps, t.ioc_sources))
    return p.generated.select("source", "indicator", "sid")


def ruleset_version_diff(
    spark: SparkSession, data_dir: str, run_a: int | None = None, run_b: int | None = None
) -> DataFrame:
    """Drop rules added, removed or renumbered between the rule sets of two fetch runs.

    By default compares the two latest runs (a run with itself when there is only one).
    """
    t = Tables(spark, data_dir)
    if run_a is None or run_b is None:
        last = (
            snapshots.run_order(t.feed_payloads)
            .orderBy(F.col("run_start").desc(), F.col("run_id").desc())
            .limit(2)
            .collect()
        )
        run_b = last[0]["run_id"]
        run_a = last[-1]["run_id"]
    a = rules_as_of(spark, data_dir, _run_key(spark, t, run_a)).withColumnRenamed("sid", "sid_a")
    b = rules_as_of(spark, data_dir, _run_key(spark, t, run_b)).withColumnRenamed("sid", "sid_b")
    j = a.join(b, ["source", "indicator"], "full")
    change = (
        F.when(F.col("sid_a").isNull(), "added")
        .when(F.col("sid_b").isNull(), "removed")
        .when(F.col("sid_a") != F.col("sid_b"), "renumbered")
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "source", "indicator", "change", "sid_a", "sid_b"
    )
