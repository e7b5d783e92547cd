"""The life of every indicator over successive fetch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.joins import bounded_broadcast


def number_counted_runs(listed: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs that count for each source, in order: source, run_id, run_start, seq (from 1).

    A run counts for a source if it listed any valid indicator of it. ``listed`` has source,
    run_id and indicator; ``runs`` has run_id and run_start. There is one row per
    source and run, so a source's window holds as many rows as there were runs.
    """
    order = Window.partitionBy("source").orderBy("run_start", "run_id")
    counted = listed.select("source", "run_id").distinct().join(bounded_broadcast(runs), "run_id")
    return counted.withColumn("seq", F.row_number().over(order))


def listing_stretches(listed: DataFrame, counted: DataFrame) -> DataFrame:
    """Each stretch of counted runs in a row that list an indicator.

    Columns: source, indicator, first_seq, last_seq, first_seen, last_seen, n_runs.
    """
    placed = listed.join(bounded_broadcast(counted), ["source", "run_id"])
    # Within a stretch the run's number and the indicator's own count of runs grow together.
    own = Window.partitionBy("source", "indicator").orderBy("seq")
    placed = placed.withColumn("stretch", F.col("seq") - F.row_number().over(own))
    return placed.groupBy("source", "indicator", "stretch").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("run_start").alias("first_seen"),
        F.max("run_start").alias("last_seen"),
        F.count("*").alias("n_runs"),
    ).drop("stretch")


def indicator_history(stretches: DataFrame, counted: DataFrame) -> DataFrame:
    """Per source and indicator: when it was listed, how often it came back, whether it still is listed."""
    last = bounded_broadcast(counted.groupBy("source").agg(F.max("seq").alias("_last")))
    life = stretches.groupBy("source", "indicator").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_runs").alias("n_runs"),
        (F.count("*") - 1).alias("n_returns"),
        F.max("last_seq").alias("_seq"),
    )
    return life.join(last, "source").select(
        "source", "indicator", "first_seen", "last_seen", "n_runs", "n_returns", (F.col("_seq") == F.col("_last")).alias("listed")
    )
