"""Sketch-based estimates, a seeded review sample and feed similarity.

Distinct counts use HyperLogLog++ and quantiles use Spark's approximate
percentile digest; both are mergeable partial aggregates, so a month of
traffic is one pass with map-side combining and no per-key collection.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.joins import bounded_broadcast

# Relative standard deviation of the HyperLogLog++ sketch (well inside a 5% bound).
HLL_RSD = 0.01
# Percentile digest accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Addresses that a sketch of frequent items keeps at once.
TRACKED_ADDRESSES = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_sources_per_rule(verdicts: DataFrame) -> DataFrame:
    """Exact hits and HyperLogLog++ distinct source count per deciding rule."""
    return verdicts.where(F.col("sid").isNotNull()).groupBy("sid").agg(
        F.count("*").alias("hits"),
        F.approx_count_distinct("src_ip", HLL_RSD).cast("double").alias("n_src_est"),
    )


def approx_top_talkers(records: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Source addresses holding at least about ``report_share`` of distinct records, with estimated counts.

    Each task keeps a sketch of frequent items, of the same size for any number of
    addresses, and the sketches are merged. A count is off by less than 4 / ``TRACKED_ADDRESSES``
    of all records, so a threshold between the shares that must and must not be reported is safe.
    """
    most = math.ceil(1 / report_share) + 1  # no more addresses can hold that share
    top = F.expr(f"approx_top_k(src_ip, {most}, {TRACKED_ADDRESSES})")
    found = records.select("record_id", "src_ip").dropDuplicates(["record_id"]).agg(F.count("*").alias("n"), top.alias("top"))
    found = found.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * report_share)
    return found.select(F.col("item").alias("src_ip"), F.col("count").alias("n_est"))


def approx_bytes_quantiles(verdicts: DataFrame) -> DataFrame:
    """Exact count and approximate median, p90 and p99 of bytes per protocol and action."""
    v = verdicts.where(F.col("bytes").isNotNull()).withColumn("proto", F.lower("proto"))
    q = F.percentile_approx("bytes", QUANTILES, PERCENTILE_ACCURACY)
    g = v.groupBy("proto", "action").agg(F.count("*").alias("n"), q.alias("_q"))
    return g.select(
        "proto",
        "action",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def feed_similarity(dedup: DataFrame, sources: DataFrame) -> DataFrame:
    """Jaccard similarity of every pair of sources that both have indicators (exact).

    Intersections come from each indicator's list of sources, which is
    bounded by the catalogue size, not by the data; source pairs are built
    from the catalogue-sized list of sources with indicators.
    """
    ords = bounded_broadcast(sources.select("source", "ord"), 10_000)
    d = dedup.select("source", "indicator").join(ords, "source")
    sizes = d.groupBy("source", "ord").agg(F.count("*").alias("n"))
    lists = d.groupBy("indicator").agg(F.array_sort(F.collect_set(F.struct("ord", "source"))).alias("s"))

    def pairs(arr):
        idx = F.sequence(F.lit(0), F.size(arr) - 1)
        return F.flatten(
            F.transform(
                idx,
                lambda i: F.transform(
                    F.filter(idx, lambda j: j > i),
                    lambda j: F.struct(arr[i]["source"].alias("a"), arr[j]["source"].alias("b")),
                ),
            )
        )

    inter = (
        lists.where(F.size("s") >= 2)
        .select(F.explode(pairs(F.col("s"))).alias("p"))
        .groupBy(F.col("p.a").alias("source_a"), F.col("p.b").alias("source_b"))
        .agg(F.count("*").alias("n_both"))
    )
    all_pairs = sizes.agg(F.array_sort(F.collect_list(F.struct("ord", "source", "n"))).alias("s")).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("s") - 1),
                    lambda i: F.transform(
                        F.filter(F.sequence(F.lit(0), F.size("s") - 1), lambda j: j > i),
                        lambda j: F.struct(
                            F.col("s")[i]["source"].alias("source_a"),
                            F.col("s")[j]["source"].alias("source_b"),
                            F.col("s")[i]["n"].alias("n_a"),
                            F.col("s")[j]["n"].alias("n_b"),
                        ),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    j = all_pairs.join(inter, ["source_a", "source_b"], "left").withColumn("n_both", F.coalesce("n_both", F.lit(0)))
    return j.select(
        "source_a",
        "source_b",
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).cast("double").alias("jaccard_est"),
    )


def verdict_review_sample(verdicts: DataFrame, k: int = 50, seed: int = 17) -> DataFrame:
    """Exactly min(k, size) uniformly chosen records per (action, source) stratum.

    Each record gets a seeded 64-bit hash of its id; the k smallest hashes of a
    stratum form a uniform random subset that the same seed reproduces. The
    per-stratum top-k runs as a partial group limit before the shuffle, so a
    huge stratum never reaches one task whole.
    """
    keyed = verdicts.withColumn("_h", F.xxhash64(F.col("record_id"), F.lit(seed)))
    w = Window.partitionBy("action", "source").orderBy("_h", "record_id")
    picked = keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return picked.select("action", "source", "record_id", "sid", "ts", "src_ip", "dest_ip")
