"""Behaviour score for external sources the feeds do not list.

Each external source address gets a feature vector from its traffic
(volume, spread of targets and ports, protocol mix, packet sizes). Sources
that the feeds list are positives, others are unlabelled. A logistic
regression trained on Spark ML scores every unlisted source by how much its
traffic resembles that of listed ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_records",
    "log_targets",
    "log_ports",
    "log_bytes_per_record",
    "pkts_per_record",
    "share_tcp",
    "share_udp",
    "share_icmp",
    "share_other",
    "share_web",
    "share_ssh",
    "share_dns",
    "share_hot_target",
]


def source_features(records: DataFrame, listed: DataFrame, home_flag) -> DataFrame:
    """One row per external source address with behaviour features and ``label``.

    ``listed`` holds (src_ip) of sources matched by any indicator;
    ``home_flag`` maps an address column to a protected-network flag.
    """
    r = records.select("record_id", "src_ip", "dest_ip", "dest_port", "proto", "bytes", "pkts").dropDuplicates(["record_id"])
    r = r.where(~home_flag(F.col("src_ip")))
    proto = F.lower("proto")
    hot = r.groupBy("dest_ip").agg(F.count("*").alias("_n")).orderBy(F.col("_n").desc()).limit(1)
    hot_ip = [row["dest_ip"] for row in hot.collect()]
    is_hot = F.col("dest_ip").isin(*hot_ip) if hot_ip else F.lit(False)

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    f = r.groupBy("src_ip").agg(
        F.log1p(F.count("*")).alias("log_records"),
        F.log1p(F.approx_count_distinct("dest_ip")).alias("log_targets"),
        F.log1p(F.approx_count_distinct("dest_port")).alias("log_ports"),
        F.log1p(F.coalesce(F.avg("bytes"), F.lit(0.0))).alias("log_bytes_per_record"),
        F.coalesce(F.avg("pkts"), F.lit(0.0)).alias("pkts_per_record"),
        share(proto == "tcp").alias("share_tcp"),
        share(proto == "udp").alias("share_udp"),
        share(proto == "icmp").alias("share_icmp"),
        share(~proto.isin("tcp", "udp", "icmp")).alias("share_other"),
        share(F.col("dest_port").isin(80, 443, 8080, 8443)).alias("share_web"),
        share(F.col("dest_port") == 22).alias("share_ssh"),
        share(F.col("dest_port") == 53).alias("share_dns"),
        share(is_hot).alias("share_hot_target"),
        F.count("*").alias("n_records"),
        F.approx_count_distinct("dest_ip").alias("n_targets"),
    )
    lab = listed.select("src_ip").distinct().withColumn("label", F.lit(1.0))
    return f.join(lab, "src_ip", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def fit_scorer(features: DataFrame, max_iter: int = 50):
    """Fit scaling and a class-weighted logistic regression on labelled sources."""
    pos = features.where("label = 1").count()
    total = features.count()
    w_pos = (total - pos) / max(pos, 1)
    weighted = features.withColumn("w", F.when(F.col("label") == 1, F.lit(w_pos)).otherwise(F.lit(1.0)))
    pipe = MLPipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(labelCol="label", weightCol="w", maxIter=max_iter, regParam=0.01),
        ]
    )
    return pipe.fit(weighted)


def score_sources(model, features: DataFrame) -> DataFrame:
    """Probability that a source behaves like a listed one."""
    scored = model.transform(features)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select("src_ip", "label", "n_records", "n_targets", prob.alias("score"))
