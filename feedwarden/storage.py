"""Where jobs keep intermediate tables, checkpoints and published outputs.

Intermediate data goes under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary
folder. Every run takes a fresh sub-folder, so a retried or concurrent run
never reads half-written files of another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/feedwarden/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the shared root if the context has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/feedwarden/rdd-checkpoints")


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used for small, reused intermediates (rule sets, rule indexes, numbered
    rows): the plan behind them runs once, later uses read the written table,
    and a lost executor never forces a recomputation of the lineage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"tables/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)
