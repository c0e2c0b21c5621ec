"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs expect: zone-free stamps, runtime re-planning, skew splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; the jobs need a shared folder for "
        "checkpoints and work tables"
    )


def work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tessera-{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df` as a Parquet table in the cluster's shared checkpoint folder.

    Later steps read the files, so a lost executor costs one read, not the
    whole lineage, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = f"{work_root(spark, label)}/rows.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
