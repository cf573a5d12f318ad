"""Spark session helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall-clock times, adaptive execution
# (coalescing small shuffles and splitting skewed join partitions at run time).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wattlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


ROWS_PER_TASK = 100_000


def spread(df, keys):
    """Partition ``df`` by ``keys`` into as many tasks as its number of rows asks for.

    A task that sorts its rows for several windows holds them several times, so the number of
    tasks has to grow with the table. The rows are counted first; stored ones are cheap to count.
    """
    return df.repartition(1 + df.count() // ROWS_PER_TASK, *keys)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, saved models and job state.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Where neither is set, a folder below the session's warehouse location
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is taken and
    registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = opt.get() if opt.isDefined() else None
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = opt.get() if opt.isDefined() else path
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Write ``df`` once below the shared folder and read it back.

    Cuts the lineage before a job reads the same rows many times (model
    fits, fold loops), so a lost executor costs a re-read, not a recompute
    of everything upstream.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
