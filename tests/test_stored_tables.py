"""Stored results follow their input, and folds are dealt evenly. The small stores are cut from the test data."""

import os

from pyspark.sql import functions as F

from wattlake.operators.modelling import assign_folds
from wattlake.plans import batch
from wattlake.session import job_dir


def test_results_follow_changed_input(spark, data_root):
    source, folder = os.path.join(data_root, "sf0.001"), job_dir(spark, "changed-input")
    for name in ("fit_files", "fit_messages", "fit_records"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert batch.activity_overview(spark, folder).count() > 0
    before = batch.enrich_samples(spark, folder).count()
    spark.read.parquet(f"{source}/fit_records.parquet").where("seq < 20").write.mode("overwrite").parquet(f"{folder}/fit_records.parquet")
    after = batch.enrich_samples(spark, folder)
    assert 0 < after.count() < before
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == 0


def test_folds_are_even_and_ignore_partitioning(spark):
    rows = spark.range(1003).select((F.col("id") % 7).alias("athlete_id"),
                                    F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    folds = {tuple(r)[:2]: r.fold for r in assign_folds(rows, 5, 42).collect()}
    sizes = [list(folds.values()).count(k) for k in range(5)]
    assert sum(sizes) == 1003 and max(sizes) - min(sizes) <= 1
    assert folds == {tuple(r)[:2]: r.fold for r in assign_folds(rows.repartition(13), 5, 42).collect()}
