"""Streams that share one store of uploads."""

from pyspark.sql import functions as F

from wattlake import session
from wattlake.operators import ingest


def test_tasks_hold_a_bounded_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    # made-up rides of ten records each
    records = spark.range(600).selectExpr(
        "concat('uploads/1/r', id div 10, '.fit') as file_path", "id div 300 as athlete_id", "cast(id % 10 as int) as seq",
        "map('power', string(id)) as fields")
    kept = records.selectExpr("athlete_id", "concat('r', regexp_extract(file_path, 'r([0-9]+)', 1)) as activity_id",
                              "file_path", "file_path as source_file").distinct()
    samples = ingest.build_samples(ingest.ride_records(records, kept))
    assert samples.rdd.getNumPartitions() == 13
    assert samples.count() == 600
    assert samples.groupBy("activity_id").agg({"seq": "max"}).where("`max(seq)` = 9").count() == 60
