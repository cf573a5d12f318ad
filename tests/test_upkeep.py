"""Stored tables: merges write only what changes, and a refresh ends equal to a rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from wattlake.plans import upkeep
from wattlake.session import job_dir
from wattlake.sources.store import Layout, TableStore
from wattlake.sources.tables import read_raw

RIDES = {"rides": Layout(("ride", "seq"), ("ride",), ("ride",))}


def rides_table(spark, rows):
    return spark.createDataFrame(rows, "ride string, seq int, power double, extras map<string,string>")


def test_merge_replaces_groups_and_repeats_without_writing(spark):
    root = job_dir(spark, "store")
    store = TableStore(spark, root, RIDES, buckets=4)
    store.merge("rides", rides_table(spark, [("a", 0, 1.0, {"x": "1"}), ("a", 1, None, None), ("b", 0, 2.0, {}), ("c", 0, 3.0, {})]))
    store.commit()
    late = rides_table(spark, [("a", 0, 1.0, {"x": "2"}), ("b", 0, 2.0, {}), ("d", 0, 4.0, {})])
    scope = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "ride string")
    version = store.next_version()
    changed = {r.ride for r in store.merge("rides", late, scope).collect()}
    assert changed == {"a", "c", "d"}  # b is as it was
    assert len(TableStore(spark, root, RIDES, buckets=4).versions("rides")) == 1  # not committed yet
    store.commit()
    again = TableStore(spark, root, RIDES, buckets=4)
    assert sorted((r.ride, r.seq, r.power) for r in again.read("rides").collect()) == [("a", 0, 1.0), ("b", 0, 2.0), ("d", 0, 4.0)]
    assert tuple(again.difference("rides", version).first()) == ("rides", 4, 3, 1, 2)
    assert again.merge("rides", late, scope).count() == 0 and len(again.versions("rides")) == 2
    only = spark.createDataFrame([("d",), ("c",)], "ride string")
    assert [r.power for r in again.read("rides", only).collect()] == [4.0]


def test_a_whole_merge_takes_other_data_and_empty_tables(spark):
    store = TableStore(spark, job_dir(spark, "store"), RIDES)
    with pytest.raises(LookupError):
        store.read("rides")
    store.replace("rides", rides_table(spark, []))
    assert store.read("rides").count() == 0
    store.merge("rides", rides_table(spark, [("a", 0, None, None)]))
    store.merge("rides", rides_table(spark, [("b", 0, None, None)]))
    assert [r.ride for r in store.read("rides").collect()] == ["b"]


def rows_of(df):
    """All rows, floats to nine digits, as sums may add up in another order."""
    def plain(value):
        return f"{value:.9g}" if isinstance(value, float) else sorted(value.items()) if isinstance(value, dict) else value
    return sorted(str([plain(v) for v in r]) for r in df.collect())


def test_refresh_equals_rebuild_and_leaves_other_athletes_alone(spark, data_root):
    raw = read_raw(spark, os.path.join(data_root, "sf0.01"))
    # two batches; the second holds the re-uploads and one athlete's later rides
    athlete = raw.files.agg(F.min("athlete_id")).first()[0]
    late = F.col("file_path").contains("backup/") | ((F.col("athlete_id") == athlete) & (F.length("file_path") % 2 == 0))
    old, new = raw.files.where(~late), raw.files.where(late)
    store = upkeep.stored_tables(spark, job_dir(spark, "refreshed"))
    upkeep.rebuild(store, upkeep.files_only(raw, old))
    since = store.next_version()
    upkeep.refresh(store, raw, new)
    fresh = upkeep.stored_tables(spark, job_dir(spark, "rebuilt"))
    upkeep.rebuild(fresh, raw)
    uploaders = {r[0] for r in new.select("athlete_id").distinct().collect()}
    for name in upkeep.TABLES:
        assert rows_of(store.read(name)) == rows_of(fresh.read(name)), name
        for version in [v[0] for v in store.versions(name) if v[0] >= since]:
            written = spark.read.parquet(f"{store.root}/{name}_changed/version={version}")
            assert {r[0] for r in written.select("athlete_id").distinct().collect()} <= uploaders, name
    found = {r.table_name: r for r in upkeep.changes(store, since).collect()}
    assert all(r.rows_after == r.rows_before + r.added - r.removed for r in found.values()) and found["samples"].added > 0
    versions = {name: store.versions(name) for name in upkeep.TABLES}
    upkeep.refresh(store, raw, new)
    assert {name: store.versions(name) for name in upkeep.TABLES} == versions
