"""Properties of work/rest segmentation, normalized power and decoupling on built rides."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake import session
from wattlake.operators.effort import build_intervals, power_profile
from wattlake.operators.features import label_load_ewma

SCHEMA = ("athlete_id long, activity_id string, seq int, ts timestamp_ntz, power double, heart_rate double, "
          "cadence double, is_work int, hr_zone string, etrimp_points int, route string, ftp int, source_file string")


def _ride(spark, flags, power=None, hr=None, athlete=1, activity="r1"):
    import datetime as dt
    t0 = dt.datetime(2024, 5, 1, 23, 50)
    rows = []
    for i, f in enumerate(flags):
        p = power[i] if power is not None else (300.0 if f else 100.0)
        h = hr[i] if hr is not None else 140.0
        rows.append((athlete, activity, i, t0 + dt.timedelta(seconds=i), p, h, 90.0, f, "z3", 3, "power", 250,
                     activity + ".fit"))
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(1, 40)), min_size=1, max_size=12))
def test_blocks_partition_the_ride(spark, runs):
    flags = [f for f, n in runs for _ in range(n)]
    blocks = build_intervals(_ride(spark, flags)).orderBy("block_id").collect()
    assert sum(b.duration_s for b in blocks) == len(flags)
    assert [b.block_id for b in blocks] == list(range(1, len(blocks) + 1))
    statuses = [b.status for b in blocks]
    assert all(a != b for a, b in zip(statuses, statuses[1:]))
    assert all(b.duration_s > 15 for b in blocks if b.status == 0)
    assert [b.next_duration_s for b in blocks] == [b.duration_s for b in blocks[1:]] + [0]


def test_short_rest_at_ride_ends_is_bridged(spark):
    flags = [0] * 10 + [1] * 40 + [0] * 20 + [1] * 30 + [0] * 15
    blocks = build_intervals(_ride(spark, flags)).orderBy("block_id").collect()
    assert [(b.status, b.duration_s) for b in blocks] == [(1, 50), (0, 20), (1, 45)]


def test_constant_power_gives_that_np_and_no_decoupling(spark):
    n = 200
    df = _ride(spark, [1] * n, power=[220.0] * n)
    prof = power_profile(df, ["athlete_id", "activity_id"]).first()
    assert math.isclose(prof.np, 220.0)
    assert prof.decoupling == 0.0


def test_np_and_decoupling_match_direct_computation(spark):
    rng = np.random.default_rng(3)
    n = 181
    power = [None if i % 37 == 0 else float(v) for i, v in enumerate(rng.integers(50, 400, n))]
    hr = [float(v) for v in rng.integers(100, 170, n)]
    df = _ride(spark, [1] * n, power=power, hr=hr)
    prof = power_profile(df, ["athlete_id", "activity_id"]).first()

    def np_of(values):
        s = np.array([np.nan if v is None else v for v in values])
        if len(s) < 30:
            return np.nanmean(s)
        m = [np.nanmean(s[max(0, i - 29):i + 1]) for i in range(len(s))]
        return float(np.nanmean(np.array(m) ** 4) ** 0.25)

    half = n // 2
    ef1 = np_of(power[:half]) / np.mean(hr[:half])
    ef2 = np_of(power[half:]) / np.mean(hr[half:])
    assert math.isclose(prof.np, np_of(power), rel_tol=1e-12)
    assert math.isclose(prof.decoupling, 100 * (ef1 - ef2) / ef1, rel_tol=1e-9)


def test_short_blocks_and_missing_power(spark):
    df = _ride(spark, [1] * 50, power=[None] * 50)
    prof = power_profile(df, ["athlete_id", "activity_id"]).first()
    assert prof.np is None and prof.decoupling == 0.0
    df = _ride(spark, [1] * 120, power=[None] * 60 + [200.0] * 60)
    assert power_profile(df, ["athlete_id", "activity_id"]).first().decoupling is None


def test_results_do_not_depend_on_other_rides_or_partitioning(spark):
    a = _ride(spark, [0] * 20 + [1] * 30 + [0] * 5 + [1] * 40, activity="a")
    b = _ride(spark, [1] * 10 + [0] * 50, athlete=2, activity="b")
    alone = {tuple(r) for r in build_intervals(a).collect()}
    mixed = {tuple(r) for r in build_intervals(a.unionByName(b).repartition(5)).filter(F.col("activity_id") == "a")
             .collect()}
    assert alone == mixed


def test_label_loads_are_dealt_out_to_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    first, second = cfg.all_labels()[:2]
    # made-up blocks: ten athletes with one label on their first and one on their last of thirty days
    blocks = spark.range(20).selectExpr(
        "id div 2 as athlete_id", "timestamp'2024-03-01 08:00:00' + make_interval(0, 0, 0, 29 * (id % 2)) as start_ts",
        f"if(id % 2 = 0, '{first}', '{second}') as interval_label", "60 as duration_s")
    loads = label_load_ewma(blocks)
    assert loads.rdd.getNumPartitions() == 13
    assert loads.count() == 10 * 2 * 30
    assert loads.agg({"seconds": "sum"}).first()[0] == 20 * 60
