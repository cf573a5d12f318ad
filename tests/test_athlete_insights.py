"""Double recordings, recovery after efforts and personal half-lives against direct searches.
All rides are made up for these tests."""

import datetime as dt
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from wattlake.config import all_labels
from wattlake.operators import double_recordings, half_lives, recovery, ride_matches

START = dt.datetime(2024, 3, 1, 23, 59, 30)


def test_shared_seconds_equal_a_direct_count(spark):
    rng = random.Random(1)
    rows = [(i % 2, f"r{i}", START + dt.timedelta(seconds=first + step, milliseconds=rng.randrange(1000)))
            for i in range(12) for first in [rng.randrange(300)] for step in range(rng.randrange(1, 200)) for _ in range(rng.choice([0, 1, 1, 2]))]
    rows += [(0, "pause", START + dt.timedelta(seconds=s)) for s in (5000, 5600)] + [(0, "inside", START + dt.timedelta(seconds=5300))]
    rows += [(0, "no clock", None), (1, "other athlete", START + dt.timedelta(seconds=5300))]
    held = {}
    for athlete, ride, ts in rows:
        held.setdefault((athlete, ride), set()).update({ts.replace(microsecond=0)} if ts else ())
    want = {(a, r, q): (len(s & t), len(s & t) / min(len(s), len(t)))
            for (a, r), s in held.items() for (b, q), t in held.items() if a == b and r < q and s & t}
    pairs = double_recordings.recorded_together(spark.createDataFrame(rows, "athlete_id long, activity_id string, ts timestamp_ntz"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in pairs.collect()} == want and len(want) > 10
    load = spark.createDataFrame([(a, r, float(i)) for i, (a, r) in enumerate(held)], "athlete_id long, activity_id string, etrimp double")
    place = {key: float(i) for i, key in enumerate(held)}
    for r in double_recordings.with_double_load(pairs, load).collect():
        assert r.double_load == min(place[r.athlete_id, r.activity_id], place[r.athlete_id, r.other_activity_id])
    assert {tuple(r) for r in double_recordings.members(pairs).collect()} == {(a, x) for a, *both in want for x in both}


def test_recovery_reads_measured_heart_rates_only(spark):
    def ride(name, rates, rest=100):
        power = [300.0] * 100 + [0.0] * rest + [300.0] * 100  # of 200 W FTP
        return [(1, name, 2 * i, START + dt.timedelta(seconds=i), p, rates(i), 80.0, "f", True, name != "none")
                for i, p in enumerate(power)]

    schema = "athlete_id long, activity_id string, seq int, ts timestamp_ntz, power double, heart_rate double, cadence double, " \
             "source_file string, has_power boolean, has_hr boolean"
    rides = {"all": lambda i: 200.0 - i / 2, "none": lambda i: None, "odd": lambda i: 0.0 if i < 120 else 251.0, "short": lambda i: 150.0}
    rows = [x for name, rates in rides.items() for x in ride(name, rates, 50 if name == "short" else 100)]
    thresholds = spark.createDataFrame([(1, name, "power", 200, 160) for name in rides],
                                       "athlete_id long, activity_id string, route string, ftp int, thhr_used int")
    found = {r.activity_id: r for r in recovery.heart_rate_recovery(spark.createDataFrame(rows, schema), thresholds).collect()}
    assert set(found) == {"all", "none", "odd"}  # the last effort has no rest after it
    r = found["all"]
    end = r.duration_s - 1
    assert (r.block_id, r.start_ts, r.hr_end, r.hr_60s, r.recovery) == (1, START, 200 - end / 2, 200 - (end + 60) / 2, 30.0)
    assert all(tuple(found[name])[-3:] == (None, None, None) for name in ("none", "odd"))


def direct_r2(load, target, slow, fast):
    columns = [np.ones(len(load))]
    for half_life in (slow, fast):
        alpha, means = 1 - 2 ** (-1 / half_life), [load[0]]
        for x in load[1:]:
            means.append((1 - alpha) * means[-1] + alpha * x)
        columns.append(np.array([0.0, *means[:-1]]))
    known = ~np.isnan(target)
    x, y = np.column_stack(columns)[known], target[known]
    return 1 - ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0])**2).sum() / ((y - y.mean())**2).sum()


def test_half_lives_equal_a_direct_search(spark):
    rng = np.random.default_rng(3)
    load = rng.choice([0.0, 40.0, 90.0, 200.0], 150)
    form = np.where(rng.random(150) < 0.2, rng.normal(1.5, 0.1, 150), np.nan)
    few, flat = np.full(150, np.nan), np.full(150, np.nan)
    few[:4], flat[:6] = [1.0, 2.0, 3.0, 4.0], 1.1
    athletes = {1: (load, form), 2: (load, few), 3: (load, flat), 4: (np.zeros(150), form)}
    days = [(a, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(x)) for a, (loads, _) in athletes.items() for i, x in enumerate(loads)]
    targets = [(a, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(x)) for a, (_, t) in athletes.items() for i, x in enumerate(t) if x == x]
    targets += [(1, dt.date(2024, 1, 1) + dt.timedelta(days=int(np.flatnonzero(np.isnan(form))[0])), float("inf"))]
    found = {r.athlete_id: r for r in half_lives.personal_half_lives(
        spark.createDataFrame(days, "athlete_id long, day date, etrimp double"),
        spark.createDataFrame(targets, "athlete_id long, day date, target_race_ef double")).collect()}
    assert set(found) == {1, 3, 4}
    every = {(s, f): direct_r2(load, form, s, f) for s in range(21, 61) for f in range(1, 21)}
    r = found[1]
    assert r.n == (~np.isnan(form)).sum()
    assert r.r2 == pytest.approx(max(every.values()), abs=1e-9) and every[r.slow_half_life, r.fast_half_life] == pytest.approx(r.r2, abs=1e-9)
    assert r.r2_standard == pytest.approx(every[42, 7], abs=1e-9)
    assert tuple(found[3]) == (3, 6, None, None, None, None)
    assert found[4].r2 == 0  # no load explains nothing


def test_most_similar_earlier_ride_equals_a_direct_search(spark):
    rng = random.Random(5)
    width = len(dict.fromkeys(all_labels()))
    rides = []
    for i in range(400):
        shares = [0.0] * width
        for _ in range(rng.choice([1, 4, 4])):  # many rides hold one kind of effort only
            shares[rng.randrange(3)] += 1.0
        shares = [x / sum(shares) for x in shares]
        if i % 4 == 0:
            shares[3:6] = (y := [rng.random() / 9 for _ in range(3)])
            shares[0] += 1 - sum(y) - sum(shares[:3])
        rides.append((i % 5 // 4, f"r{i}", START + dt.timedelta(hours=rng.randrange(200)), shares, rng.random()))
    schema = "athlete_id long, activity_id string, start_time timestamp_ntz, shares array<double>, ef double"
    for block_rides in (7, 4096):
        found = {r.activity_id: r for r in ride_matches.like_for_like(spark.createDataFrame(rides, schema), block_rides).collect()}
        assert len(found) == len(rides)
        for athlete, name, start, shares, ef in rides:
            earlier = [(sum(abs(x - y) for x, y in zip(shares, s)), t, r, e) for a, r, t, s, e in rides if a == athlete and t < start]
            nearest = min((d for d, *_ in earlier), default=None)
            want = max(((t, r, e) for d, t, r, e in earlier if d <= nearest + 1e-9), default=None)
            r = found[name]
            assert (r.match_id, r.match_ef) == ((want[1], want[2]) if want else (None, None)), name
            assert r.distance == (pytest.approx(nearest, abs=1e-6) if want else None)
            assert r.ef_change == (ef - want[2] if want else None)
