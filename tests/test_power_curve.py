"""Best means, rolling threshold power, effort clusters and backfilled thresholds against direct searches.
All rides are made up for these tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from wattlake.operators import activities, effort_clusters, power_curve, samples
from wattlake.operators.ingest import SUMMARY_COLUMNS

SAMPLES = "athlete_id long, activity_id string, seq int, power double"
RIDES = "athlete_id long, activity_id string, start_time timestamp_ntz, route string, ftp int"
START = dt.datetime(2024, 3, 1, 8)


def best_mean(power, seconds):
    watts = [0.0 if p is None or p == 65535 else p for p in power]
    if len(watts) < seconds or all(p is None or p == 65535 for p in power):
        return None
    return max(sum(watts[i:i + seconds]) / seconds for i in range(len(watts) - seconds + 1))


def made_up_rides(rng):
    rides = []
    for i in range(24):
        start = START + dt.timedelta(days=rng.choice([0, 0, 1, 3, 4, 90]), hours=rng.choice([0, 0, 5])) if i % 8 else None
        power = [rng.choice([None, 65535.0, 0.0, 100.0, 200.0, 300.0]) for _ in range(rng.choice([0, 3, 6, 9]))]
        rides.append((i % 3, f"r{i}", start, "power" if i % 7 else "heart_rate", 250, power))
    return rides + [(0, "blank", START, "power", 250, [None, 65535.0] * 5)]


def tables(spark, rides):
    rows = [(a, r, i * 2, p) for a, r, *_, power in rides for i, p in enumerate(power)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SAMPLES), spark.createDataFrame([r[:5] for r in rides], RIDES)


def test_power_duration_curve_equals_a_direct_search(spark):
    rides = made_up_rides(random.Random(2))
    expected = {}
    for athlete, ride, start, route, _, power in rides:
        for seconds in (2, 5, 8):
            best = best_mean(power, seconds) if route == "power" else None
            if best is not None:
                row = (-best, start is None, start or START, ride)
                expected[athlete, seconds] = min(expected.get((athlete, seconds), row), row)
    found = power_curve.power_duration_curve(*tables(spark, rides), seconds=(2, 5, 8)).collect()
    assert len(found) == len(expected) > 5
    for r in found:
        worst, unknown, start, ride = expected[r.athlete_id, r.duration_s]
        assert math.isclose(r.best_power, -worst) and (r.activity_id, r.start_time) == (ride, None if unknown else start)


def test_best_of_the_last_days_equals_a_direct_search(spark):
    rng = random.Random(3)
    clocks = [0, 1, 43_200, 86_399]
    rows = [(i % 2, f"r{i}", START.replace(hour=0) + dt.timedelta(days=rng.randrange(12), seconds=rng.choice(clocks)) if i % 9 else None,
             rng.choice([None, float(rng.randrange(100))])) for i in range(120)]
    rides = spark.createDataFrame(rows, "athlete_id long, activity_id string, start_time timestamp_ntz, value double")
    found = {r.activity_id: r.best for r in power_curve.best_of_last_days(rides, "value", 5).collect()}
    for athlete, ride, start, _ in rows:
        near = [v for a, _, s, v in rows if a == athlete and s and start and v is not None and start - dt.timedelta(days=5) <= s <= start]
        assert found[ride] == (max(near) if near else None), ride
    assert len(found) == len(rows)


def test_dynamic_ftp_of_short_and_long_rides(spark):
    rides = [(1, "long", START, "power", 250, [200.0] * 1200), (1, "short", START + dt.timedelta(days=90), "power", 260, [900.0]),
             (1, "later", START + dt.timedelta(days=91), "power", 260, [None] * 1300), (1, "run", START, "heart_rate", 250, [999.0] * 1200)]
    found = {r.activity_id: (r.ftp, r.best_20min, r.ftp_estimate) for r in power_curve.dynamic_ftp(*tables(spark, rides)).collect()}
    assert found == {"long": (250, 200.0, 190.0), "short": (260, None, 190.0), "later": (260, None, None)}


def test_blocks_are_near_the_mean_of_their_own_cluster(spark):
    rng = random.Random(4)
    kinds = [(0.0, 0.0, 0.0, 0.0), (3.0, 0.0, 1.0, 0.0), (0.0, 3.0, 0.0, 1.0), (5.0, 5.0, 5.0, 5.0), (1.0, 1.0, 1.0, 1.0)]
    rows = [(i, *(x + round(rng.gauss(0, 0.8), 1) for x in rng.choice(kinds))) for i in range(2000)]
    points = spark.createDataFrame(rows, "block_id long, x0 double, x1 double, x2 double, x3 double")
    cluster = {r.block_id: r.cluster for r in effort_clusters.cluster_efforts(points).collect()}
    assert set(cluster.values()) == set(range(8))
    means = [[sum(r[a] for r in own) / len(own) for a in range(1, 5)] for k in range(8) for own in [[r for r in rows if cluster[r[0]] == k]]]
    far = [math.dist(r[1:], means[cluster[r[0]]]) > 1.01 * min(math.dist(r[1:], m) for m in means) for r in rows]
    assert sum(far) <= 0.01 * len(rows)
    same = {}
    assert all(same.setdefault(r[1:], cluster[r[0]]) == cluster[r[0]] for r in rows)
    coarse = points.select("block_id", (F.col("x0") > 1).cast("double").alias("x0"), (F.col("x1") > 1).cast("double").alias("x1"),
                           F.lit(0.0).alias("x2"), F.lit(0.0).alias("x3"))
    assert effort_clusters.cluster_efforts(coarse).select("cluster").distinct().count() == 4  # one for each different point
    assert effort_clusters.cluster_efforts(points.limit(0)).count() == 0


def test_backfill_takes_the_latest_or_the_nearest_later_value(spark):
    def ride(name, day, thhr, vo2max=None, kind="Bike"):
        values = {"athlete_id": 1, "activity_id": name, "start_time": START + dt.timedelta(days=day), "unknown_110": kind,
                  "unknown_11": thhr, "unknown_0": vo2max}
        return tuple(values.get(c) for c in SUMMARY_COLUMNS)

    types = {"athlete_id": "long", "start_time": "timestamp_ntz", "unknown_11": "int", "unknown_0": "double", "total_distance": "double",
             "avg_temperature": "int"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in SUMMARY_COLUMNS)
    rides = [ride("a", 0, None), ride("b", 0, 100), ride("c", 0, 160), ride("d", 1, None), ride("e", 2, 180, 50.0), ride("f", 3, None, 60.0),
             ride("run", 0, None, kind="Run")]
    found = activities.backfilled(spark.createDataFrame(rides, schema))
    rows = [(1, name, i, 101.0, True) for name in "abcd" for i in range(60)]
    effect = samples.backfill_effect(found, spark.createDataFrame(rows, "athlete_id long, activity_id string, seq int, heart_rate double, has_hr boolean")
                                     .withColumns({"power": F.lit(None).cast("double"), "cadence": F.lit(80.0), "ts": F.lit(None).cast("timestamp_ntz"),
                                                   "source_file": F.lit("x"), "has_power": F.lit(False)}))
    got = {r.activity_id: tuple(r)[3:] for r in effect.collect()}
    # thhr, vo2max, etrimp, each by the latest and by the nearest later value; 101 bpm is zone 1 of 180 and zone 4 of 100
    assert got == {"a": (180, 100, 60.0, 50.0, 1.0, 4.0), "b": (100, 100, 60.0, 50.0, 4.0, 4.0), "c": (160, 160, 60.0, 50.0, 1.0, 1.0),
                   "d": (160, 160, 60.0, 50.0, 1.0, 1.0)}
