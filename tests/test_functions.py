"""Scalar expressions, zones, the rule table and the closed-form EWMA on small built rows."""

import math

import pytest
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.functions import columns as C
from wattlake.functions.ewma import with_ewmas
from wattlake.operators.effort import classify
from wattlake.operators.samples import heart_rate_zone


def test_file_names(spark):
    rows = [("uploads/1/a b.FIT",), ("uploads/1/backup/x.y.fit",), ("uploads/2/noext",), ("uploads/2/ü.gpx",)]
    df = spark.createDataFrame(rows, "p string").select(
        C.file_name(F.col("p")).alias("n"), C.file_stem(F.col("p")).alias("s"),
        C.file_extension(F.col("p")).alias("e"), C.slash_count(F.col("p")).alias("k"))
    assert [tuple(r) for r in df.collect()] == [
        ("a b.FIT", "a b", ".fit", 2), ("x.y.fit", "x.y", ".fit", 3), ("noext", "noext", "", 2),
        ("ü.gpx", "ü", ".gpx", 2)]


def test_parsing(spark):
    df = spark.createDataFrame([("12",), ("12.5",), ("x",), (None,), ("NaN",), ("2024-03-01 10:00:00+02:00",)],
                               "v string")
    out = df.select(C.parse_int(F.col("v")), C.parse_double(F.col("v")), C.parse_utc_time(F.col("v"))).collect()
    assert [r[0] for r in out] == [12, None, None, None, None, None]
    assert [r[1] for r in out] == [12.0, 12.5, None, None, None, None]
    assert str(out[-1][2]) == "2024-03-01 08:00:00"


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-2.5,)], "x double")
    out = [r[0] for r in df.select(C.round_half_even(F.col("x"), 2), C.round_half_even(F.col("x"), 0)).collect()]
    assert out == [0.12, 0.14, 2.5, -2.5]
    zero = [r[0] for r in df.select(C.round_half_even(F.col("x"), 0)).collect()]
    assert zero[2:] == [2.0, -2.0]


def test_heart_rate_zones(spark):
    thhr = 100.0
    hr = [0.0, 0.5, 68.0, 68.01, 83.0, 94.0, 105.0, 105.5, 250.0, 250.5, None]
    df = spark.createDataFrame([(h,) for h in hr], "h double")
    out = [r[0] for r in df.select(heart_rate_zone(F.col("h"), F.lit(thhr))).collect()]
    assert out == [None, "z1", "z1", "z2", "z2", "z3", "z4", "z5", "z5", None, None]


@pytest.mark.parametrize("row,label", [
    ((1.20, 15, 10, 73.0), "Tabata_Micro"),
    ((1.20, 15, 10, None), "VO2 Max (Unclassified)"),
    ((0.70, 2400, 0, 60.0), "Z2_Decoupling_Block"),
    ((0.70, 2399, 0, 60.0), "Z2_Endurance"),
    ((0.70, 2399, 0, 59.0), "Z2 (Unclassified)"),
    ((0.875, 100, 0, 90.0), "Sweet_Spot_Surge"),
    ((0.875, 130, 0, 90.0), "Sweet_Spot"),
    ((0.86, 125, 0, None), "Tempo (Unclassified)"),
    ((0.875, 125, 0, None), "Z1/Coast (Unclassified)"),
    ((1.055, 125, 0, None), "Z1/Coast (Unclassified)"),
    ((5.0, 8, 0, 100.0), "Sprint_Interval"),
    ((None, 100, 0, 90.0), "Z1/Coast (Unclassified)"),
    ((0.3, 100, 0, 90.0), "Z1/Coast (Unclassified)"),
])
def test_interval_rules(spark, row, label):
    df = spark.createDataFrame([row], "i double, d long, r long, c double")
    got = df.select(classify(F.col("i"), F.col("d"), F.col("r"), F.col("c"))).first()[0]
    assert got == label


def _ewma_reference(xs, h):
    a = 1 - 2 ** (-1 / h)
    out, y = [], None
    for x in xs:
        y = x if y is None else (1 - a) * y + a * x
        out.append(y)
    return out


@pytest.mark.parametrize("days", [1, 30, 5000])
def test_ewma_closed_form(spark, days):
    import datetime as dt
    import random
    rnd = random.Random(days)
    xs = [rnd.choice([0.0, 0.0, rnd.uniform(0, 200)]) for _ in range(days)]
    start = dt.date(2010, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), x) for i, x in enumerate(xs)]
    rows += [(2, start + dt.timedelta(days=i), 5.0) for i in range(10)]
    df = spark.createDataFrame(rows, "a long, day date, x double")
    out = with_ewmas(df, ["a"], "day", {"e7": ("x", 7), "e42": ("x", 42)}).filter("a = 1").orderBy("day")
    got = out.select("e7", "e42").collect()
    for h, idx in ((7, 0), (42, 1)):
        ref = _ewma_reference(xs, h)
        for g, r in zip(got, ref):
            assert math.isclose(g[idx], r, rel_tol=1e-9, abs_tol=1e-9)
    other = with_ewmas(df, ["a"], "day", {"e7": ("x", 7)}).filter("a = 2").select("e7").collect()
    assert all(math.isclose(r[0], 5.0) for r in other)


def test_rule_table_is_complete():
    assert len(cfg.INTERVAL_RULES) == 18
    assert len(cfg.all_labels()) == 24


def test_ewma_of_a_day_ignores_later_days(spark):
    import datetime as dt
    start = dt.date(2024, 1, 1)
    base = [(1, start + dt.timedelta(days=i), float(i % 7) * 10) for i in range(60)]
    changed = [(a, d, x + 500.0 if i == 40 else x) for i, (a, d, x) in enumerate(base)]
    spec = {"e": ("x", 7)}

    def run(rows):
        df = spark.createDataFrame(rows, "a long, day date, x double")
        return [r.e for r in with_ewmas(df, ["a"], "day", spec).orderBy("day").collect()]

    a, b = run(base), run(changed)
    assert a[:40] == b[:40]
    assert all(y > x for x, y in zip(a[40:], b[40:]))
