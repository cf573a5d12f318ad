"""Threshold fills against a direct implementation, on built rides with ties, gaps and odd rows."""

import datetime as dt
import random

from wattlake.operators.activities import fill_thresholds


def _direct(rows):
    out = {}
    for athlete in {r["athlete_id"] for r in rows}:
        mine = [r for r in rows if r["athlete_id"] == athlete]
        donors = sorted((r for r in mine if r["activity_cat"] == "cycling" and r["start_time"] is not None),
                        key=lambda r: (r["start_time"], r["activity_id"]))
        for r in mine:
            out[(athlete, r["activity_id"])] = dict(r)
        for i, r in enumerate(donors):
            res = out[(athlete, r["activity_id"])]
            for c in ("threshold_power", "thhr", "vo2max"):
                if r[c] is None:
                    earlier = [d[c] for d in donors[:i] if d[c] is not None]
                    res[c] = earlier[-1] if earlier else None
                    if res[c] is None and c != "threshold_power":
                        every = [d[c] for d in donors if d[c] is not None]
                        res[c] = every[-1] if every else None
    return out


def test_fills_match_direct_implementation(spark):
    rnd = random.Random(5)
    rows = []
    for athlete in (1, 2):
        for i in range(80):
            start = None if rnd.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(
                hours=rnd.choice([0, 0, 3, 26, 50, 51, 400, 1000]) + (i // 10) * 24)
            rows.append({
                "athlete_id": athlete, "activity_id": f"{rnd.randint(0, 999):03d}-{i}",
                "start_time": start, "activity_cat": rnd.choice(["cycling", "cycling", "other"]),
                "threshold_power": rnd.choice([None, None, 200 + i]),
                "thhr": rnd.choice([None, None, None, 150 + i]),
                "vo2max": rnd.choice([None, None, None, None, 40.0 + i]),
            })
    # a tie on the start time, ordered by activity id
    tie = dt.datetime(2024, 3, 1, 8)
    rows += [
        {"athlete_id": 3, "activity_id": "b", "start_time": tie, "activity_cat": "cycling",
         "threshold_power": 300, "thhr": None, "vo2max": None},
        {"athlete_id": 3, "activity_id": "a", "start_time": tie, "activity_cat": "cycling",
         "threshold_power": None, "thhr": 160, "vo2max": None},
        {"athlete_id": 3, "activity_id": "c", "start_time": tie, "activity_cat": "cycling",
         "threshold_power": None, "thhr": None, "vo2max": 55.0},
    ]
    schema = ("athlete_id long, activity_id string, start_time timestamp_ntz, activity_cat string, "
              "threshold_power int, thhr int, vo2max double")
    df = spark.createDataFrame([tuple(r[k] for k in r) for r in rows], schema)
    got = {(r.athlete_id, r.activity_id): r.asDict() for r in fill_thresholds(df).collect()}
    want = _direct(rows)
    assert got.keys() == want.keys()
    for key in want:
        for c in ("threshold_power", "thhr", "vo2max"):
            assert got[key][c] == want[key][c], (key, c, got[key][c], want[key][c])
    assert got[(3, "a")]["threshold_power"] is None and got[(3, "c")]["threshold_power"] == 300
    assert got[(3, "b")]["thhr"] == 160 and got[(3, "a")]["vo2max"] == 55.0
