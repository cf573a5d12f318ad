"""Approximate quantiles against exact ranks, and report laws, on built rows."""

import numpy as np

from wattlake.operators.interval_reports import label_intensity_quartiles
from wattlake.operators.samples import heart_rate_percentiles, zone_time


def _rank_ok(values, q, got, slack=0.01):
    """``got`` is a value whose ascending rank lies within slack·n of q·n."""
    v = np.sort(np.asarray(values))
    n = len(v)
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    target = q * n
    return got in v and lo - slack * n - 1 <= target <= hi + slack * n + 1


def test_heart_rate_percentiles(spark):
    rng = np.random.default_rng(11)
    rows = []
    for athlete, n in ((1, 5000), (2, 37), (3, 1)):
        for i, h in enumerate(rng.integers(60, 200, n)):
            rows.append((athlete, f"r{i % 3}", i, float(h) if (i + athlete) % 50 else None))
    df = spark.createDataFrame(rows, "athlete_id long, activity_id string, seq int, heart_rate double")
    got = {r.athlete_id: r for r in heart_rate_percentiles(df).collect()}
    for athlete in (1, 2, 3):
        values = [r[3] for r in rows if r[0] == athlete and r[3] is not None]
        assert got[athlete].n_samples == len(values)
        assert _rank_ok(values, 0.5, got[athlete].hr_p50)
        assert _rank_ok(values, 0.9, got[athlete].hr_p90)


def test_label_intensity_quartiles(spark):
    rng = np.random.default_rng(12)
    blocks = [(1 + i % 4, f"a{i % 40}", i, "Tempo" if i % 3 else "Threshold",
               None if i % 17 == 0 else float(rng.integers(100, 400))) for i in range(3000)]
    intervals = spark.createDataFrame(blocks, "athlete_id long, activity_id string, block_id long, "
                                              "interval_label string, avg_power double")
    ftp = spark.createDataFrame([(1 + a % 4, f"a{a}", 200 + a) for a in range(40)],
                                "athlete_id long, activity_id string, ftp int")
    got = {r.interval_label: r for r in label_intensity_quartiles(intervals, ftp).collect()}
    ftps = {(1 + a % 4, f"a{a}"): 200 + a for a in range(40)}
    for label in ("Tempo", "Threshold"):
        values = [p / ftps[(a, r)] for a, r, _, lab, p in blocks if lab == label and p is not None]
        assert got[label].n == len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, q, getattr(got[label], col))


def test_zone_shares_sum_to_one(spark):
    rows = [(1, "r", i, ["z1", "z2", None][i % 3]) for i in range(100)] + [(2, "s", 0, "z5")]
    df = spark.createDataFrame(rows, "athlete_id long, activity_id string, seq int, hr_zone string")
    out = zone_time(df).collect()
    for ride in ("r", "s"):
        assert abs(sum(r.share for r in out if r.activity_id == ride) - 1.0) < 1e-12
    assert sum(r.seconds for r in out if r.activity_id == "r") == 100
