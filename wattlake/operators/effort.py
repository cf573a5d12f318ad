"""Power-based effort measures and interval detection on power rides.

Everything here runs on samples hash-partitioned by (athlete, activity):
windows and aggregates keyed by the ride, or by a ride's block, need a sort
within the partition but no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS
from wattlake.functions.columns import round_half_even

INTERVAL_COLUMNS = (
    "athlete_id", "activity_id", "block_id", "status", "duration_s", "cadence", "avg_hr", "avg_power",
    "start_ts", "next_duration_s", "np_power", "decoupling", "ef", "source_file", "interval_label",
)


def power_profile(samples: DataFrame, keys: list[str], extra_aggs: tuple = ()) -> DataFrame:
    """Per group of ``keys``: sample count, normalized power and aerobic decoupling, unrounded.

    Normalized power: with fewer than 30 rows the mean power; otherwise the
    fourth root of the mean fourth power of the trailing 30-row mean (fewer
    rows at the start, NULL readings skipped). Decoupling splits the group at
    ``n div 2`` and compares efficiency (NP over mean heart rate) of the two
    halves: ``100·(ef1 − ef2)/ef1``; 0 for short groups, a zero or missing
    heart rate, or ``ef1 = 0``; NULL when a half has no power.

    ``extra_aggs`` are further aggregates of the same groups, computed in the
    same aggregation and kept in the output.
    """
    w = Window.partitionBy(*keys).orderBy("seq")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    df = samples.withColumns({
        "_idx": F.row_number().over(w) - 1,
        "_n": n,
        "_m": F.avg("power").over(w.rowsBetween(1 - cfg.NP_WINDOW, 0)),
    })
    df = df.withColumn("_half", (F.col("_idx") >= F.floor(F.col("_n") / 2)).cast("int"))
    wh = Window.partitionBy(*keys, "_half").orderBy("seq").rowsBetween(1 - cfg.NP_WINDOW, 0)
    df = df.withColumn("_mh", F.avg("power").over(wh))
    first, second = F.col("_half") == 0, F.col("_half") == 1
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("power").alias("_mean_power"),
        F.avg(F.pow("_m", 4)).alias("_m4"),
        F.avg(F.when(first, F.col("heart_rate"))).alias("_hr1"),
        F.avg(F.when(second, F.col("heart_rate"))).alias("_hr2"),
        F.avg(F.when(first, F.pow("_mh", 4))).alias("_m4a"),
        F.avg(F.when(second, F.pow("_mh", 4))).alias("_m4b"),
        *extra_aggs,
    )
    np_ = F.when(F.col("n_samples") < cfg.NP_WINDOW, F.col("_mean_power")).otherwise(F.pow("_m4", 0.25))
    ef1 = F.pow("_m4a", 0.25) / F.col("_hr1")
    ef2 = F.pow("_m4b", 0.25) / F.col("_hr2")
    hr_bad = (F.col("_hr1").isNull() | (F.col("_hr1") == 0) | F.col("_hr2").isNull() | (F.col("_hr2") == 0))
    decoupling = (
        F.when(F.floor(F.col("n_samples") / 2) < cfg.DECOUPLING_MIN_HALF, F.lit(0.0))
        .when(hr_bad, F.lit(0.0))
        .when(ef1 == 0, F.lit(0.0))
        .otherwise(100.0 * (ef1 - ef2) / ef1)
    )
    extra = [c for c in agg.columns if not c.startswith("_") and c not in keys and c != "n_samples"]
    return agg.select(*keys, "n_samples", np_.alias("np"), decoupling.alias("decoupling"), *extra)


def ride_power(enriched: DataFrame) -> DataFrame:
    """Per power ride: sample count, NP, intensity factor and decoupling (3 places), in one pass."""
    rides = enriched.filter(F.col("route") == "power")
    prof = power_profile(rides, list(RIDE_KEYS), extra_aggs=(F.first("ftp").alias("ftp"),))
    return prof.select(ATHLETE, ACTIVITY, "n_samples", "np", (F.col("np") / F.col("ftp")).alias("intensity_factor"),
                       round_half_even(F.col("decoupling"), 3).alias("decoupling"))


def ride_normalized_power(enriched: DataFrame) -> DataFrame:
    """Normalized power and intensity factor (NP ÷ FTP) of every power ride."""
    return ride_power(enriched).select(ATHLETE, ACTIVITY, "n_samples", "np", "intensity_factor")


def ride_decoupling(enriched: DataFrame) -> DataFrame:
    """Aerobic decoupling of every power ride taken whole, rounded half to even to 3 places."""
    return ride_power(enriched).select(ATHLETE, ACTIVITY, "n_samples", "decoupling")


def segment_blocks(rides: DataFrame, max_rest: int = cfg.MAX_BRIDGED_REST) -> DataFrame:
    """Number the work/rest blocks of each ride.

    Runs of equal work flag are found (gaps and islands); rest runs of at
    most ``max_rest`` rows become work in one pass, ride ends included; the
    blocks are then the maximal runs of the bridged flag, ``block_id`` from 1.

    A run's length only matters up to ``max_rest``, so its end is looked for
    in a frame of the next ``max_rest`` rows. All windows share the ride's
    ``seq`` order: one sort per ride.
    """
    ride = Window.partitionBy(*RIDE_KEYS).orderBy("seq")
    running = ride.rowsBetween(Window.unboundedPreceding, 0)
    ahead = ride.rowsBetween(1, max_rest)

    def starts(flag: str) -> Column:
        prev = F.lag(flag).over(ride)
        return prev.isNull() | (prev != F.col(flag))

    df = rides.withColumns({
        "_idx": F.row_number().over(ride) - 1,
        "_n": F.count(F.lit(1)).over(Window.partitionBy(*RIDE_KEYS)),
        "_start": starts("is_work"),
    })
    run_first = F.max(F.when(F.col("_start"), F.col("_idx"))).over(running)
    next_start = F.min(F.when(F.col("_start"), F.col("_idx"))).over(ahead)
    df = df.withColumns({"_first": run_first, "_next": next_start})
    run_last = (F.when(F.col("_next").isNotNull(), F.col("_next") - 1)
                .when(F.col("_idx") + max_rest >= F.col("_n") - 1, F.col("_n") - 1)
                .otherwise(F.col("_idx") + max_rest + 1))
    short_rest = (F.col("is_work") == 0) & (run_last - F.col("_first") + 1 <= max_rest)
    df = df.withColumn("status", F.when(short_rest, 1).otherwise(F.col("is_work")))
    df = df.withColumn("block_id", F.sum(starts("status").cast("long")).over(running))
    return df.drop("_idx", "_n", "_start", "_first", "_next")


def _label_rules(intensity: Column, duration: Column, rest: Column, cadence: Column) -> Column:
    """First matching interval rule, else the intensity-only fallbacks."""
    label = None
    for name, (f0, f1), (d0, d1), (r0, r1), (c0, c1) in cfg.INTERVAL_RULES:
        cond = (intensity.between(F.lit(float(f0)), F.lit(float(f1)))
                & duration.between(d0, d1) & rest.between(r0, r1)
                & cadence.between(F.lit(float(c0)), F.lit(float(c1))))
        label = F.when(cond, name) if label is None else label.when(cond, name)
    for name, low, high in cfg.FALLBACK_LABELS:
        cond = intensity > low if high is None else intensity.between(F.lit(float(low)), F.lit(float(high)))
        label = label.when(cond, name)
    return label.otherwise(cfg.COAST_LABEL)


def classify(intensity: Column, duration: Column, rest: Column, cadence: Column) -> Column:
    """Interval label of a block; a NULL in any rule input makes that rule fail."""
    return F.coalesce(_label_rules(intensity, duration, rest, cadence), F.lit(cfg.COAST_LABEL))


def build_intervals(enriched: DataFrame, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Cut every power ride into blocks, measure each block and label it.

    Means skip NULL readings and are rounded half to even to 3 places, as are
    NP and decoupling; EF is the rounded NP over the rounded mean heart rate.
    The label uses mean power ÷ FTP, duration, the next block's duration
    (0 for the last block) and cadence. ``extra_aggs`` are further aggregates of a
    block's samples, added under their names.
    """
    extra_aggs = extra_aggs or {}
    rides = enriched.filter(F.col("route") == "power")
    blocks = segment_blocks(rides)
    keys = [*RIDE_KEYS, "block_id"]
    measured = power_profile(blocks, keys, extra_aggs=(
        F.first("status").alias("status"),
        round_half_even(F.avg("cadence"), 3).alias("cadence"),
        round_half_even(F.avg("heart_rate"), 3).alias("avg_hr"),
        round_half_even(F.avg("power"), 3).alias("avg_power"),
        F.min_by("ts", F.when(F.col("ts").isNotNull(), F.col("seq"))).alias("start_ts"),
        F.first("ftp").alias("ftp"),
        F.first("source_file").alias("source_file"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    ))
    nxt = F.lead("n_samples", 1, 0).over(Window.partitionBy(*RIDE_KEYS).orderBy("block_id"))
    out = measured.select(
        *keys, "status", F.col("n_samples").alias("duration_s"), "cadence", "avg_hr", "avg_power", "start_ts",
        nxt.cast("long").alias("next_duration_s"),
        round_half_even(F.col("np"), 3).alias("np_power"),
        round_half_even(F.col("decoupling"), 3).alias("decoupling"),
        "ftp", "source_file", *extra_aggs,
    )
    ef = F.when((F.col("avg_hr") == 0) | F.col("avg_hr").isNull(), None).otherwise(
        F.col("np_power") / F.col("avg_hr"))
    label = classify(F.col("avg_power") / F.col("ftp"), F.col("duration_s"), F.col("next_duration_s"),
                     F.col("cadence"))
    return out.withColumns({"ef": ef, "interval_label": label, "status": F.col("status").cast("int")}).select(
        *INTERVAL_COLUMNS, *extra_aggs)


def work_rest_profile(intervals: DataFrame) -> DataFrame:
    """Per ride: number and total time of work and rest blocks, and the longest work block."""
    work, rest = F.col("status") == 1, F.col("status") == 0
    return intervals.groupBy(*RIDE_KEYS).agg(
        F.count(F.when(work, 1)).alias("work_blocks"),
        F.count(F.when(rest, 1)).alias("rest_blocks"),
        F.coalesce(F.sum(F.when(work, F.col("duration_s"))), F.lit(0)).cast("long").alias("work_s"),
        F.coalesce(F.sum(F.when(rest, F.col("duration_s"))), F.lit(0)).cast("long").alias("rest_s"),
        F.coalesce(F.max(F.when(work, F.col("duration_s"))), F.lit(0)).cast("long").alias("longest_work_s"),
    )
