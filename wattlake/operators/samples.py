"""Per-second sample jobs: enrichment, heart-rate load, zone time and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS
from wattlake.functions.columns import round_half_even
from wattlake.operators.activities import effective_thresholds

ENRICHED_COLUMNS = (
    "athlete_id", "activity_id", "seq", "ts", "power", "heart_rate", "cadence", "is_work", "hr_zone",
    "etrimp_points",
)


def heart_rate_zone(h, thhr):
    """z1–z5 with upper edges 0.68, 0.83, 0.94, 1.05 × THHR and 250; open below, closed above."""
    e1, e2, e3, e4 = (thhr * r for r in cfg.ZONE_EDGES)
    return (
        F.when((h <= 0) | (h > cfg.ZONE_CEILING) | h.isNull(), F.lit(None).cast("string"))
        .when(h <= e1, "z1").when(h <= e2, "z2").when(h <= e3, "z3").when(h <= e4, "z4")
        .otherwise("z5")
    )


def enrich(samples: DataFrame, thresholds: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Samples with imputed heart rate, zone, load points and, on power rides, the work flag.

    Keeps the internal columns ``route``, ``ftp`` and ``source_file`` for the
    interval job, and those named by ``keep``. Activities with unusable zone edges, and power rides with
    no power reading at all, are left out (see ``rejected_files``).
    """
    th = thresholds.filter(F.col("thhr_used") * cfg.ZONE_EDGES[-1] < cfg.ZONE_CEILING).select(
        ATHLETE, ACTIVITY, "route", "ftp", "thhr_used")
    ride = Window.partitionBy(*RIDE_KEYS)
    around = ride.orderBy("seq").rowsBetween(-cfg.SMOOTH_HALF_WIDTH, cfg.SMOOTH_HALF_WIDTH)
    df = samples.join(th, list(RIDE_KEYS), "inner")
    is_power = F.col("route") == "power"
    df = df.withColumn("_powered", F.count("power").over(ride) > 0).filter(~is_power | F.col("_powered"))
    hr = F.when(~F.col("has_hr"), F.col("thhr_used") * cfg.NO_HR_SHARE).otherwise(
        F.coalesce(F.col("heart_rate"), F.lit(cfg.MISSING_HR)))
    smoothed = F.avg("power").over(around)
    work = F.when(is_power, F.when(smoothed >= cfg.WORK_RATIO * F.col("ftp"), 1).otherwise(0))
    df = df.withColumns({"heart_rate": hr, "is_work": work.cast("int")})
    zone = heart_rate_zone(F.col("heart_rate"), F.col("thhr_used"))
    points = F.coalesce(
        F.element_at(F.create_map(*[x for i in range(1, 6) for x in (F.lit(f"z{i}"), F.lit(i))]), zone),
        F.lit(0))
    return df.withColumns({"hr_zone": zone, "etrimp_points": points.cast("int")}).select(
        *ENRICHED_COLUMNS, "route", "ftp", "source_file", *keep)


def activity_load(enriched: DataFrame) -> DataFrame:
    """eTRIMP per activity: summed zone points over 60, rounded half to even to 2 places."""
    return enriched.groupBy(*RIDE_KEYS).agg(
        round_half_even(F.sum("etrimp_points") / 60.0, 2).alias("etrimp"))


def score_activities(clean: DataFrame, enriched: DataFrame, default: float = cfg.DEFAULT_LOAD) -> DataFrame:
    """Clean activities with their eTRIMP; ``default`` where an activity has no enriched samples."""
    return clean.join(activity_load(enriched), list(RIDE_KEYS), "left").withColumn(
        "etrimp", F.coalesce(F.col("etrimp"), F.lit(float(default))))


def backfill_effect(backfilled: DataFrame, samples: DataFrame) -> DataFrame:
    """Thresholds and load of backfilled activities with the latest and with the nearest later value.

    ``backfilled`` is the result of :func:`wattlake.operators.activities.backfilled`, stored, and ``samples`` need
    hold its activities only.
    """
    keys = list(RIDE_KEYS)

    def scored(name: str) -> DataFrame:
        clean = backfilled.select(f"{name}.*")
        rows = score_activities(clean, enrich(samples, effective_thresholds(clean)))
        return rows.select(*keys, "start_time", *(F.col(c).alias(f"{c}_{name}") for c in ("thhr", "vo2max", "etrimp")))

    return scored("latest").join(scored("nearest").drop("start_time"), keys).select(
        *keys, "start_time", *(f"{c}_{name}" for c in ("thhr", "vo2max", "etrimp") for name in ("latest", "nearest")))


def zone_time(enriched: DataFrame) -> DataFrame:
    """Seconds and share of each heart-rate zone per activity (a NULL zone is its own group)."""
    per_zone = enriched.groupBy(ATHLETE, ACTIVITY, "hr_zone").agg(F.count(F.lit(1)).alias("seconds"))
    total = F.sum("seconds").over(Window.partitionBy(*RIDE_KEYS))
    return per_zone.withColumn("share", F.col("seconds") / total)


def sensor_coverage(rides: DataFrame) -> DataFrame:
    """Channel presence, drop-out shares, repeated records and largest time gap per activity.

    ``rides`` holds one typed row per distinct record with ``copies``, the
    number of raw rows it stood for, and key-presence flags.
    """
    w = Window.partitionBy(*RIDE_KEYS).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    df = rides.withColumn("_prev", F.last("ts", ignorenulls=True).over(w))
    gap = F.when(F.col("ts").isNotNull(), F.timestamp_diff("SECOND", F.col("_prev"), F.col("ts")))

    def null_share(col: str):
        return F.avg(F.col(col).isNull().cast("double"))

    return df.groupBy(*RIDE_KEYS).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("key_power").alias("has_power"),
        null_share("power").alias("power_null_share"),
        F.max("key_hr").alias("has_hr"),
        null_share("heart_rate").alias("hr_null_share"),
        F.max("key_cadence").alias("has_cadence"),
        null_share("cadence").alias("cadence_null_share"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_records"),
        F.coalesce(F.max(gap), F.lit(0)).cast("long").alias("max_gap_s"),
    )


def session_vs_samples(summaries: DataFrame, samples: DataFrame) -> DataFrame:
    """Device summary means next to means recomputed from the recorded samples."""
    means = samples.groupBy(*RIDE_KEYS).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("power").alias("power_mean"),
        F.avg("heart_rate").alias("hr_mean"),
    )
    s = summaries.select(ATHLETE, ACTIVITY, "avg_power", "avg_heart_rate")
    return means.join(s, list(RIDE_KEYS), "inner").select(
        ATHLETE, ACTIVITY, "n_samples", "avg_power", "power_mean",
        (F.col("power_mean") - F.col("avg_power")).alias("power_gap"),
        "avg_heart_rate", "hr_mean",
        (F.col("hr_mean") - F.col("avg_heart_rate")).alias("hr_gap"),
    )


def heart_rate_percentiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of recorded heart rate per athlete.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so an athlete with a third of all samples costs no more memory.
    """
    return samples.filter(F.col("heart_rate").isNotNull()).groupBy(ATHLETE).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.percentile_approx("heart_rate", [0.5, 0.9], accuracy).alias("_q"),
    ).select(ATHLETE, "n_samples", F.col("_q")[0].alias("hr_p50"), F.col("_q")[1].alias("hr_p90"))
