"""Reports over labelled intervals: time in effort, best blocks, monthly mix and more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS
from wattlake.functions.columns import month_start


def time_in_effort(intervals: DataFrame) -> DataFrame:
    """Seconds, blocks and rides per athlete and label, work and rest alike."""
    return intervals.groupBy(ATHLETE, "interval_label").agg(
        F.sum("duration_s").cast("long").alias("seconds"),
        F.count(F.lit(1)).alias("blocks"),
        F.count_distinct(ACTIVITY).alias("rides"),
    )


def label_best_blocks(intervals: DataFrame, k: int = 3) -> DataFrame:
    """Each athlete's ``k`` work blocks of highest normalized power per label."""
    w = Window.partitionBy(ATHLETE, "interval_label").orderBy(
        F.col("np_power").desc(), F.col("start_ts").asc_nulls_last(), F.col(ACTIVITY).asc(),
        F.col("block_id").asc())
    return (
        intervals.filter((F.col("status") == 1) & F.col("np_power").isNotNull())
        .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        .select(ATHLETE, "interval_label", F.col("rank").cast("int"), ACTIVITY, "block_id", "start_ts",
                "duration_s", "np_power")
    )


def monthly_label_mix(intervals: DataFrame) -> DataFrame:
    """Per athlete and month: seconds per label and their share of the month's interval time."""
    per = intervals.filter(F.col("start_ts").isNotNull()).groupBy(
        ATHLETE, month_start(F.col("start_ts")).alias("month"), "interval_label"
    ).agg(F.sum("duration_s").cast("long").alias("seconds"))
    total = F.sum("seconds").over(Window.partitionBy(ATHLETE, "month"))
    return per.withColumn("share", F.col("seconds") / total)


def midnight_crossing_blocks(intervals: DataFrame, clean: DataFrame) -> DataFrame:
    """Blocks whose own UTC day differs from their activity's start day."""
    days = clean.select(ATHLETE, ACTIVITY, F.col("day").alias("activity_day"))
    return (
        intervals.filter(F.col("start_ts").isNotNull())
        .withColumn("block_day", F.to_date("start_ts"))
        .join(days, list(RIDE_KEYS), "inner")
        .filter(~F.col("activity_day").eqNullSafe(F.col("block_day")))
        .select(ATHLETE, ACTIVITY, "block_id", "activity_day", "block_day", "duration_s")
    )


def label_intensity_quartiles(intervals: DataFrame, thresholds: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of block intensity (mean power ÷ FTP) per label.

    ``percentile_approx`` merges bounded partial sketches per label, so a
    label holding most blocks does not gather them in one task.
    """
    ftp = thresholds.select(ATHLETE, ACTIVITY, "ftp")
    df = intervals.filter(F.col("avg_power").isNotNull()).join(ftp, list(RIDE_KEYS), "inner")
    q = F.percentile_approx(F.col("avg_power") / F.col("ftp"), [0.25, 0.5, 0.75], accuracy)
    return df.groupBy("interval_label").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "interval_label", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def ef_by_label_monthly(intervals: DataFrame) -> DataFrame:
    """Per athlete, month and label: blocks, seconds and mean efficiency factor."""
    return intervals.filter(F.col("ef").isNotNull() & F.col("start_ts").isNotNull()).groupBy(
        ATHLETE, month_start(F.col("start_ts")).alias("month"), "interval_label"
    ).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("duration_s").cast("long").alias("seconds"),
        F.avg("ef").alias("mean_ef"),
    )
