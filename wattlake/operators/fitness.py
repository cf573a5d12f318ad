"""Daily load and the fitness (CTL), fatigue (ATL) and form calendar.

A calendar is one row per athlete and day, gap-free from the athlete's first
to last day with load. Its length is bounded by the number of days, not by
the number of activities or samples, so per-athlete windows stay small even
for an account that uploads a third of all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ATHLETE
from wattlake.functions.ewma import previous_day, with_ewmas

CALENDAR_COLUMNS = (
    "athlete_id", "day", "start_hour", "etrimp", "avg_temperature", "cross_load_yesterday", "ctl_today",
    "atl_today", "form_today", "ctl", "atl", "form",
)


def load_rows(scored: DataFrame) -> DataFrame:
    """Activities that carry load: eTRIMP above 0 and a start day, any category."""
    return scored.filter((F.col("etrimp") > 0) & F.col("day").isNotNull())


def daily_load(scored: DataFrame) -> DataFrame:
    """Per athlete and day with load: activities, eTRIMP, mean temperature, first start hour, cross load."""
    return load_rows(scored).groupBy(ATHLETE, "day").agg(
        F.count(F.lit(1)).alias("activities"),
        F.sum("etrimp").alias("etrimp"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.min(F.hour("start_time")).cast("int").alias("start_hour"),
        F.coalesce(F.sum(F.when(F.col("activity_cat") == "other", F.col("etrimp"))), F.lit(0.0)).alias(
            "cross_etrimp"),
    )


def densify_days(df: DataFrame, keys: list[str], day: str = "day") -> DataFrame:
    """Every day between each key's first and last day; existing rows keep their values.

    Only one row per key (its first and last day) is expanded, then joined
    back on the key and day.
    """
    spans = df.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = spans.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(day))
    return days.join(df, [*keys, day], "left")


def build_calendar(scored: DataFrame) -> DataFrame:
    """Gap-free daily calendar with load, carried-forward temperature and hour,
    yesterday's cross-training load, and same-day and previous-day CTL, ATL and form."""
    daily = daily_load(scored).drop("activities")
    cal = densify_days(daily, [ATHLETE])
    upto = Window.partitionBy(ATHLETE).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cal = cal.withColumns({
        "etrimp": F.coalesce("etrimp", F.lit(0.0)),
        "cross_etrimp": F.coalesce("cross_etrimp", F.lit(0.0)),
        "avg_temperature": F.last("avg_temperature", ignorenulls=True).over(upto),
        "start_hour": F.last("start_hour", ignorenulls=True).over(upto),
    })
    cal = cal.withColumn("cross_load_yesterday", previous_day("cross_etrimp", [ATHLETE], "day"))
    cal = with_ewmas(cal, [ATHLETE], "day", {
        "ctl_today": ("etrimp", cfg.CTL_HALFLIFE), "atl_today": ("etrimp", cfg.ATL_HALFLIFE)})
    cal = cal.withColumn("form_today", F.col("ctl_today") - F.col("atl_today"))
    cal = cal.withColumns({c: previous_day(f"{c}_today", [ATHLETE], "day") for c in ("ctl", "atl", "form")})
    return cal.select(*CALENDAR_COLUMNS)


def weekly_training_load(scored: DataFrame) -> DataFrame:
    """Per athlete and ISO week (named by its Monday): activities, cycling activities, km, load."""
    return scored.filter(F.col("day").isNotNull()).groupBy(
        ATHLETE, F.date_trunc("week", F.col("day")).cast("date").alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("activities"),
        F.count(F.when(F.col("activity_cat") == "cycling", 1)).alias("cycling_activities"),
        F.sum("distance_km").alias("distance_km"),
        F.sum("etrimp").alias("etrimp"),
        F.coalesce(F.sum(F.when(F.col("activity_cat") == "other", F.col("etrimp"))), F.lit(0.0)).alias(
            "cross_etrimp"),
    )


def latest_form(calendar: DataFrame) -> DataFrame:
    """Each athlete's last calendar day with its CTL, ATL and form (an aggregate, no sort)."""
    last = F.max_by(F.struct("day", "ctl_today", "atl_today", "form_today"), F.col("day"))
    return calendar.groupBy(ATHLETE).agg(last.alias("_l")).select(ATHLETE, "_l.*")


def top_load_days(calendar: DataFrame, k: int = 5) -> DataFrame:
    """Each athlete's ``k`` days of highest load (ties: earlier day first)."""
    w = Window.partitionBy(ATHLETE).orderBy(F.col("etrimp").desc(), F.col("day").asc())
    return calendar.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        ATHLETE, F.col("rank").cast("int"), "day", "etrimp", "ctl_today", "atl_today", "form_today")


def rolling_mean_days(df: DataFrame, value: str, days: int = 28) -> DataFrame:
    """Count and mean of ``value`` over each athlete's rows from ``day − days + 1`` to ``day``."""
    w = Window.partitionBy(ATHLETE).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return df.select(
        ATHLETE, "day", value,
        F.count(value).over(w).alias("days_in_window"),
        F.avg(value).over(w).alias(f"ef_{days}d"),
    )
