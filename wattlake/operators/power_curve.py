"""Best sustained power of rides, and what it says about an athlete's threshold.

Power is taken second by second in ``seq`` order; a missing reading, or the value devices write for
none, counts as 0 W. Best means of all durations come from one running sum per ride, so the work does not
grow with the duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS

DURATIONS = (5, 60, 300, 1200, 3600)
NO_READING = 65535
FTP_SECONDS = 1200
FTP_SHARE = 0.95   # of the best 20 minutes
FTP_DAYS = 90
DAY_MICROS = 86_400_000_000


def best_means(samples: DataFrame, seconds: tuple[int, ...]) -> DataFrame:
    """Per ride with a power reading: ``best_<seconds>``, the highest mean over so many samples in a row
    (NULL for shorter rides)."""
    order = Window.partitionBy(*RIDE_KEYS).orderBy("seq")
    power = F.when(F.col("power") != NO_READING, F.col("power"))
    run = samples.select(*RIDE_KEYS, "seq", power.alias("read")).withColumns({
        "n": F.row_number().over(order),
        "sum": F.sum(F.coalesce("read", F.lit(0.0))).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    run = run.withColumns({f"mean_{s}": F.when(F.col("n") >= s, (F.col("sum") - F.coalesce(F.lag("sum", s).over(order), F.lit(0.0))) / s)
                           for s in seconds})
    return (run.groupBy(*RIDE_KEYS).agg(F.count("read").alias("readings"), *(F.max(f"mean_{s}").alias(f"best_{s}") for s in seconds))
            .where("readings > 0").drop("readings"))


def power_duration_curve(samples: DataFrame, thresholds: DataFrame, seconds: tuple[int, ...] = DURATIONS) -> DataFrame:
    """Per athlete and duration: the best mean power over all power rides, and the ride that holds it.

    Of equal values the earliest ride counts (without a start: last), then the smallest id.
    """
    rides = thresholds.where("route = 'power'").select(*RIDE_KEYS, "start_time")
    best = best_means(samples.join(rides, list(RIDE_KEYS), "left_semi"), seconds).join(rides, list(RIDE_KEYS))
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("duration_s"), F.col(f"best_{s}").alias("best_power")) for s in seconds)))
    order = F.struct((-F.col("b.best_power")).alias("worst"), F.col("start_time").isNull().alias("unknown"), "start_time", ACTIVITY)
    return (best.select(*RIDE_KEYS, "start_time", each.alias("b")).where("b.best_power is not null")
            .groupBy(ATHLETE, F.col("b.duration_s").alias("duration_s")).agg(F.min(order).alias("first"))
            .select(ATHLETE, "duration_s", (-F.col("first.worst")).alias("best_power"), f"first.{ACTIVITY}", "first.start_time"))


def best_of_last_days(rides: DataFrame, value: str, days: int) -> DataFrame:
    """Adds ``best``: the highest ``value`` of the athlete's rides in the ``days`` up to each ride's start.

    Both ends count, to the microsecond. A ride's window is the same day up to its start, the
    whole days before, and the end of the first day, whose rides are sent ahead to
    the day where they are last needed. No task holds more than one day of an
    athlete's rides, and the days between are one row each.
    """
    day = F.to_date("start_time")
    clock = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), F.col("start_time"))
    known = rides.where("start_time is not null").withColumns({"_day": day, "_clock": clock})
    ahead = known.select(ATHLETE, F.date_add("_day", days).alias("_day"), "_clock", F.col(value).alias("_old"))
    both = known.unionByName(ahead, allowMissingColumns=True).withColumn("_new", F.when(F.col("_old").isNull(), F.col(value)))
    today = Window.partitionBy(ATHLETE, "_day").orderBy("_clock").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(ATHLETE, "_day").orderBy(F.desc("_clock")).rangeBetween(Window.unboundedPreceding, 0)
    both = both.withColumns({"_today": F.max("_new").over(today), "_first": F.max("_old").over(after)}).where(F.col(ACTIVITY).isNotNull())
    between = Window.partitionBy(ATHLETE).orderBy(F.unix_date("_day")).rangeBetween(1 - days, -1)
    daily = known.groupBy(ATHLETE, "_day").agg(F.max(value).alias("_best")).select(
        ATHLETE, "_day", F.max("_best").over(between).alias("_between"))
    found = both.join(daily, [ATHLETE, "_day"]).withColumn("best", F.greatest("_today", "_first", "_between")).select(*rides.columns, "best")
    return found.unionByName(rides.where("start_time is null").withColumn("best", F.lit(None).cast("double")))


def dynamic_ftp(samples: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Threshold power of every power ride as the athlete's rides of the last 90 days suggest it.

    ``best_20min`` is NULL for rides shorter than that or without readings, ``ftp_estimate`` where no ride
    of the 90 days has one. Later rides never change an estimate.
    """
    rides = thresholds.where("route = 'power'").select(*RIDE_KEYS, "start_time", "ftp")
    best = best_means(samples.join(rides, list(RIDE_KEYS), "left_semi"), (FTP_SECONDS,)).withColumnRenamed(f"best_{FTP_SECONDS}", "best_20min")
    found = best_of_last_days(rides.join(best, list(RIDE_KEYS), "left"), "best_20min", FTP_DAYS)
    return found.select(*RIDE_KEYS, "start_time", "ftp", "best_20min", (FTP_SHARE * F.col("best")).alias("ftp_estimate"))
