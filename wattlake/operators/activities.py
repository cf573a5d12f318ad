"""Cleaning activity summaries and deriving the thresholds the ride jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ACTIVITY, ATHLETE
from wattlake.functions.columns import nonzero_or

CLEAN_COLUMNS = (
    "athlete_id", "activity_id", "source_file", "start_time", "day", "start_clock", "activity_type",
    "activity_cat", "distance_km", "total_ascent", "avg_speed", "avg_power", "normalized_power",
    "max_power", "threshold_power", "avg_cadence", "avg_heart_rate", "max_heart_rate", "manufacturer",
    "vo2max", "age", "thhr", "avg_temperature",
)

# Thresholds filled from the athlete's other cycling rides: forward only, or forward then back.
FILL_FORWARD = ("threshold_power",)
FILL_BOTH_WAYS = ("thhr", "vo2max")


def rename_device_fields(df: DataFrame) -> DataFrame:
    """Give device-specific field names their meaning; harmless if repeated."""
    return df.withColumnsRenamed({
        "unknown_110": "activity_type", "unknown_0": "vo2max", "unknown_1": "age", "unknown_11": "thhr",
    })


def distance_km(metres: Column, min_metres: float = 100) -> Column:
    """Metres above ``min_metres`` to km, rounded half away from zero to 2 places; others unchanged."""
    return F.when(metres > min_metres, F.round(metres / 1000, 2)).otherwise(metres)


def categorize(activity_type: Column) -> Column:
    return F.when(activity_type.isin(*cfg.CYCLING_TYPES), "cycling").otherwise("other")


def set_temperature(temp: Column, activity_type: Column, start: Column) -> Column:
    """Outdoor types with no reading take the start month's value; indoor types and
    'unknown' get a fixed room value, replacing any reading."""
    by_month = F.try_element_at(F.array(*[F.lit(t) for t in cfg.MONTHLY_TEMPERATURE]), F.month(start))
    return (
        F.when(activity_type.isin(*cfg.INDOOR_TYPES), F.lit(cfg.INDOOR_TEMPERATURE))
        .when(activity_type == "unknown", F.lit(cfg.UNKNOWN_TYPE_TEMPERATURE))
        .when(temp.isNull() & activity_type.isin(*cfg.OUTDOOR_TYPES), by_month)
        .otherwise(temp)
        .cast("int")
    )


def fill_thresholds(df: DataFrame, later: str | None = "latest") -> DataFrame:
    """Fill missing thresholds from the athlete's other cycling rides that have a start.

    A NULL takes the latest strictly earlier non-NULL value (ordered by start,
    then activity id). A THHR or VO2max still NULL then takes a later value: the
    athlete's ``latest`` one, the ``nearest`` one, or none (``later=None``). Rows that are not cycling or have no start neither
    give nor take.

    The scan is split by start day, so one athlete's rides are spread over
    many tasks: rides are filled from earlier rides of the same day, then
    from the last value of the athlete's earlier days (a window over one row
    per day), and finally from the athlete's latest value (an aggregate).
    """
    cols = FILL_FORWARD + FILL_BOTH_WAYS
    donor = (F.col("activity_cat") == "cycling") & F.col("start_time").isNotNull()
    base = df.withColumn("_donor", donor).withColumn("_day", F.to_date("start_time"))
    order = F.struct("start_time", ACTIVITY)
    keys = [ATHLETE, "_donor"]

    def latest(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    def earliest(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    in_day = Window.partitionBy(*keys, "_day").orderBy("start_time", ACTIVITY).rowsBetween(
        Window.unboundedPreceding, -1)
    base = base.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(in_day) for c in cols})
    per_day = base.groupBy(*keys, "_day").agg(*[latest(c).alias(f"_day_{c}") for c in cols])
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(*keys, "_day", *[
        F.last(f"_day_{c}", ignorenulls=True).over(earlier_days).alias(f"_carry_{c}") for c in cols])
    # a value still missing has none before it, so the nearest later one is the athlete's first
    pick = {"latest": latest, "nearest": earliest}.get(later, lambda c: F.first(F.lit(None).cast(df.schema[c].dataType)))
    overall = base.groupBy(*keys).agg(*[pick(c).alias(f"_all_{c}") for c in FILL_BOTH_WAYS])
    joined = base.join(carry, [*keys, "_day"], "left").join(overall, keys, "left")
    fills = {}
    for c in cols:
        filled = F.coalesce(F.col(c), F.col(f"_in_{c}"), F.col(f"_carry_{c}"))
        if c in FILL_BOTH_WAYS:
            filled = F.coalesce(filled, F.col(f"_all_{c}"))
        fills[c] = F.when(F.col("_donor"), filled).otherwise(F.col(c))
    return joined.withColumns(fills).select(*df.columns)


def clean_activities(raw: DataFrame, later: str | None = "latest") -> DataFrame:
    """Raw summaries to clean activities: names, start split, km, types, temperatures, fills.

    ``later`` says which later value fills a threshold that no earlier ride has (:func:`fill_thresholds`).
    """
    df = rename_device_fields(raw)
    atype = F.when(F.col("manufacturer").isin(*cfg.INDOOR_MAKERS), F.lit("Bike Indoor")).otherwise(
        F.col("activity_type"))
    atype = F.coalesce(atype, F.lit("unknown"))
    df = df.withColumns({
        "day": F.to_date("start_time"),
        "start_clock": F.date_format("start_time", "HH:mm:ss"),
        "distance_km": distance_km(F.col("total_distance")),
        "activity_type": atype,
    })
    df = df.withColumns({
        "activity_cat": categorize(F.col("activity_type")),
        "avg_temperature": set_temperature(F.col("avg_temperature"), F.col("activity_type"), F.col("start_time")),
    })
    return fill_thresholds(df, later).select(*CLEAN_COLUMNS)


def backfilled(raw: DataFrame) -> DataFrame:
    """Activities whose THHR or VO2max comes from a later ride: the clean row with the latest value
    (``latest``), with the nearest one (``nearest``), each a struct of all clean columns."""
    keys = [ATHLETE, ACTIVITY]

    def cleaned(later: str | None, name: str) -> DataFrame:
        return clean_activities(raw, later).select(*keys, F.struct("*").alias(name))

    rows = cleaned("latest", "latest").join(cleaned("nearest", "nearest"), keys).join(cleaned(None, "before"), keys)
    filled = [F.col(f"before.{c}").isNull() & F.col(f"latest.{c}").isNotNull() for c in FILL_BOTH_WAYS]
    return rows.where(filled[0] | filled[1]).drop("before")


def effective_thresholds(clean: DataFrame, default_ftp: int = cfg.DEFAULT_FTP,
                         default_thhr: int = cfg.DEFAULT_THHR) -> DataFrame:
    """Route, FTP and threshold heart rate per activity after fills and defaults.

    Power rides are cycling activities with a positive mean power; all
    others are scored on heart rate only.
    """
    route = F.when((F.col("activity_cat") == "cycling") & F.coalesce(F.col("avg_power") > 0, F.lit(False)),
                   "power").otherwise("heart_rate")
    return clean.select(
        ATHLETE, ACTIVITY, "start_time", "activity_cat", route.alias("route"), "threshold_power", "thhr",
        nonzero_or(F.col("threshold_power"), default_ftp).cast("int").alias("ftp"),
        nonzero_or(F.col("thhr"), default_thhr).cast("int").alias("thhr_used"),
    )
