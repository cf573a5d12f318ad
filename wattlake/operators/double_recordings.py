"""Activities that two devices recorded at the same time, so that their load counts twice.

The seconds an activity holds are kept as one 60-bit number per minute. Two activities then meet once per
minute rather than once per second, and seconds that repeat fall together before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS
from wattlake.session import materialize

OTHER = "other_activity_id"


def recorded_minutes(samples: DataFrame) -> DataFrame:
    """Per activity and minute: ``seconds``, with a bit for each second that has a sample."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.second("ts"))
    return samples.where("ts is not null").groupBy(
        *RIDE_KEYS, F.to_date("ts").alias("day"), (F.hour("ts") * 60 + F.minute("ts")).alias("minute")
    ).agg(F.bit_or(bit).alias("seconds"))


def recorded_together(samples: DataFrame) -> DataFrame:
    """Pairs of an athlete's activities with seconds in common, their number and share of the shorter one.

    Pauses that hold another activity, and activities that merely follow each other, share no second.
    """
    minutes = materialize(recorded_minutes(samples), "recorded-minutes")
    others = minutes.withColumnsRenamed({ACTIVITY: OTHER, "seconds": "other_seconds"})
    shared = F.sum(F.bit_count(F.col("seconds").bitwiseAND(F.col("other_seconds"))))
    pairs = (minutes.join(others, [ATHLETE, "day", "minute"]).where(F.col(ACTIVITY) < F.col(OTHER))
             .groupBy(*RIDE_KEYS, OTHER).agg(shared.alias("shared_s")).where("shared_s > 0"))
    length = minutes.groupBy(*RIDE_KEYS).agg(F.sum(F.bit_count("seconds")).alias("length"))
    other_length = length.withColumnsRenamed({ACTIVITY: OTHER, "length": "other_length"})
    return pairs.join(length, list(RIDE_KEYS)).join(other_length, [ATHLETE, OTHER]).select(
        *RIDE_KEYS, OTHER, "shared_s", (F.col("shared_s") / F.least("length", "other_length")).alias("share"))


def members(pairs: DataFrame) -> DataFrame:
    """The activities that occur in a pair."""
    return pairs.select(ATHLETE, F.explode(F.array(ACTIVITY, OTHER)).alias(ACTIVITY)).distinct()


def with_double_load(pairs: DataFrame, scored: DataFrame) -> DataFrame:
    """Adds ``double_load``, the smaller load of the two: what the athlete's days count too much."""
    load = scored.select(*RIDE_KEYS, "etrimp")
    other = load.withColumnsRenamed({ACTIVITY: OTHER, "etrimp": "other_etrimp"})
    return pairs.join(load, list(RIDE_KEYS), "left").join(other, [ATHLETE, OTHER], "left").select(
        *RIDE_KEYS, OTHER, "shared_s", "share", F.least("etrimp", "other_etrimp").alias("double_load"))
