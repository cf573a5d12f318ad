"""Run bookkeeping: rejected files, the run summary and the per-activity overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS

REJECT_COLUMNS = ("file_path", "athlete_id", "activity_id", "stage", "reason", "error")
ROUTES = ("power", "heart_rate", "unreadable")


def _reject(df: DataFrame, stage: str, reason: str, error=None) -> DataFrame:
    err = F.col("error") if error else F.lit(None).cast("string")
    return df.select("file_path", ATHLETE, ACTIVITY, F.lit(stage).alias("stage"), F.lit(reason).alias("reason"),
                     err.alias("error"))


def file_rejects(status: DataFrame, ranked: DataFrame) -> DataFrame:
    """Files that ingest skips: decode errors (or no messages) and duplicate keys."""
    decode = _reject(status.filter(~F.col("usable")), "ingest", "decode_error", error=True)
    return decode.unionByName(_reject(ranked.filter(~F.col("kept")), "ingest", "duplicate_key"))


def rejected_files(status: DataFrame, ranked: DataFrame, kept: DataFrame, samples: DataFrame,
                   thresholds: DataFrame) -> DataFrame:
    """Every file or activity a job skips, with stage and reason.

    ingest: decode errors (or no messages) and duplicate keys; samples: kept
    activities without records, and power rides with records but no power
    reading; scoring: activities whose top zone edge reaches 250 bpm.
    """
    per_ride = samples.groupBy(*RIDE_KEYS).agg(F.count("power").alias("_np"))
    limits = thresholds.select(*RIDE_KEYS, "route", "thhr_used")

    def found(when, stage: str, reason: str):
        return F.when(when, F.struct(F.lit(stage).alias("stage"), F.lit(reason).alias("reason")))

    skipped = (kept.select("file_path", *RIDE_KEYS)
               .join(per_ride, list(RIDE_KEYS), "left").join(limits, list(RIDE_KEYS), "left")
               .withColumn("_r", F.explode(F.array_compact(F.array(
                   found(F.col("_np").isNull(), "samples", "no_samples"),
                   found((F.col("_np") == 0) & (F.col("route") == "power"), "samples", "no_power"),
                   found(F.col("thhr_used") * cfg.ZONE_EDGES[-1] >= cfg.ZONE_CEILING, "scoring", "zone_edges")))))
               .select("file_path", ATHLETE, ACTIVITY, "_r.stage", "_r.reason", F.lit(None).cast("string").alias("error")))
    return file_rejects(status, ranked).unionByName(skipped)


def run_summary(thresholds: DataFrame, enriched: DataFrame, rejects: DataFrame) -> DataFrame:
    """Files per route and how many were processed (have enriched samples) or failed."""
    done = enriched.select(*RIDE_KEYS).distinct().withColumn("_done", F.lit(1))
    routed = thresholds.join(done, list(RIDE_KEYS), "left").groupBy("route").agg(
        F.count(F.lit(1)).alias("files"), F.count("_done").alias("processed"))
    unreadable = rejects.filter(F.col("reason").isin("decode_error", "duplicate_key")).agg(
        F.count_distinct("file_path").alias("files")).select(
        F.lit("unreadable").alias("route"), "files", F.lit(0).cast("long").alias("processed"))
    counts = routed.unionByName(unreadable)
    spark = thresholds.sparkSession
    routes = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    return routes.join(counts, "route", "left").select(
        "route",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
    ).withColumn("failed", F.col("files") - F.col("processed"))


def activity_overview(scored: DataFrame, thresholds: DataFrame, ride_np: DataFrame, ride_dec: DataFrame,
                      work_rest: DataFrame, intervals: DataFrame) -> DataFrame:
    """One row per scored activity with load, NP, intensity, whole-ride decoupling and work time."""
    keys = list(RIDE_KEYS)
    blocks = intervals.groupBy(*keys).agg(F.count(F.lit(1)).alias("blocks"))
    return (
        scored.select(ATHLETE, ACTIVITY, "day", "activity_type", "etrimp")
        .join(thresholds.select(*keys, "route"), keys, "left")
        .join(ride_np.select(*keys, "np", "intensity_factor"), keys, "left")
        .join(ride_dec.select(*keys, "decoupling"), keys, "left")
        .join(work_rest.select(*keys, "work_s"), keys, "left")
        .join(blocks, keys, "left")
        .select(ATHLETE, ACTIVITY, "day", "activity_type", "route", "etrimp", "np", "intensity_factor",
                "decoupling", "work_s", F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"))
    )
