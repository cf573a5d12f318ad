"""How far the heart rate falls in the minute after a hard effort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import RIDE_KEYS
from wattlake.operators.effort import build_intervals
from wattlake.operators.samples import enrich

REST = 60  # samples after the effort's last one, each counted as a second


def heart_rate_recovery(samples: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per work block followed by at least a minute of rest: heart rate at its end, a minute later, and the fall.

    Only measured heart rates count; where one is missing the values that need it are NULL. Both are read while the
    blocks are measured, so the samples are sorted and scanned once.
    """
    rate = F.when((F.col("heart_rate") > 0) & (F.col("heart_rate") <= cfg.ZONE_CEILING), F.col("heart_rate").cast("double"))
    ride = Window.partitionBy(*RIDE_KEYS).orderBy("seq")
    measured = samples.withColumn("measured", rate).withColumn("measured_later", F.lead("measured", REST).over(ride))
    blocks = build_intervals(enrich(measured, thresholds, keep=("measured", "measured_later")), extra_aggs={
        "hr_end": F.max_by("measured", "seq"), "hr_60s": F.max_by("measured_later", "seq")})
    return blocks.where((F.col("status") == 1) & (F.col("next_duration_s") >= REST)).select(
        *RIDE_KEYS, "block_id", "start_ts", "duration_s", "interval_label", "hr_end", "hr_60s",
        (F.col("hr_end") - F.col("hr_60s")).alias("recovery"))
