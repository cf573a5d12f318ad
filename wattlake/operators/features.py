"""Daily interval-label load, model targets and the model feature table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ATHLETE
from wattlake.functions.ewma import previous_day, with_ewmas
from wattlake.operators.fitness import densify_days
from wattlake.session import materialize, spread


def label_column(label: str) -> str:
    """A snake_case column name for an interval label ('Z1/Coast (Unclassified)' → 'z1_coast_unclassified')."""
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_")


def dated_blocks(intervals: DataFrame) -> DataFrame:
    """Blocks with a start time and their UTC day (the day interval features count toward)."""
    return intervals.filter(F.col("start_ts").isNotNull()).withColumn("day", F.to_date("start_ts"))


def present_labels(intervals: DataFrame) -> DataFrame:
    """Distinct labels that occur; at most the classifier's fixed label set."""
    return intervals.select("interval_label").distinct()


def label_seconds(intervals: DataFrame) -> DataFrame:
    """Seconds per athlete, day and label, stored, so that days and labels come from this small table.

    Blocks without a start time have a NULL day; they tell only which labels there are.
    """
    return materialize(intervals.groupBy(ATHLETE, F.to_date("start_ts").alias("day"), "interval_label").agg(
        F.sum("duration_s").cast("long").alias("seconds")), "label-seconds")


def _every_label(days: DataFrame, seconds: DataFrame) -> DataFrame:
    """Seconds for each of the ``days`` and every label that occurs, 0 where absent.

    Each day is expanded by the classifier's fixed list of labels and then semi-joined with the
    labels present, a table of at most that many rows, which is broadcast.
    """
    every = F.array(*[F.lit(x) for x in cfg.all_labels()])
    grid = days.withColumn("interval_label", F.explode(every)).join(
        F.broadcast(present_labels(seconds)), "interval_label", "left_semi")
    return grid.join(seconds, [ATHLETE, "day", "interval_label"], "left").select(
        ATHLETE, "day", "interval_label", F.coalesce("seconds", F.lit(0)).cast("long").alias("seconds"))


def time_in_label_daily(intervals: DataFrame) -> DataFrame:
    """Seconds per athlete, day with blocks, and every label present (0 where absent)."""
    seconds = label_seconds(intervals)
    return _every_label(seconds.where("day is not null").select(ATHLETE, "day").distinct(), seconds)


def label_load_ewma(intervals: DataFrame, halflives=cfg.FEATURE_HALFLIVES) -> DataFrame:
    """Previous-day EWMAs of daily label seconds over each athlete's interval days, gap-free.

    A day has a row for every label, so few stored seconds make many rows; these are dealt out to bounded tasks.
    """
    seconds = label_seconds(intervals)
    days = densify_days(seconds.where("day is not null").select(ATHLETE, "day").distinct(), [ATHLETE])
    keys = [ATHLETE, "interval_label"]
    df = spread(_every_label(days, seconds), keys).withColumn("_x", F.col("seconds").cast("double"))
    df = with_ewmas(df, keys, "day", {f"_e{h}": ("_x", h) for h in halflives})
    df = df.withColumns({f"ewma_{h}": previous_day(f"_e{h}", keys, "day") for h in halflives})
    return df.select(ATHLETE, "interval_label", "day", "seconds", *[f"ewma_{h}" for h in halflives])


def daily_targets(intervals: DataFrame) -> DataFrame:
    """Per athlete and day with blocks: mean decoupling of long aerobic blocks and mean
    efficiency factor of threshold-type blocks (NULL where there are none)."""
    blocks = dated_blocks(intervals)
    return blocks.groupBy(ATHLETE, "day").agg(
        F.avg(F.when(F.col("interval_label") == cfg.DECOUPLING_LABEL, F.col("decoupling"))).alias(
            "target_decoupling"),
        F.avg(F.when(F.col("interval_label").isin(*cfg.RACE_EF_LABELS), F.col("ef"))).alias("target_race_ef"),
    )


def labels_seen(intervals: DataFrame) -> list[str]:
    """Labels present, in the classifier's order; fixes the feature table's columns.

    The collected list has at most the classifier's number of labels.
    """
    found = {r[0] for r in present_labels(intervals).collect()}
    return [x for x in cfg.all_labels() if x in found]


def build_features(calendar: DataFrame, intervals: DataFrame, labels: list[str] | None = None,
                   halflives=cfg.FEATURE_HALFLIVES) -> DataFrame:
    """One row per calendar day: calendar inputs, lagged cross-load EWMAs, per-label seconds
    and lagged EWMAs (0 where absent) and the two targets (NULL where absent).

    Cross-load EWMAs are taken over yesterday's cross load and lagged again,
    so they look two days back. Label EWMAs run over each athlete's days from
    first to last interval day; later calendar days get 0.
    """
    if labels is None:
        labels = labels_seen(intervals)
    cal = calendar.select(ATHLETE, "day", "cross_load_yesterday", "avg_temperature", "start_hour",
                          "ctl", "atl", "form")
    cal = with_ewmas(cal, [ATHLETE], "day",
                     {f"_x{h}": ("cross_load_yesterday", h) for h in halflives})
    cal = cal.withColumns({f"cross_{h}d_ewma": previous_day(f"_x{h}", [ATHLETE], "day") for h in halflives})
    cal = cal.drop(*[f"_x{h}" for h in halflives])
    long = label_load_ewma(intervals, halflives)
    aggs = []
    for label in labels:
        name = label_column(label)
        is_label = F.col("interval_label") == label
        aggs.append(F.max(F.when(is_label, F.col("seconds").cast("double"))).alias(name))
        for h in halflives:
            aggs.append(F.max(F.when(is_label, F.col(f"ewma_{h}"))).alias(f"{name}_{h}d_ewma"))
    wide = long.groupBy(ATHLETE, "day").agg(*aggs) if aggs else long.select(ATHLETE, "day").distinct()
    label_cols = [c for c in wide.columns if c not in (ATHLETE, "day")]
    out = cal.join(wide, [ATHLETE, "day"], "left").fillna(0.0, subset=label_cols) if label_cols else cal
    return out.join(daily_targets(intervals), [ATHLETE, "day"], "left")


def feature_columns(features: DataFrame, target: str, extra: tuple[str, ...] = ()) -> list[str]:
    """Model inputs: every lagged EWMA column, CTL, ATL and temperature; the start hour for the
    efficiency model, and ``extra`` columns. Form and same-day seconds are not inputs."""
    base = ["ctl", "atl", "avg_temperature", *extra] + (["start_hour"] if target == "target_race_ef" else [])
    return [c for c in features.columns if "_ewma" in c or c in base]


def training_rows(features: DataFrame, target: str) -> DataFrame:
    """Days that have the target; an infinite or NaN target counts as missing."""
    t = F.col(target)
    cleaned = features.withColumn(target, F.when(F.isnan(t) | (F.abs(t) == float("inf")), None).otherwise(t))
    return cleaned.filter(F.col(target).isNotNull())
