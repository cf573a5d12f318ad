"""Batch jobs over an upload store: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the raw tables ``fit_files``, ``fit_messages`` and
``fit_records``. Every job derives its result from the whole of them. The jobs
that build a table (activities, samples, intervals, calendar, rejected files)
store it under its name below the shared folder's ``tables`` folder, where later jobs find
it (see :func:`wattlake.plans.upkeep.stored_tables`), and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import RIDE_KEYS
from wattlake.operators import (
    activities, double_recordings, effort, effort_clusters, features, fitness, half_lives, ingest, interval_reports, power_curve,
    recovery, reports, ride_matches, samples,
)
from wattlake.operators.samples import ENRICHED_COLUMNS
from wattlake.plans.lineage import Lineage
from wattlake.plans.upkeep import of_rides, stored_tables, unscored
from wattlake.session import materialize, spread


def _lineage(spark: SparkSession, data_dir: str) -> Lineage:
    return Lineage.read(spark, data_dir)


def _replace(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Store a table whole under its name and return it as stored."""
    store = stored_tables(spark)
    stored = store.replace(name, rows, bucketed=False)
    store.commit()
    return stored


# --- ingest -----------------------------------------------------------------------------

def list_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All uploaded files with stem, extension and whether each is a top-level FIT file."""
    return ingest.list_files(_lineage(spark, data_dir).raw.files)


def ingest_activity_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw activity summary per kept file."""
    return _replace(spark, "raw_activities", _lineage(spark, data_dir).summaries)


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities uploaded more than once, and which copy is kept."""
    return ingest.duplicate_uploads(_lineage(spark, data_dir).status)


def clean_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean activities: renamed fields, start split, km, categories, temperatures, threshold fills."""
    return _replace(spark, "clean_activities", unscored(_lineage(spark, data_dir).clean)).drop("etrimp")


def effective_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, FTP and threshold heart rate each activity is processed with."""
    return _lineage(spark, data_dir).thresholds


def ingest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed per-second samples of the kept files."""
    return _replace(spark, "samples", _lineage(spark, data_dir).samples)


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every skipped file or activity with stage and reason."""
    return _replace(spark, "rejects", _lineage(spark, data_dir).rejects)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per processing route: processed and failed."""
    lin = _lineage(spark, data_dir)
    return reports.run_summary(lin.thresholds, lin.enriched, lin.rejects)


def sensor_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel presence, drop-outs, repeated records and recording gaps per activity."""
    return samples.sensor_coverage(_lineage(spark, data_dir).ride_records)


def session_vs_samples_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device summary means against means recomputed from the samples."""
    lin = _lineage(spark, data_dir)
    return samples.session_vs_samples(lin.summaries, lin.samples)


def approx_athlete_hr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of recorded heart rate per athlete."""
    return samples.heart_rate_percentiles(_lineage(spark, data_dir).samples)


# --- samples and load -------------------------------------------------------------------

def enrich_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with imputed heart rate, zone, load points and the work flag."""
    return _replace(spark, "enriched_samples", _lineage(spark, data_dir).enriched).select(*ENRICHED_COLUMNS)


def score_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean activities with their eTRIMP heart-rate load.

    Scores are merged into the stored activities by key: rows that have theirs already are not written.
    """
    store = stored_tables(spark)
    store.merge("clean_activities", _lineage(spark, data_dir).scored)
    store.commit()
    return store.read("clean_activities")


def threshold_backfill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of rides whose thresholds come from a later ride, by the latest and by the nearest one.

    Only the records of these rides are read for scoring.
    """
    lin = _lineage(spark, data_dir)
    found = materialize(activities.backfilled(materialize(lin.summaries, "summaries")), "backfilled")
    return samples.backfill_effect(found, Lineage(of_rides(lin.raw, found.select(*RIDE_KEYS))).samples)


def double_recorded_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities recorded by two devices at once, and the load that counts twice.

    Only the records of these activities are read again for scoring.
    """
    lin = _lineage(spark, data_dir)
    pairs = materialize(double_recordings.recorded_together(lin.samples), "recorded-together")
    rides = double_recordings.members(pairs)
    enriched = samples.enrich(Lineage(of_rides(lin.raw, rides)).samples, lin.thresholds)
    scored = samples.score_activities(lin.clean.join(rides, list(RIDE_KEYS), "left_semi"), enriched)
    return double_recordings.with_double_load(pairs, scored)


def hr_zone_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds and share per heart-rate zone and activity."""
    return samples.zone_time(_lineage(spark, data_dir).enriched)


def ride_normalized_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized power and intensity factor of every power ride."""
    return effort.ride_normalized_power(_lineage(spark, data_dir).enriched)


def power_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's best mean power for five durations, and the ride that holds it."""
    lin = _lineage(spark, data_dir)
    return power_curve.power_duration_curve(lin.samples, lin.thresholds)


def dynamic_ftp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold power of every power ride, estimated from the rides of the 90 days before."""
    lin = _lineage(spark, data_dir)
    return power_curve.dynamic_ftp(lin.samples, lin.thresholds)


def ride_decoupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aerobic decoupling of every power ride taken whole."""
    return effort.ride_decoupling(_lineage(spark, data_dir).enriched)


# --- intervals --------------------------------------------------------------------------

def build_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled work and rest blocks of every power ride."""
    return _replace(spark, "intervals", _lineage(spark, data_dir).intervals)


def work_rest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and time of work and rest blocks per power ride."""
    return effort.work_rest_profile(_lineage(spark, data_dir).intervals)


def activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, NP, intensity, decoupling and work time per activity."""
    lin = Lineage.read(spark, data_dir, reuse=True)
    power = effort.ride_power(spread(lin.enriched, RIDE_KEYS))
    return reports.activity_overview(
        lin.scored, lin.thresholds, power, power, effort.work_rest_profile(lin.intervals), lin.intervals)


def time_in_effort_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds, blocks and rides per athlete and interval label."""
    return interval_reports.time_in_effort(_lineage(spark, data_dir).intervals)


def label_best_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's three highest-NP work blocks per label."""
    return interval_reports.label_best_blocks(_lineage(spark, data_dir).intervals)


def cluster_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work blocks in eight clusters of like effort, beside their rule label."""
    lin = _lineage(spark, data_dir)
    return effort_clusters.cluster_efforts(effort_clusters.block_points(lin.intervals, lin.thresholds))


def heart_rate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall of the heart rate in the minute after each hard effort."""
    lin = _lineage(spark, data_dir)
    return recovery.heart_rate_recovery(lin.samples, lin.thresholds)


def monthly_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of interval time per label, athlete and month."""
    return interval_reports.monthly_label_mix(_lineage(spark, data_dir).intervals)


def midnight_crossing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks counted toward another day than their ride's start day."""
    lin = _lineage(spark, data_dir)
    return interval_reports.midnight_crossing_blocks(lin.intervals, lin.clean)


def approx_label_intensity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of block intensity per label."""
    lin = _lineage(spark, data_dir)
    return interval_reports.label_intensity_quartiles(lin.intervals, lin.thresholds)


def ef_by_label_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean efficiency factor per athlete, month and label."""
    return interval_reports.ef_by_label_monthly(_lineage(spark, data_dir).intervals)


def time_in_label_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds per athlete, day and label."""
    return features.time_in_label_daily(_lineage(spark, data_dir).intervals)


def daily_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily decoupling and efficiency-factor model targets."""
    return features.daily_targets(_lineage(spark, data_dir).intervals)


def label_load_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged EWMAs of daily label seconds, in long form."""
    return features.label_load_ewma(_lineage(spark, data_dir).intervals)


# --- calendar ---------------------------------------------------------------------------

def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load, temperature and first start hour over days with load."""
    return fitness.daily_load(_lineage(spark, data_dir).scored)


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily fitness, fatigue and form calendar."""
    return _replace(spark, "calendar", _lineage(spark, data_dir).calendar)


def weekly_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activities, cycling activities, distance and load."""
    return fitness.weekly_training_load(_lineage(spark, data_dir).scored)


def latest_form_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's fitness, fatigue and form on their last calendar day."""
    return fitness.latest_form(_lineage(spark, data_dir).calendar)


def top_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's five hardest days."""
    return fitness.top_load_days(_lineage(spark, data_dir).calendar)


def ef_trend_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 28-day mean of the daily efficiency-factor target."""
    targets = features.daily_targets(_lineage(spark, data_dir).intervals)
    return fitness.rolling_mean_days(targets.filter(F.col("target_race_ef").isNotNull()), "target_race_ef", 28)


def like_for_like_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every power ride compared with the athlete's most similar earlier ride."""
    lin = Lineage.read(spark, data_dir, reuse=True)
    return ride_matches.like_for_like(ride_matches.ride_profiles(lin.intervals, spread(lin.enriched, RIDE_KEYS), lin.clean))


def personal_half_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's half-lives of fitness and fatigue that explain their race form best."""
    lin = Lineage.read(spark, data_dir, reuse=True)
    return half_lives.personal_half_lives(lin.calendar, features.daily_targets(lin.intervals))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily model feature table."""
    return Lineage.read(spark, data_dir, reuse=True).features()
