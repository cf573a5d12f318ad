"""Model jobs: forests of the daily aerobic-decoupling and efficiency-factor targets.

Each job takes (spark, data_dir) and returns a DataFrame. The training rows
are derived from the raw tables and written once below the shared folder
before any fitting, so the many fits of a validation read a small table.
"""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.config import ATHLETE, ForestParams
from wattlake.operators import features as feat
from wattlake.operators import modelling as ml
from wattlake.plans.lineage import Lineage
from wattlake.session import job_dir, materialize, shared_dir
from wattlake.sources.tables import export_csv

DECOUPLING = "target_decoupling"
RACE_EF = "target_race_ef"


class TargetModel:
    """Training rows, validation and final forest of one target, built on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, target: str, params: ForestParams | None = None,
                 parallelism: int = 4, extra: tuple[str, ...] = ()):
        self.spark = spark
        self.data_dir = data_dir
        self.target = target
        self.params = params or ForestParams()
        self.parallelism = parallelism
        self.extra = extra   # model inputs beyond the target's usual ones

    @cached_property
    def _lineage(self) -> Lineage:
        return Lineage.read(self.spark, self.data_dir, reuse=True)

    @cached_property
    def features_table(self) -> DataFrame:
        return self._lineage.features()

    @cached_property
    def feature_names(self) -> list[str]:
        return feat.feature_columns(self.features_table, self.target, self.extra)

    @cached_property
    def rows(self) -> DataFrame:
        """Days with the target: keys, model inputs and target, materialized."""
        rows = feat.training_rows(self.features_table, self.target).select(
            ATHLETE, "day", *self.feature_names, F.col(self.target).cast("double").alias(self.target))
        return materialize(rows, f"training-{self.target}")

    def folds(self) -> DataFrame:
        if self.target == DECOUPLING:
            return ml.number_rows(self.rows)
        return ml.assign_folds(self.rows, self.params.folds, self.params.seed)

    @cached_property
    def predictions(self) -> DataFrame:
        """Out-of-fold predictions: leave-one-out for decoupling, five shuffled folds for EF."""
        return ml.out_of_fold_predictions(materialize(self.folds(), f"folds-{self.target}"), self.feature_names,
                                          self.target, self.params, self.parallelism)

    @cached_property
    def final(self) -> ml.FittedForest:
        return ml.fit_forest(self.rows, self.feature_names, self.target, self.params)

    @cached_property
    def importance(self) -> DataFrame:
        return materialize(ml.feature_importance(self.spark, self.final), f"importance-{self.target}")

    @cached_property
    def attributions(self) -> DataFrame:
        model_path = job_dir(self.spark, f"forest-{self.target}")
        shap = ml.shap_attributions(self.spark, self.final, self.rows, model_path)
        return materialize(shap, f"shap-{self.target}")

    def export_attributions(self, path: str | None = None) -> str:
        path = path or os.path.join(shared_dir(self.spark), f"shap_values_{self.target}")
        export_csv(self.attributions, path)
        return path

    def spearman(self, k: int = 15) -> DataFrame:
        return ml.spearman_screen(self.rows, ml.top_features(self.importance, k), self.target)

    def surrogate(self, k: int = 5) -> DataFrame:
        return ml.linear_surrogate(self.rows, ml.top_features(self.importance, k), self.target)

    def summary(self) -> DataFrame:
        """The trainer's results in long form: section, name, value."""
        metrics = ml.regression_metrics(self.predictions)
        m = metrics.select(F.stack(F.lit(3), F.lit("n"), F.col("n").cast("double"), F.lit("mae"), F.col("mae"),
                                   F.lit("r2"), F.col("r2")).alias("name", "value"))
        parts = [
            m.select(F.lit("validation").alias("section"), "name", "value"),
            self.importance.select(F.lit("importance").alias("section"), F.col("feature").alias("name"),
                                   F.col("importance").alias("value")),
            self.spearman().select(F.lit("spearman_r").alias("section"), F.col("feature").alias("name"),
                                   F.col("spearman_r").alias("value")),
            ml.attribution_summary(self.attributions).select(
                F.lit("mean_abs_impact").alias("section"), F.col("feature").alias("name"),
                F.col("mean_abs_impact").alias("value")),
        ]
        if self.target == RACE_EF:
            parts.append(self.surrogate().select(F.lit("linear_surrogate").alias("section"),
                                                 F.col("term").alias("name"), F.col("coefficient").alias("value")))
        self.export_attributions()
        return reduce(DataFrame.unionByName, parts)


def _decoupling(spark, data_dir) -> TargetModel:
    return TargetModel(spark, data_dir, DECOUPLING)


def _ef(spark, data_dir) -> TargetModel:
    return TargetModel(spark, data_dir, RACE_EF)


# --- aerobic decoupling -----------------------------------------------------------------

def decoupling_loo_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out forest predictions of daily decoupling."""
    return _decoupling(spark, data_dir).predictions


def decoupling_cv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled MAE and R² of the leave-one-out predictions."""
    return ml.regression_metrics(_decoupling(spark, data_dir).predictions)


def decoupling_start_hour_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out MAE and R² of the decoupling model without and with the start hour as an input."""
    plain = _decoupling(spark, data_dir)
    hour = TargetModel(spark, data_dir, DECOUPLING, extra=("start_hour",))
    hour.features_table = plain.features_table
    return reduce(DataFrame.unionByName, (
        ml.regression_metrics(m.predictions).select(F.lit(name).alias("inputs"), "*")
        for name, m in (("standard", plain), ("with_start_hour", hour))))


def decoupling_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the final decoupling forest."""
    return _decoupling(spark, data_dir).importance


def decoupling_spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman screen of the 15 most important decoupling features."""
    return _decoupling(spark, data_dir).spearman()


def decoupling_shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHAP values of the final decoupling forest, exported as ';'-separated CSV."""
    m = _decoupling(spark, data_dir)
    m.export_attributions()
    return m.attributions


def decoupling_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 decoupling features of largest mean absolute SHAP impact."""
    return ml.attribution_summary(_decoupling(spark, data_dir).attributions)


def decoupling_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted decoupling with the joint range."""
    return ml.calibration_table(_decoupling(spark, data_dir).predictions)


def decoupling_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 decoupling predictions in athlete and day order."""
    return ml.prediction_preview(_decoupling(spark, data_dir).predictions)


def train_decoupling_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole decoupling trainer; returns its results in long form."""
    return _decoupling(spark, data_dir).summary()


# --- efficiency factor ------------------------------------------------------------------

def ef_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold out-of-fold forest predictions of the daily efficiency factor."""
    return _ef(spark, data_dir).predictions


def ef_cv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled MAE and R² of the five-fold predictions."""
    return ml.regression_metrics(_ef(spark, data_dir).predictions)


def ef_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the final efficiency forest."""
    return _ef(spark, data_dir).importance


def ef_spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman screen of the 15 most important efficiency features."""
    return _ef(spark, data_dir).spearman()


def ef_shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHAP values of the final efficiency forest, exported as ';'-separated CSV."""
    m = _ef(spark, data_dir)
    m.export_attributions()
    return m.attributions


def ef_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 efficiency features of largest mean absolute SHAP impact."""
    return ml.attribution_summary(_ef(spark, data_dir).attributions)


def ef_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted efficiency factor with the joint range."""
    return ml.calibration_table(_ef(spark, data_dir).predictions)


def ef_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 efficiency predictions in athlete and day order."""
    return ml.prediction_preview(_ef(spark, data_dir).predictions)


def predict_efficiency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final efficiency forest applied to every calendar day, beside the day's target if it has one."""
    m = _ef(spark, data_dir)
    days = materialize(m.features_table, "features")
    m.features_table = days
    trained = not m.rows.isEmpty()
    predicted = F.col("prediction") if trained else F.lit(None).cast("double")
    target = F.col(RACE_EF).cast("double")
    return ml.predict(m.final, days).select(ATHLETE, "day", target.alias("actual"), predicted.alias("predicted"))


def ef_linear_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of the efficiency target on the five most important features."""
    return _ef(spark, data_dir).surrogate()


def train_ef_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole efficiency trainer; returns its results in long form."""
    return _ef(spark, data_dir).summary()


def ef_leave_one_athlete_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each athlete's days from a forest fitted on all other athletes; metrics per athlete."""
    m = _ef(spark, data_dir)
    rows = materialize(ml.number_athletes(m.rows).withColumnRenamed("number", "fold"), "athlete-folds")
    return ml.regression_metrics(ml.out_of_fold_predictions(rows, m.feature_names, m.target, m.params, m.parallelism), by=[ATHLETE])


def ef_models_per_athlete(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Five-fold validation of one efficiency forest per athlete, using only that athlete's rows."""
    m = _ef(spark, data_dir)
    k, seed = m.params.folds, m.params.seed
    rank = F.row_number().over(Window.partitionBy(ATHLETE).orderBy(F.xxhash64(ATHLETE, "day", F.lit(seed)), "day")) - 1
    enough = m.rows.groupBy(ATHLETE).count().where(F.col("count") >= min_rows)
    rows = m.rows.withColumn("fold", F.pmod(rank, F.lit(k)).cast("int")).join(enough, ATHLETE, "left_semi")
    rows = materialize(ml.number_athletes(rows).withColumnRenamed("number", "group"), "per-athlete-folds")
    return ml.regression_metrics(ml.out_of_fold_predictions(rows, m.feature_names, m.target, m.params, m.parallelism), by=[ATHLETE])
