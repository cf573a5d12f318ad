"""Random-forest models of daily targets: validation, fitting, ranking and explanation.

Training rows are feature-table days that have the target. Forests have bootstrap
samples and try every feature at each split. Up to ``forest.WHOLE_TREE_ROWS`` training rows, tasks
grow whole trees (see :mod:`wattlake.operators.forest`); larger tables go to MLlib's
``RandomForestRegressor``, which holds no table whole but takes a pass for every few nodes. Missing feature
values are filled with a mean of training rows only, so no row is dropped.
"""

from __future__ import annotations

from collections import deque
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.config import ATHLETE, ForestParams
from wattlake.functions.columns import significance_stars
from wattlake.functions.stats import correlation_p
from wattlake.operators import forest, treeshap
from wattlake.session import job_dir, materialize
from wattlake.sources.store import path_exists

KEYS = (ATHLETE, "day")

# Fits of a validation up to which each is a job of its own.
FEW_FITS = 8
# Fixed ranges of the hash in which rows are ranked when folds are dealt.
FOLD_BUCKETS = 256
# Ranges of a feature's values that are ranked apart.
RANK_RANGES = 256


@dataclass
class FittedForest:
    model: forest.Forest
    features: list[str]
    fill: dict[str, float]


def _filled(df: DataFrame, features: list[str], fill: dict[str, float]) -> DataFrame:
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(fill[f])) for f in features})


def _assembled(df: DataFrame, features: list[str], fill: dict[str, float]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="_features").transform(_filled(df, features, fill))


def fill_values(df: DataFrame, features: list[str]) -> dict[str, float]:
    """Per-feature mean over the rows (0 where a feature has no value); one small aggregate row."""
    if not features:
        return {}
    row = df.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features]).first()
    return {f: (float(row[f]) if row[f] is not None else 0.0) for f in features}


def fit_forest(train: DataFrame, features: list[str], target: str, params: ForestParams) -> FittedForest:
    """Fit the regression forest on ``train``; without rows it is a single leaf at 0."""
    if train.isEmpty():
        train = train.sparkSession.range(1).select(F.col("id").alias(ATHLETE), F.current_date().alias("day"), F.lit(0.0).alias(target),
                                                   *(F.lit(0.0).alias(f) for f in features))
    fill = fill_values(train, features)
    n = train.count()
    if n <= forest.WHOLE_TREE_ROWS:
        table = _filled(train, features, fill).select(*KEYS, F.array(*features).alias("x"), F.col(target).cast("double").alias("y"))
        nodes = materialize(forest.grow_forest(table, n, params.trees, params.seed), "forest-nodes")
        return FittedForest(forest.Forest(nodes, params.trees), features, fill)
    rf = RandomForestRegressor(
        featuresCol="_features", labelCol=target, numTrees=params.trees, featureSubsetStrategy="all",
        maxDepth=params.max_depth, maxBins=params.max_bins, minInstancesPerNode=1, subsamplingRate=1.0,
        bootstrap=True, seed=params.seed,
    )
    nodes = treeshap.node_table(train.sparkSession, rf.fit(_assembled(train, features, fill)), job_dir(train.sparkSession, "forest-nodes"))
    return FittedForest(forest.Forest(nodes, params.trees), features, fill)


def predict(fitted: FittedForest, df: DataFrame) -> DataFrame:
    """Adds ``prediction``. ``df`` has one row per athlete and day and is read twice, so it should be stored."""
    rows = _filled(df, fitted.features, fitted.fill).select(*KEYS, F.array(*fitted.features).alias("x"))
    return df.join(fitted.model.predict(rows, list(KEYS)), list(KEYS))


def assign_folds(rows: DataFrame, k: int, seed: int) -> DataFrame:
    """Put each row in one of ``k`` folds from a seeded hash of its key.

    Hashes are ranked within fixed ranges and each range starts where the one
    before it ends, so no task holds all rows. Folds are dealt round robin by
    rank: they differ in size by at most one and depend on the keys only, not
    on row order or partitioning.
    """
    hashed = rows.withColumn("_h", F.xxhash64(*KEYS, F.lit(seed))).withColumn("_b", F.shiftright("_h", 64 - FOLD_BUCKETS.bit_length() + 1))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_b", F.coalesce(before, F.lit(0)).alias("_offset"))  # FOLD_BUCKETS rows at most
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *KEYS)) - 1 + F.col("_offset")
    return (hashed.join(F.broadcast(offsets), "_b").withColumn("fold", F.pmod(rank, F.lit(k)).cast("int"))
            .drop("_h", "_b", "_offset"))


def number_rows(rows: DataFrame) -> DataFrame:
    """Fold = position of the row in athlete and day order (one fold per row).

    Positions are the athlete's offset (a running count over one row per
    athlete) plus the day's rank within the athlete, so no window holds all rows.
    """
    counts = rows.groupBy(ATHLETE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(ATHLETE, (F.sum("_n").over(Window.orderBy(ATHLETE).rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(ATHLETE).orderBy("day")) - 1
    return rows.join(offsets, ATHLETE).withColumn(
        "fold", (F.coalesce(F.col("_offset"), F.lit(0)) + within).cast("int")).drop("_offset")


def out_of_fold_predictions(rows: DataFrame, features: list[str], target: str, params: ForestParams,
                            parallelism: int = 4, folder: str | None = None) -> DataFrame:
    """For every fold, fit on the other folds and predict the fold's rows.

    ``rows`` carries a ``fold`` column numbered from 0 and should be stored (see
    :func:`wattlake.session.materialize`). With a ``group`` column, also numbered from 0, each
    group is validated by itself. More than ``FEW_FITS`` fits share one job that deals their trees over tasks
    (see :func:`wattlake.operators.forest.held_out_predictions`). Few fits, and those on tables too large for
    that, are Spark jobs of their own, a few at a time. Each adds its
    predictions to one table, so the result's plan does not grow with the folds; a job that died
    goes on where it stopped if it is given the same ``folder`` and rows.
    """
    spark = rows.sparkSession
    grouped = rows if "group" in rows.columns else rows.withColumn("group", F.lit(0))
    path = folder or job_dir(spark, "fold-predictions")
    schema = "athlete_id bigint, day date, fold int, actual double, predicted double"
    size = grouped.agg(F.max("group").alias("groups"), F.max("fold").alias("folds")).first()
    if not size.folds:
        return spark.createDataFrame([], schema)

    largest = grouped.groupBy("group").count().agg(F.max("count")).first()[0]
    if (size.groups + 1) * (size.folds + 1) > FEW_FITS and largest <= forest.WHOLE_TREE_ROWS:
        table = grouped.select(*KEYS, "group", "fold", F.col(target).cast("double").alias("y"),
                               F.array(*(F.col(f).cast("double") for f in features)).alias("x"))
        return materialize(forest.held_out_predictions(table, params.trees, params.seed), "fold-predictions")

    def one(unit: tuple[int, int]) -> None:
        group, fold = unit
        out = f"{path}/part={group}-{fold}"
        if path_exists(spark, f"{out}/_SUCCESS"):
            return
        own = grouped.where(F.col("group") == group)
        test, train = own.where(F.col("fold") == fold), own.where(F.col("fold") != fold)
        if not test.isEmpty():
            predict(fit_forest(train, features, target, params), test).select(
                *KEYS, "fold", F.col(target).cast("double").alias("actual"), F.col("prediction").alias("predicted")
            ).write.mode("overwrite").parquet(out)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        deque(pool.map(one, product(range(size.groups + 1), range(size.folds + 1))), maxlen=0)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def number_athletes(rows: DataFrame) -> DataFrame:
    """Adds ``number``: the athlete's position, from 0, among those with rows."""
    position = F.row_number().over(Window.orderBy(ATHLETE)) - 1  # one row per athlete
    return rows.join(rows.select(ATHLETE).distinct().withColumn("number", position), ATHLETE)


def regression_metrics(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pooled MAE and R² (1 − SSE/SST; NULL when all actuals are equal).

    The mean of the actuals is aggregated first and joined back by group, so
    no window gathers all predictions in one task.
    """
    by = by or []
    keyed = predictions.withColumn("_g", F.lit(0))
    group = by or ["_g"]
    means = keyed.groupBy(*group).agg(F.avg("actual").alias("_mean"))
    df = keyed.join(means, group)
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.sum(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("_sse"),
        F.sum(F.pow(F.col("actual") - F.col("_mean"), 2)).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    out = agg.select(*by, "n", "mae", r2.alias("r2"))
    if by:
        return out
    empty = predictions.sparkSession.createDataFrame([(0,)], "n long").select(
        F.col("n"), F.lit(None).cast("double").alias("mae"), F.lit(None).cast("double").alias("r2"))
    return out.unionByName(empty).orderBy(F.col("n").desc()).limit(1)


def feature_importance(spark: SparkSession, fitted: FittedForest) -> DataFrame:
    """Impurity importance per feature, ranked (ties by name)."""
    names = spark.createDataFrame(list(enumerate(fitted.features)), "position int, feature string")
    found = fitted.model.importance().withColumnRenamed("feature", "position")
    df = names.join(found, "position", "left").select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def top_features(importance: DataFrame, k: int) -> list[str]:
    return [r[0] for r in importance.filter(F.col("rank") <= k).orderBy("rank").select("feature").collect()]


def _average_ranks(long: DataFrame) -> DataFrame:
    """Average rank of ``value`` within each ``feature`` (ties share their mean rank).

    Distinct values are ranked with their counts. Each feature is cut into ranges of about
    equal size, ranked apart; a range's offset is the number of rows in the ranges before it.
    Any cuts give the same ranks, so long as all steps use the same ones: they are stored, as
    approximate cuts may differ each time they are computed.
    """
    cuts = materialize(long.groupBy("feature").agg(
        F.percentile_approx("value", [i / RANK_RANGES for i in range(1, RANK_RANGES)], F.lit(10_000)).alias("_cuts")), "rank-cuts")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c")).join(cuts, "feature").withColumn(
        "_range", F.size(F.filter("_cuts", lambda cut: cut < F.col("value")))).drop("_cuts")
    earlier = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("feature", "_range").agg(F.sum("_c").alias("_n")).select(
        "feature", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy("feature", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_c").over(smaller), F.lit(0))).join(offsets, ["feature", "_range"])
    ranked = ranked.withColumn("rank", F.col("_offset") + F.col("_before") + (F.col("_c") + 1) / 2.0)
    return long.join(ranked.select("feature", "value", "rank"), ["feature", "value"])


def spearman_screen(rows: DataFrame, features: list[str], target: str) -> DataFrame:
    """Spearman correlation of each feature with the target, two-sided p and stars."""
    n_rows = rows.count()
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    base = rows.select(*KEYS, F.col(target).cast("double").alias("_y"), stack.alias("_s")).select(
        *KEYS, "_y", "_s.feature", "_s.value")
    nulls = base.groupBy("feature").agg(F.count("value").alias("_nv"))
    complete = base.filter(F.col("value").isNotNull())
    x_rank = _average_ranks(complete).withColumnRenamed("rank", "_rx")
    y_long = rows.select(*KEYS, F.lit("__target__").alias("feature"), F.col(target).cast("double").alias("value"))
    y_rank = _average_ranks(y_long).select(*KEYS, F.col("rank").alias("_ry"))
    joined = x_rank.join(y_rank, list(KEYS))
    corr = joined.groupBy("feature").agg(
        F.covar_pop("_rx", "_ry").alias("_cov"), F.stddev_pop("_rx").alias("_sx"), F.stddev_pop("_ry").alias("_sy"))
    corr = corr.withColumn("_r", F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    df = nulls.join(corr, "feature", "left").withColumn("n", F.lit(n_rows).cast("long"))
    ok = (F.col("_nv") == F.col("n")) & (F.col("_sx") > 0) & (F.col("_sy") > 0) & F.col("_r").isNotNull()
    df = df.withColumn("spearman_r", F.when(ok, F.col("_r")))
    df = df.withColumn("p_value", F.when(F.col("spearman_r").isNotNull(),
                                         correlation_p(F.col("spearman_r"), F.col("n").cast("double"))))
    return df.select("feature", "n", "spearman_r", "p_value", significance_stars(F.col("p_value")).alias("stars"))


def shap_attributions(spark: SparkSession, fitted: FittedForest, rows: DataFrame, model_dir: str) -> DataFrame:
    """Per row and feature: the path-dependent tree SHAP value and the input value (NULL kept)."""
    features = fitted.features
    nodes = treeshap.node_table(spark, fitted.model, model_dir)
    filled = _filled(rows, features, fitted.fill).select(*KEYS, F.array(*features).alias("x"))
    found = treeshap.impacts(filled, list(KEYS), nodes, fitted.model.getNumTrees)
    raw = rows.select(*KEYS, F.posexplode(F.array(*(F.col(f).cast("double") for f in features))).alias("position", "feature_value"))
    name = F.element_at(F.array(*map(F.lit, features)), F.col("position") + 1)
    return found.join(raw, [*KEYS, "position"]).select(*KEYS, name.alias("feature"), "impact", "feature_value")


def attribution_summary(attributions: DataFrame, k: int = 15) -> DataFrame:
    """Features ranked by mean absolute SHAP impact, top ``k``."""
    agg = attributions.groupBy("feature").agg(F.avg(F.abs("impact")).alias("mean_abs_impact"))
    w = Window.orderBy(F.col("mean_abs_impact").desc(), F.col("feature").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "feature", "rank", "mean_abs_impact")


def calibration_table(predictions: DataFrame) -> DataFrame:
    """Actual and predicted pairs with their joint minimum and maximum on every row.

    The two bounds are one aggregate row, read back as literals.
    """
    row = predictions.agg(
        F.least(F.min("actual"), F.min("predicted")).alias("lo"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("hi")).first()
    return predictions.select(*KEYS, "actual", "predicted", F.lit(row["lo"]).cast("double").alias("lo"),
                              F.lit(row["hi"]).cast("double").alias("hi"))


def prediction_preview(predictions: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` predictions in athlete and day order."""
    return predictions.orderBy(*KEYS).limit(n).select(*KEYS, "actual", "predicted")


def linear_surrogate(rows: DataFrame, features: list[str], target: str) -> DataFrame:
    """Ordinary least squares with intercept on complete rows: one row per term."""
    spark = rows.sparkSession
    complete = rows.dropna(subset=[*features, target])
    data = VectorAssembler(inputCols=features, outputCol="_features").transform(
        complete.withColumns({f: F.col(f).cast("double") for f in features}))
    lr = LinearRegression(featuresCol="_features", labelCol=target, regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=False, solver="auto")
    model = lr.fit(data)
    terms = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


