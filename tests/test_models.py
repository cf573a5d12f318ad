"""Model invariants on built training rows: folds, importances, SHAP, correlation, least squares."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattlake.config import ForestParams
from wattlake.functions.stats import correlation_p_value
from wattlake.operators import forest
from wattlake.operators import modelling as ml
from wattlake.operators import treeshap

PARAMS = ForestParams(trees=20, seed=42, max_depth=8, max_bins=64)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    n = 60
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    noise = rng.normal(size=n)
    y = 3 * x1 + 0.1 * noise
    data = []
    for i in range(n):
        temp = None if i % 11 == 0 else float(x2[i])
        data.append((1 + i % 3, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(x1[i]), temp, 5.0, float(y[i])))
    return spark.createDataFrame(data, "athlete_id long, day date, signal double, temp double, flat double, y double")


FEATURES = ["signal", "temp", "flat"]


def test_folds_are_balanced_and_keyed(rows):
    folds = ml.assign_folds(rows, 5, 42)
    sizes = [r[1] for r in folds.groupBy("fold").count().collect()]
    assert sorted(sizes) == [12] * 5
    again = ml.assign_folds(rows.repartition(7).orderBy(F.rand(1)), 5, 42)
    a = {(r.athlete_id, r.day, r.fold) for r in folds.collect()}
    b = {(r.athlete_id, r.day, r.fold) for r in again.collect()}
    assert a == b


def test_out_of_fold_predictions_stay_in_training_range(spark, rows):
    folds = ml.assign_folds(rows, 5, 42)
    preds = ml.out_of_fold_predictions(folds, FEATURES, "y", PARAMS).toPandas()
    assert len(preds) == 60
    table = folds.toPandas()
    for f, group in preds.groupby("fold"):
        train = table[table.fold != f].y
        assert group.predicted.between(train.min() - 1e-9, train.max() + 1e-9).all()
    metrics = ml.regression_metrics(spark.createDataFrame(preds)).first()
    assert metrics.n == 60 and metrics.r2 > 0.5


def test_validation_goes_on_where_it_stopped(rows, tmp_path, monkeypatch):
    folds = ml.assign_folds(rows, 3, 42)
    fit, fits = ml.fit_forest, []
    monkeypatch.setattr(ml, "fit_forest", lambda *a: fits.append(1) or (fit(*a) if len(fits) != 2 else 1 / 0))
    with pytest.raises(ZeroDivisionError):
        ml.out_of_fold_predictions(folds, FEATURES, "y", PARAMS, 1, str(tmp_path / "folds"))
    done = len(fits) - 1
    fits[:] = [1] * 10
    preds = ml.out_of_fold_predictions(folds, FEATURES, "y", PARAMS, 1, str(tmp_path / "folds"))
    assert len(fits) - 10 <= 3 - 1 and done >= 1
    assert preds.count() == preds.select("athlete_id", "day").distinct().count() == 60


def test_groups_are_validated_by_themselves(rows):
    own = rows.withColumns({"group": (F.col("athlete_id") - 1).cast("int"), "fold": (F.dayofyear("day") % 2).cast("int"),
                            "y": F.col("athlete_id") * 100.0})
    preds = ml.out_of_fold_predictions(own, FEATURES, "y", PARAMS).collect()
    assert len(preds) == 60 and all(p.predicted == p.actual for p in preds)


def test_leave_one_out_numbers_rows(rows):
    numbered = ml.number_rows(rows).toPandas().sort_values(["athlete_id", "day"])
    assert list(numbered.fold) == list(range(60))


def test_leave_one_out_takes_no_job_per_row(rows, monkeypatch):
    monkeypatch.setattr(ml, "fit_forest", lambda *_: 1 / 0)
    numbered = ml.number_rows(rows)
    preds = ml.out_of_fold_predictions(numbered, FEATURES, "y", PARAMS).toPandas()
    assert sorted(preds.fold) == list(range(60))
    for p in preds.itertuples():
        others = preds.actual[preds.fold != p.fold]
        assert others.min() - 1e-9 <= p.predicted <= others.max() + 1e-9
    assert 1 - ((preds.actual - preds.predicted)**2).sum() / ((preds.actual - preds.actual.mean())**2).sum() > 0.5


@pytest.mark.parametrize("fold", [[0, 1, 2, 3, 4, 5, 6], [0, 0, 1, 1, 1, 2, 2], [0, 1]])
def test_each_row_is_predicted_by_a_whole_forest_that_never_saw_it(fold):
    fold = np.array(fold)
    samples = [s for part in range(3) for s in forest.held_out_samples(fold, 20, 42, part, 3)]
    assert (sum(out.astype(int) for _, out in samples) == 20).all()
    assert all(weights[out].sum() == 0 and weights.sum() > 0 for weights, out in samples)


def test_trees_split_until_targets_are_equal():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(200, 3)), rng.normal(size=200)
    x[::7, 1] = np.nan
    nodes = forest.grow(x, forest.value_ranks(x), y, np.ones((2, 200), dtype=int))
    tree, row = np.repeat([0, 1], 200), np.tile(np.arange(200), 2)
    assert (nodes.predict(x, tree, row) == y[row]).all()


def test_tables_too_large_for_whole_trees_are_fitted_too(spark, rows, monkeypatch):
    monkeypatch.setattr(forest, "WHOLE_TREE_ROWS", 10)
    fitted = ml.fit_forest(rows, FEATURES, "y", ForestParams(trees=5, seed=1, max_depth=5, max_bins=32))
    assert np.allclose([r.importance for r in ml.feature_importance(spark, fitted).where("feature = 'flat'").collect()], 0)
    got = ml.predict(fitted, rows).select("y", "prediction").toPandas()
    assert len(got) == 60 and got.y.corr(got.prediction) > 0.9


def test_importance_and_shap(spark, rows, tmp_path):
    fitted = ml.fit_forest(rows, FEATURES, "y", PARAMS)
    imp = ml.feature_importance(spark, fitted).toPandas().set_index("feature")
    assert math.isclose(imp.importance.sum(), 1.0, rel_tol=1e-9)
    assert imp.loc["signal", "rank"] == 1
    assert imp.loc["flat", "importance"] == 0.0
    shap = ml.shap_attributions(spark, fitted, rows, str(tmp_path / "forest")).toPandas()
    assert len(shap) == 60 * 3
    assert (shap[shap.feature == "flat"].impact == 0).all()
    assert shap[shap.feature == "temp"].feature_value.isna().sum() == 6
    expected = treeshap.expected_value(treeshap.node_table(spark, fitted.model, str(tmp_path / "forest2")))
    pred = ml.predict(fitted, rows).select("athlete_id", "day", "prediction").toPandas()
    total = shap.groupby(["athlete_id", "day"]).impact.sum().reset_index().merge(pred, on=["athlete_id", "day"])
    assert np.allclose(total.impact + expected, total.prediction, rtol=1e-6, atol=1e-9)
    summary = ml.attribution_summary(spark.createDataFrame(shap)).toPandas()
    assert summary.feature.iloc[0] == "signal"


def test_spearman_screen(spark, rows):
    got = ml.spearman_screen(rows, FEATURES, "y").toPandas().set_index("feature")
    pdf = rows.toPandas()
    r = pdf.signal.rank().corr(pdf.y.rank())
    assert math.isclose(got.loc["signal", "spearman_r"], r, rel_tol=1e-9)
    assert math.isclose(got.loc["signal", "p_value"], correlation_p_value(r, 60), rel_tol=1e-9)
    assert got.loc["signal", "stars"] == "***"
    assert pd.isna(got.loc["temp", "spearman_r"]) and got.loc["temp", "stars"] == "n.s."
    assert pd.isna(got.loc["flat", "spearman_r"])


def test_ranks_hold_when_approximate_cuts_vary_between_runs(spark, monkeypatch):
    @F.pandas_udf("array<double>")
    def some_cuts(value: pd.Series) -> list:
        return sorted(np.random.default_rng().choice(value, 5).tolist())

    monkeypatch.setattr(ml.F, "percentile_approx", lambda column, *_: some_cuts(column))
    long = spark.range(200).select(F.lit("x").alias("feature"), (F.col("id") * 37 % 200).cast("double").alias("value"))
    assert all(r["rank"] == r.value + 1 for r in ml._average_ranks(long).collect())


def test_linear_surrogate_matches_least_squares(spark, rows):
    got = ml.linear_surrogate(rows, ["signal", "temp"], "y").toPandas().set_index("term").coefficient
    pdf = rows.toPandas().dropna(subset=["signal", "temp", "y"])
    design = np.column_stack([np.ones(len(pdf)), pdf.signal, pdf.temp])
    coef, *_ = np.linalg.lstsq(design, pdf.y.to_numpy(), rcond=None)
    assert np.allclose([got["intercept"], got["signal"], got["temp"]], coef, rtol=1e-6, atol=1e-8)


def test_calibration_and_preview(spark):
    preds = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), 0, float(d), float(30 - d)) for d in range(1, 26)],
        "athlete_id long, day date, fold int, actual double, predicted double")
    cal = ml.calibration_table(preds).collect()
    assert {(r.lo, r.hi) for r in cal} == {(1.0, 29.0)}
    prev = ml.prediction_preview(preds).collect()
    assert [r.day.day for r in prev] == list(range(1, 21))


def test_p_values():
    assert math.isclose(correlation_p_value(0.5, 10), 0.14111328125, rel_tol=1e-6)
    assert correlation_p_value(1.0, 10) == 0.0
    assert math.isnan(correlation_p_value(0.5, 2))


def test_tree_shap_matches_brute_force(spark, rows, tmp_path, monkeypatch):
    import itertools
    fitted = ml.fit_forest(rows, FEATURES, "y", ForestParams(trees=3, seed=1, max_depth=4, max_bins=32))
    x = np.array([[0.3, -1.2, 5.0], [-2.0, 0.4, 5.0]])
    monkeypatch.setattr(treeshap, "NODES_AT_ONCE", 5)  # several groups of trees and blocks of rows
    monkeypatch.setattr(treeshap, "ROWS_AT_ONCE", 1)
    found = treeshap.impacts(spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "k int, x array<double>"), ["k"],
                             treeshap.node_table(spark, fitted.model, str(tmp_path / "f")), 3)
    phi = found.toPandas().pivot(index="k", columns="position", values="impact").to_numpy()
    nodes = {}
    for r in spark.read.parquet(str(tmp_path / "f" / "data")).select(
            "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
            "nodeData.rightChild", "nodeData.split.featureIndex",
            "nodeData.split.leftCategoriesOrThreshold").collect():
        nodes.setdefault(r[0], {})[r[1]] = r[2:]

    def value(tree, row, known):
        def rec(i):
            pred, stats, left, right, f, thr = tree[i]
            if left < 0:
                return pred
            if f in known:
                return rec(left) if row[f] <= thr[0] else rec(right)
            return (tree[left][1][0] * rec(left) + tree[right][1][0] * rec(right)) / stats[0]
        return rec(0)

    for k, row in enumerate(x):
        for i in range(3):
            others = [j for j in range(3) if j != i]
            total = 0.0
            for size in range(3):
                for s in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(2 - size) / math.factorial(3)
                    with_i = np.mean([value(t, row, set(s) | {i}) for t in nodes.values()])
                    without = np.mean([value(t, row, set(s)) for t in nodes.values()])
                    total += w * (with_i - without)
            assert math.isclose(phi[k, i], total, rel_tol=1e-9, abs_tol=1e-12)


def test_tree_shap_adds_up_on_deep_paths_that_repeat_features():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(300, 4)), rng.normal(size=300)
    grown = forest.grow(x, forest.value_ranks(x), y, np.ones((1, 300), dtype=int))
    nodes = pd.DataFrame({"tree": 0, "id": np.arange(len(grown.tree)), **{c: getattr(grown, c) for c in (
        "prediction", "cover", "left", "right", "feature", "threshold")}})
    assert np.allclose(treeshap.shap_values(nodes, x).sum(1) + y.mean(), y, rtol=1e-6, atol=1e-9)
