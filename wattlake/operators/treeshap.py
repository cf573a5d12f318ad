"""Path-dependent tree SHAP for regression forests.

For one leaf of value v reached along a path whose distinct features are j = 1…M,
each with zero fraction zⱼ (the product of child-to-parent training cover
ratios at its splits) and one fraction oⱼ ∈ {0, 1} (whether the row
satisfies all of its splits), the leaf adds to feature i

    v · (oᵢ − zᵢ) · ∫₀¹ Πⱼ≠ᵢ (zⱼ·(1 − t) + oⱼ·t) dt.

The integrand is a polynomial of degree M − 1, so a Gauss–Legendre rule of
(M + 1) div 2 points is exact. The product is carried down the tree, one factor a split, and
the leaves' products are summed on the way back, so each split is worked out once for all leaves
below it. A forest's values are the mean over its trees
(Lundberg et al., "From local explanations to global understanding with
explainable AI for trees", Nature Machine Intelligence, 2020; Yu et al., "Linear TreeShap", NeurIPS 2022).

Node covers are the weighted training counts that are stored with each
node; they are read from the Parquet data of the saved model. Nodes stay on
the executors: each task explains one block of rows with one group of trees,
and impacts are summed over the groups.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.forest import by_tree_groups

NODES_AT_ONCE = 25_000    # of the trees in a group, about
ROWS_AT_ONCE = 10_000
ROWS_TOGETHER = 2048       # taken through a tree at a time


def node_table(spark: SparkSession, model, path: str) -> DataFrame:
    """One row per node of a fitted forest, saved to ``path`` on shared storage."""
    model.save(path)
    node, split = F.col("nodeData"), F.col("nodeData.split")
    return spark.read.parquet(os.path.join(path, "data")).select(
        F.col("treeID").alias("tree"), node["id"].alias("id"), node["prediction"].alias("prediction"),
        node["impurityStats"][0].alias("cover"), node["gain"].alias("gain"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        split["featureIndex"].alias("feature"), F.try_element_at(split["leftCategoriesOrThreshold"], F.lit(1)).alias("threshold"))


def expected_value(nodes: DataFrame) -> float:
    """The forest's prediction when no feature is known: leaf values by cover, over all trees."""
    leaf = F.when(F.col("left") < 0, F.col("prediction") * F.col("cover"))
    return nodes.groupBy("tree").agg((F.sum(leaf) / F.max("cover")).alias("value")).agg(F.avg("value")).first()[0]


def earlier_fractions(left: list[int], right: list[int], feature: list[int], cover: np.ndarray) -> tuple[np.ndarray, int]:
    """Per split, its feature's zero fraction from the splits above; and the most distinct features on a path."""
    zero, most, todo = np.ones(len(left)), 0, [(0, {})]
    while todo:
        node, above = todo.pop()
        if left[node] < 0:
            most = max(most, len(above))
            continue
        zero[node] = above.get(feature[node], 1.0)
        todo += ((child, {**above, feature[node]: zero[node] * cover[child] / cover[node]}) for child in (left[node], right[node]))
    return zero, most


def tree_shap_values(tree: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """SHAP values of one tree (its nodes) for ``x``; both are features × rows."""
    tree, phi = tree.sort_values("id"), np.zeros(x.shape)
    ids, cover, value = (tree[c].to_numpy(np.float64) for c in ("id", "cover", "prediction"))
    sides = [np.where(tree[side] < 0, -1, np.searchsorted(ids, tree[side])) for side in ("left", "right")]
    left, right, feature, threshold = (c.tolist() for c in (*sides, tree.feature, tree.threshold))
    zero, most = earlier_fractions(left, right, feature, cover)
    if not most:
        return phi
    t, weights = np.polynomial.legendre.leggauss((most + 1) // 2)
    t, weights, z = (t + 1) / 2, weights / 2, zero[:, None]

    # What a split makes of the product, and what it gives its feature, for rows that met the feature's splits so far
    # and do so still, those that no longer do, and those that never did. Both are put as sums over 1, ``met`` and ``low``.
    before, factors, gains = z * (1 - t) + t, [], []
    for side, child in enumerate(sides):
        share = (cover[child] / cover)[:, None]
        after = z * share * (1 - t) + t
        still, lost = after / before, z * share * (1 - t) / before
        own = (still, lost) if side else (lost, still)   # if the row goes right, if it goes left
        leaf = np.where(np.take(sides[0], child) < 0, value[child], 1)[:, None, None]
        factors.append(leaf * np.stack([share + 0 * t, own[0] - share, own[1] - own[0]], 2))
        still, lost = ((part - (1 - z) / before) for part in ((1 - z * share) / after, -1 / (1 - t)))
        own = (still, lost) if side else (lost, still)
        gains.append(np.stack([own[0], own[1] - own[0]], 1))
    factors, gains = np.concatenate(factors, 1), np.concatenate(gains, 2)

    always = np.ones(x.shape[1])
    todo = [(0, np.repeat(weights[:, None], len(always), 1), {}, None)]
    while todo:
        node, product, above, below = todo.pop()
        f = feature[node]
        if below is None:
            met = above.get(f, always)
            low = met * (x[f] <= threshold[node])
            below = (factors[node] @ np.array([always, met, low])).reshape(2, len(t), -1)
            below *= product
            todo.append((node, product, (met, low), below))
            for side, (child, still) in enumerate(((left[node], low), (right[node], met - low))):
                if left[child] >= 0:
                    todo.append((child, below[side], {**above, f: still}, None))
        else:   # each side now holds the sum over its leaves
            met, low = above
            by_met, by_low = gains[node] @ below.reshape(2 * len(t), -1)
            phi[f] += by_met * met + by_low * low
            np.add(*below, out=product)
    return phi


def shap_values(nodes: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """SHAP values (rows × features) for rows ``x``, summed over some whole trees."""
    phi = np.zeros(x.shape)
    trees = [tree for _, tree in nodes.groupby("tree")]
    for first in range(0, len(x), ROWS_TOGETHER):
        some = np.ascontiguousarray(x[first:first + ROWS_TOGETHER].T)
        for tree in trees:
            phi[first:first + ROWS_TOGETHER] += tree_shap_values(tree, some).T
    return phi


def impacts(rows: DataFrame, keys: list[str], nodes: DataFrame, trees: int) -> DataFrame:
    """``keys``, ``position`` and ``impact``: the SHAP value of each feature of each row (``x``, an array)."""
    parts = by_tree_groups(rows, keys, nodes, trees, shap_values, NODES_AT_ONCE, ROWS_AT_ONCE)
    return parts.select(*keys, F.posexplode("values").alias("position", "impact")).groupBy(*keys, "position").agg(
        (F.sum("impact") / trees).alias("impact"))
