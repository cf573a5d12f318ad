"""Regression forests whose trees are grown whole, many at a time.

A tree needs few passes over its bootstrap sample if the sample is at hand, so the trees are dealt
over tasks and each task grows its share level by level, all trees together. Every feature is tried
at each split, every gap between two values is a possible cut, and nodes are split until their
targets are equal. Memory is bounded by the rows that one tree may have (``WHOLE_TREE_ROWS``).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_TREE_ROWS = 100_000   # training rows up to which a task grows whole trees
SAMPLES_AT_ONCE = 200_000   # sampled rows of the trees that are grown together
SAMPLES_PER_TASK = 20_000
NODES_TO_PREDICT = 3_000_000   # at once, about, and rows
ROWS_TO_PREDICT = 100_000

NODE_SCHEMA = ("tree int, id int, prediction double, cover double, gain double, left int, right int, feature int, "
               "threshold double")


@dataclass
class Nodes:
    """Nodes of some trees; tree i starts at node i. Leaves have feature -1."""

    tree: np.ndarray
    prediction: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    fill: np.ndarray   # trees × features: what stands for a missing value

    def predict(self, x: np.ndarray, tree: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The prediction of each ``tree`` for the ``row`` of ``x`` beside it."""
        at = tree.copy()
        moving = np.flatnonzero(self.feature[at] >= 0)
        while len(moving):
            node = at[moving]
            low = known(x, self.fill, tree[moving], row[moving], self.feature[node]) <= self.threshold[node]
            at[moving] = np.where(low, self.left[node], self.right[node])
            moving = moving[self.feature[at[moving]] >= 0]
        return self.prediction[at]


def known(x: np.ndarray, fill: np.ndarray, tree: np.ndarray, row: np.ndarray, feature: np.ndarray | int) -> np.ndarray:
    """Feature values, missing ones as their tree fills them."""
    value = x[row, feature]
    gap = np.isnan(value)
    return np.where(gap, fill[tree, feature], value) if gap.any() else value


def sample_means(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Trees × features: the mean of each tree's sample over the values there are, 0 where there is none."""
    there = ~np.isnan(x)
    return weights @ np.where(there, x, 0) / np.maximum(weights @ there, 1)


def value_ranks(x: np.ndarray) -> np.ndarray:
    """Features × rows: the position of each value among the feature's distinct values."""
    return np.array([np.unique(column, return_inverse=True)[1] for column in x.T], dtype=np.int64).reshape(x.shape[::-1])


def grow(x: np.ndarray, ranks: np.ndarray, y: np.ndarray, weights: np.ndarray) -> Nodes:
    """One tree per row of ``weights``, which says how often each training row was drawn.

    A missing value counts as the mean of the tree's sample, so a row that was not drawn has no say in it.
    """
    fill, gaps = sample_means(x, weights), {}
    for f in np.flatnonzero(np.isnan(x).any(0)):
        filled = np.where(np.isnan(x[:, f]), fill[:, f, None], x[:, f])
        gaps[f] = np.unique(filled, return_inverse=True)[1].reshape(filled.shape)
    node, row = np.nonzero(weights)
    w = weights[node, row].astype(np.float64)
    tree, levels, base = np.arange(len(weights)), [], 0
    while len(row):
        starts, target = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]), y[row]
        cover, low, high = np.add.reduceat(w, starts), np.minimum.reduceat(target, starts), np.maximum.reduceat(target, starts)
        mean = np.clip(np.add.reduceat(w * target, starts) / cover, low, high)
        feature, threshold, best = best_splits(x, fill, ranks, gaps, tree, node, row, w, w * (target - mean[node]), cover, high > low)
        split = feature >= 0
        child = 2 * (np.cumsum(split) - 1)
        left = np.where(split, base + len(cover) + child, -1)
        levels.append((tree, mean, cover, best / cover, left, np.where(split, left + 1, -1), feature, threshold))
        base += len(cover)
        on = np.flatnonzero(split[node])
        node, row, w = node[on], row[on], w[on]
        node = child[node] + (known(x, fill, tree[node], row, feature[node]) > threshold[node])
        order = np.argsort(node, kind="stable")
        node, row, w, tree = node[order], row[order], w[order], np.repeat(tree[split], 2)
    return Nodes(*map(np.concatenate, zip(*levels)), fill)


def best_splits(x: np.ndarray, fill: np.ndarray, ranks: np.ndarray, gaps: dict[int, np.ndarray], tree: np.ndarray,
                node: np.ndarray, row: np.ndarray, w: np.ndarray, residual: np.ndarray, cover: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, threshold and fall of the squared error of each node's best split; feature -1 where there is none.

    ``ranks`` orders each feature's values, ``gaps`` those of features with missing values, tree by tree.
    Sampled rows are sorted by ``node``; ``residual`` is their weighted distance from the node's mean.
    """
    feature, threshold, best = np.full(len(cover), -1), np.zeros(len(cover)), np.zeros(len(cover))
    on = np.flatnonzero(mixed[node])
    if not len(on):
        return feature, threshold, best
    node, row, w, residual = node[on], row[on], w[on], residual[on]
    begin, at = np.searchsorted(node, np.arange(len(cover))), np.zeros(len(cover), dtype=np.int64)
    size, bits = len(on), len(on).bit_length()
    rank_bits = int(max(ranks.max(), *(g.max() for g in gaps.values()), 0)).bit_length()
    base = (node << rank_bits + bits) + np.arange(size)
    weight_before, residual_before = np.zeros(size + 1), np.zeros(size + 1)
    for f in range(len(ranks)):
        key = base + (gaps[f][tree[node], row] << bits if f in gaps else (ranks[f] << bits)[row])
        key.sort()
        group, order = key >> bits, key & (1 << bits) - 1
        last = np.flatnonzero((group[1:] != group[:-1]) & (node[1:] == node[:-1]))
        if not len(last):
            continue
        np.cumsum(w[order], out=weight_before[1:])
        np.cumsum(residual[order], out=residual_before[1:])
        n = node[last]
        lower = weight_before[last + 1] - weight_before[begin[n]]
        fall = (residual_before[last + 1] - residual_before[begin[n]])**2 * cover[n] / (lower * (cover[n] - lower))
        first = np.flatnonzero(np.r_[True, n[1:] != n[:-1]])
        top, owner = np.maximum.reduceat(fall, first), n[first]
        better = top > best[owner] * (1 + 1e-9)   # of equal splits the first feature's
        hit = np.flatnonzero(fall == np.repeat(top, np.diff(np.r_[first, len(n)])))[::-1]
        at[n[hit]] = last[hit]
        owner = owner[better]
        below, above = (known(x, fill, tree[owner], row[order[at[owner] + i]], f) for i in (0, 1))
        middle = below + (above - below) / 2
        best[owner], feature[owner], threshold[owner] = top[better], f, np.where(middle < above, middle, below)
    return feature, threshold, best


def grown(x: np.ndarray, y: np.ndarray, samples: Iterable[tuple]) -> Iterator[tuple[list, Nodes]]:
    """Grows a tree for each sample (its weights first), as many together as memory allows."""
    ranks, held = value_ranks(x), []
    for sample in samples:
        held.append(sample)
        if len(held) * len(y) >= SAMPLES_AT_ONCE:
            yield held, grow(x, ranks, y, np.array([s[0] for s in held]))
            held = []
    if held:
        yield held, grow(x, ranks, y, np.array([s[0] for s in held]))


def draw(rows: np.ndarray, draws: int, size: int, *seed: int) -> np.ndarray:
    """How often each of ``size`` rows comes up in so many draws from ``rows``, with replacement."""
    return np.bincount(rows[np.random.default_rng(seed).integers(0, len(rows), draws)], minlength=size)


def dealt(rows: DataFrame, keys: list[str], tasks: Column, total: int) -> DataFrame:
    """A copy of the rows for each of ``tasks`` (``part``), spread over ``total`` partitions whatever their size."""
    parts = F.explode(F.sequence(F.lit(0), (tasks - 1).cast("int")))
    return rows.withColumn("parts", tasks.cast("int")).withColumn("part", parts).repartition(total, *keys, "part")


def training_arrays(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows in athlete and day order, so that samples don't depend on how they arrive."""
    table = table.sort_by([("athlete_id", "ascending"), ("day", "ascending")])
    y = table["y"].to_numpy()
    return table, table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1), y


@dataclass
class Forest:
    """A fitted forest: its stored nodes (``NODE_SCHEMA``) and number of trees."""

    nodes: DataFrame
    trees: int

    @property
    def getNumTrees(self) -> int:
        return self.trees

    def save(self, path: str) -> None:
        """Writes the nodes below ``path``, laid out as in MLlib's saved forests."""
        split = F.struct(F.col("feature").alias("featureIndex"), F.array("threshold").alias("leftCategoriesOrThreshold"))
        node = F.struct("id", "prediction", F.array("cover").alias("impurityStats"), "gain", F.col("left").alias("leftChild"),
                        F.col("right").alias("rightChild"), split.alias("split"))
        self.nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(os.path.join(path, "data"))

    def importance(self) -> DataFrame:
        """``feature`` and ``importance``: its share of each tree's fall of the squared error, averaged and scaled to sum to 1."""
        falls = self.nodes.where("left >= 0").groupBy("tree", "feature").agg(F.sum(F.col("gain") * F.col("cover")).alias("fall"))
        whole = falls.groupBy("tree").agg(F.sum("fall").alias("whole"))
        shares = falls.join(whole, "tree").groupBy("feature").agg(F.sum(F.col("fall") / F.col("whole")).alias("share"))
        return shares.crossJoin(shares.agg(F.sum("share").alias("all"))).select("feature", (F.col("share") / F.col("all")).alias("importance"))

    def predict(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """``keys`` and ``prediction`` of each row (``x``, without missing values)."""
        def total(some_nodes: pd.DataFrame, x: np.ndarray) -> np.ndarray:
            some_nodes = some_nodes.sort_values(["tree", "id"], ignore_index=True)
            tree = some_nodes.tree.to_numpy()
            roots = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
            start = np.repeat(roots, np.diff(np.r_[roots, len(tree)]))
            left, right = (some_nodes[side].to_numpy() + start for side in ("left", "right"))
            columns = (some_nodes[c].to_numpy() for c in ("prediction", "cover", "gain"))
            nodes = Nodes(tree, *columns, left, right, some_nodes.feature.to_numpy(), some_nodes.threshold.to_numpy(), np.empty((0, 0)))
            every = np.arange(len(x))
            return sum(nodes.predict(x, np.full(len(x), root), every) for root in roots)[:, None]

        sums = by_tree_groups(rows, keys, self.nodes, self.trees, total, NODES_TO_PREDICT, ROWS_TO_PREDICT)
        return sums.groupBy(*keys).agg((F.sum(F.col("values")[0]) / self.trees).alias("prediction"))


def by_tree_groups(rows: DataFrame, keys: list[str], nodes: DataFrame, trees: int,
                   apply: Callable[[pd.DataFrame, np.ndarray], np.ndarray], nodes_at_once: int, rows_at_once: int) -> DataFrame:
    """``keys`` and ``values``: what ``apply`` gives for each row (``x``, an array) and group of whole trees.

    Rows go to every group of trees and trees to every block of rows; neither is ever held whole.
    """
    groups = min(trees, 1 + nodes.count() // nodes_at_once)
    blocks = 1 + rows.count() // rows_at_once
    left = rows.select(*keys, "x", F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int").alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    right = nodes.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), (F.col("tree") % groups).alias("part"))
    tasks = min(2000, groups * blocks)   # small tables, long work: not to be merged into fewer partitions

    def one(some_rows: pd.DataFrame, some_nodes: pd.DataFrame) -> pd.DataFrame:
        if some_rows.empty:
            return some_rows[keys].assign(values=None)
        return some_rows[keys].assign(values=list(apply(some_nodes, np.stack(some_rows.x.to_numpy()))))

    schema = ", ".join(f"{k} {t}" for k, t in rows.select(*keys).dtypes) + ", values array<double>"
    left, right = (side.repartition(tasks, "block", "part").groupBy("block", "part") for side in (left, right))
    return left.cogroup(right).applyInPandas(one, schema)


def grow_forest(rows: DataFrame, n: int, trees: int, seed: int) -> DataFrame:
    """The nodes of a forest of so many trees on ``n`` rows (``athlete_id``, ``day``, ``x``, ``y``)."""
    tasks = min(trees, 1 + n * trees // SAMPLES_PER_TASK)

    def fit(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        _, x, y = training_arrays(table)
        every, out = np.arange(len(y)), []
        for held, nodes in grown(x, y, ((draw(every, len(y), len(y), seed, t), t) for t in range(part, trees, tasks))):
            order = np.argsort(nodes.tree, kind="stable")
            position = np.empty(len(order), dtype=np.int64)   # of a node within its tree
            position[order] = np.arange(len(order)) - np.searchsorted(nodes.tree[order], nodes.tree[order])
            inner = nodes.feature >= 0
            out.append(pd.DataFrame({
                "tree": np.array([t for _, t in held])[nodes.tree], "id": position, "prediction": nodes.prediction,
                "cover": nodes.cover, "gain": nodes.gain, "left": np.where(inner, position[nodes.left], -1),
                "right": np.where(inner, position[nodes.right], -1), "feature": nodes.feature, "threshold": nodes.threshold}))
        return pa.Table.from_pandas(pd.concat(out), SCHEMA, preserve_index=False)

    return dealt(rows, [], F.lit(tasks), tasks).groupBy("part").applyInArrow(fit, NODE_SCHEMA)


SCHEMA = pa.schema([(name, {"int": pa.int32(), "double": pa.float64()}[kind])
                    for name, kind in (column.split() for column in NODE_SCHEMA.split(", "))])


def held_out_samples(fold: np.ndarray, trees: int, seed: int, part: int, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every ``parts``-th bootstrap sample of a validation, with the rows that its tree predicts.

    Each row is predicted by ``trees`` trees on samples of the other folds. If every fold is one row, forests
    share trees: among samples of n - 1 draws from n rows, those without row i are just the bootstrap samples of
    the other n - 1 rows. Row i takes the first ``trees`` of them, so all forests together need about e times
    as many trees as one.
    """
    n, folds = len(fold), np.unique(fold)
    if len(folds) == n:
        had, number = np.zeros(n, dtype=np.int64), 0
        while n > 1 and had.min() < trees:
            weights = draw(np.arange(n), n - 1, n, seed, number)
            out = (weights == 0) & (had < trees)
            if number % parts == part:
                yield weights, out
            had += out
            number += 1
        return
    for unit in range(part, len(folds) * trees if len(folds) > 1 else 0, parts):
        out = fold == folds[unit // trees]
        train = np.flatnonzero(~out)
        yield draw(train, len(train), n, seed, unit // trees, unit % trees), out


def held_out_predictions(rows: DataFrame, trees: int, seed: int) -> DataFrame:
    """Mean prediction of every row by the forest on its group's other folds, all groups and folds in one job.

    ``rows`` has ``group``, ``fold``, ``athlete_id``, ``day``, ``x`` and ``y``.
    """
    sizes = rows.groupBy("group").agg(F.count("*").alias("n"), F.count_distinct("fold").alias("folds"))
    fits = F.when(F.col("n") == F.col("folds"), 3).otherwise(F.col("folds"))
    tasks = F.least(fits * trees, 1 + F.floor(F.col("n") * fits * trees / SAMPLES_PER_TASK))
    sizes = sizes.select("group", tasks.alias("tasks"))
    total = sizes.agg(F.sum("tasks")).first()[0] or 1

    def validate(table: pa.Table) -> pa.Table:
        part, parts = table["part"][0].as_py(), table["parts"][0].as_py()
        table, x, y = training_arrays(table)
        sums, counts = np.zeros(len(y)), np.zeros(len(y), dtype=np.int64)
        for held, nodes in grown(x, y, held_out_samples(table["fold"].to_numpy(), trees, seed, part, parts)):
            tree, row = np.nonzero(np.array([out for _, out in held]))
            sums += np.bincount(row, nodes.predict(x, tree, row), len(y))
            counts += np.bincount(row, minlength=len(y))
        out = table.select(["athlete_id", "day", "fold", "y"])
        return out.append_column("total", pa.array(sums)).append_column("trees", pa.array(counts)).filter(pa.array(counts > 0))

    copies = dealt(rows.join(sizes, "group"), ["group"], F.col("tasks"), min(total, 2000)).drop("tasks")
    found = copies.groupBy("group", "part").applyInArrow(
        validate, "athlete_id long, day date, fold int, y double, total double, trees long")
    return found.groupBy("athlete_id", "day", "fold", F.col("y").alias("actual")).agg(
        (F.sum("total") / F.sum("trees")).alias("predicted"))
