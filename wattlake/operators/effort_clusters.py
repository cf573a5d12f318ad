"""Kinds of effort found in the work blocks themselves, by k-means on their shape."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.config import RIDE_KEYS
from wattlake.session import materialize

CLUSTERS = 8
MARGIN = 1.01        # a block is well placed if no other centre is nearer by more than this
MISPLACED = 0.005    # share of blocks that may be left otherwise
ROUNDS = 200
AXES = ("x0", "x1", "x2", "x3")


def block_points(intervals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Work blocks as points: intensity, duration, pause after it (logarithms) and cadence, each with mean 0
    and deviation 1. Missing and constant values are 0."""
    blocks = intervals.where("status = 1").join(thresholds.select(*RIDE_KEYS, "ftp"), list(RIDE_KEYS), "left")
    values = (F.log1p(F.col("avg_power") / F.col("ftp")), F.log1p("duration_s"), F.log1p("next_duration_s"), F.col("cadence"))
    raw = blocks.select(*RIDE_KEYS, "block_id", "interval_label", *(v.cast("double").alias(a) for v, a in zip(values, AXES)))
    raw = materialize(raw, "effort-values")
    facts = raw.agg(*(f(a).alias(f"{n}{a}") for a in AXES for f, n in ((F.avg, "m"), (F.stddev_pop, "s")))).first()

    def scaled(axis: str) -> Column:
        mean, deviation = facts[f"m{axis}"], facts[f"s{axis}"]
        if not deviation or deviation <= 1e-12 * abs(mean):
            return F.lit(0.0)
        return F.coalesce((F.col(axis) - F.lit(mean)) / F.lit(deviation), F.lit(0.0))

    return raw.select(*RIDE_KEYS, "block_id", "interval_label", *(scaled(a).alias(a) for a in AXES))


def distance(centre: tuple[float, ...]) -> Column:
    return sum(((F.col(a) - F.lit(c)) * (F.col(a) - F.lit(c)) for a, c in zip(AXES, centre)), F.lit(0.0))


def nearest(centres: list[tuple[float, ...]]) -> Column:
    """Number of the nearest centre, the first of equal ones."""
    return F.array_min(F.array(*(F.struct(distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres))))["i"]


def far_points(points: DataFrame, k: int) -> list[tuple[float, ...]]:
    """Up to ``k`` different points, each the farthest from those before."""
    found = [tuple(points.agg(F.min(F.struct(*AXES))).first()[0])]
    while len(found) < k:
        away = F.least(*(distance(c) for c in found), F.lit(math.inf))
        far = points.agg(F.max(F.struct(away.alias("away"), *AXES)).alias("p")).first().p
        if far.away <= 0:
            break
        found.append(tuple(far)[1:])
    return found


def cluster_efforts(points: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """The points' rows with their ``cluster``, 0 to ``k`` - 1, none of them empty.

    Equal points are counted once with their number and so share a cluster; with fewer than ``k``
    different points each is a cluster. Centres move to their points' means until nearly
    all blocks are nearest to the mean of their own cluster. The driver holds the centres only.
    """
    distinct = materialize(points.groupBy(*AXES).agg(F.count("*").alias("n")), "effort-points")
    if distinct.isEmpty():
        return points.select(*points.columns[:-len(AXES)], F.lit(None).cast("int").alias("cluster"))
    centres = far_points(distinct, k)
    previous = None
    for _ in range(ROUNDS):
        if previous:  # are blocks, as placed by the previous centres, well placed by their means?
            own = F.element_at(F.array(*map(distance, centres)), F.col("before") + 1)
            badly = F.when(own > MARGIN ** 2 * F.array_min(F.array(*map(distance, centres))), F.col("n"))
        placed = distinct.withColumn("cluster", nearest(centres)).withColumn("before", nearest(previous or centres))
        bad = F.coalesce(F.sum(badly) if previous else F.sum("n"), F.lit(0)).alias("bad")
        rows = placed.groupBy("cluster", "before").agg(
            F.sum("n").alias("n"), bad, *(F.sum(F.col(a) * F.col("n")).alias(a) for a in AXES)).collect()  # k * k at most
        if previous and sum(r.bad for r in rows) <= MISPLACED * sum(r.n for r in rows):
            return points.select(*points.columns[:-len(AXES)], nearest(previous).cast("int").alias("cluster"))
        means = []
        for i in range(len(centres)):
            own = [r for r in rows if r.cluster == i]
            n = sum(r.n for r in own)
            means.append(tuple(sum(r[a] for r in own) / n for a in AXES) if n else None)
        if None in means:  # an empty cluster starts again at the point farthest from all others
            kept = [m for m in means if m]
            far = distinct.agg(F.max(F.struct(F.least(*map(distance, kept), F.lit(math.inf)).alias("away"), *AXES)).alias("p")).first().p
            means[means.index(None)] = tuple(far)[1:]
            centres, previous = [m or c for m, c in zip(means, centres)], None
        else:
            centres, previous = means, centres
    raise RuntimeError(f"no stable clusters after {ROUNDS} rounds")
