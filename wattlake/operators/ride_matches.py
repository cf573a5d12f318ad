"""Each power ride beside the athlete's most similar earlier ride.

Rides are alike when they spend like shares of their time in each kind of effort. An athlete's rides are sorted by
likeness and cut into blocks. A ride is first compared with its own block. What it finds there rules out every block
whose range of shares is farther away, and only the others are searched, so an account with very many rides
is neither one task nor compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS
from wattlake.functions.columns import round_half_even
from wattlake.operators.effort import power_profile
from wattlake.session import materialize

BLOCK_RIDES = 4096
SAME = 1e-9  # distances this close count as equal
FOUND = f"{ATHLETE} long, {ACTIVITY} string, match_id string, match_start timestamp_ntz, distance double, match_ef double"


def ride_profiles(intervals: DataFrame, enriched: DataFrame, clean: DataFrame) -> DataFrame:
    """Per power ride with a start: ``shares`` of time in each label, and efficiency over the whole ride."""
    labels = dict.fromkeys(cfg.all_labels())
    seconds = [F.coalesce(F.sum(F.when(F.col("interval_label") == label, F.col("duration_s"))), F.lit(0)) for label in labels]
    shares = intervals.groupBy(*RIDE_KEYS).agg(F.array(*(s / F.sum("duration_s") for s in seconds)).alias("shares"))
    power = power_profile(enriched.where("route = 'power'"), list(RIDE_KEYS), (F.avg("heart_rate").alias("rate"),))
    ef = power.select(*RIDE_KEYS, F.when(F.col("rate") != 0, F.col("np") / F.col("rate")).alias("ef"))
    starts = clean.where("start_time is not null").select(*RIDE_KEYS, "start_time")
    return shares.join(ef, list(RIDE_KEYS)).join(starts, list(RIDE_KEYS))


def in_blocks(profiles: DataFrame, block_rides: int) -> DataFrame:
    """Profiles with the ``block`` of their athlete's like rides; equal profiles follow each other in time."""
    most = F.array_max("shares")
    ordered = profiles.orderBy(ATHLETE, F.array_position("shares", most), most, "shares", "start_time", ACTIVITY)
    row, per_task = F.monotonically_increasing_id(), F.lit(1 << 33)  # the rows of each task start at a multiple of 2**33
    return ordered.withColumn("row", row).withColumn("block", F.col("row") - F.col("row") % per_task % block_rides).drop("row")


def nearest_earlier(rides: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each ride the nearest of the others that started before it.

    Others within ``SAME`` of the nearest are returned too if they started later than all nearer ones, since they
    win unless another block holds a nearer ride still.
    """
    others = others.sort_values(["start_time", ACTIVITY], ignore_index=True)
    theirs = np.stack(others["shares"]).T if len(others) else np.empty((0, 0))
    before = np.searchsorted(others["start_time"].to_numpy(), rides["start_time"].to_numpy())
    own, other, distances = [], [], []
    for i, (shares, n) in enumerate(zip(rides["shares"], before)):
        if n:
            distance = sum(np.abs(column[:n] - share) for column, share in zip(theirs, shares))
            near = np.flatnonzero(distance <= distance.min() + SAME)
            near = near[np.lexsort((-near, distance[near]))]
            near = near[np.diff(np.maximum.accumulate(near), prepend=-1) > 0]
            own += [i] * len(near)
            other += near.tolist()
            distances += distance[near].tolist()
    found = others.iloc[other]
    return pd.DataFrame({
        ATHLETE: rides[ATHLETE].to_numpy()[own], ACTIVITY: rides[ACTIVITY].to_numpy()[own], "match_id": found[ACTIVITY].to_numpy(),
        "match_start": found["start_time"].to_numpy(), "distance": distances, "match_ef": found["ef"].to_numpy()})


def least_distance(shares: Column, low: Column, high: Column) -> Column:
    """How near a profile can be to those of a block with these lowest and highest shares."""
    below = F.zip_with(shares, low, lambda x, least: F.greatest(least - x, F.lit(0.0)))
    above = F.zip_with(shares, high, lambda x, most: F.greatest(x - most, F.lit(0.0)))
    return F.aggregate(F.concat(below, above), F.lit(0.0), lambda total, x: total + x)


def search_other_blocks(rides: DataFrame, found: DataFrame, block_rides: int) -> DataFrame:
    """Matches in the blocks that may hold something nearer than ``found``, or as near and later."""
    width = len(dict.fromkeys(cfg.all_labels()))
    blocks = materialize(rides.groupBy(ATHLETE, F.col("block").alias("other")).agg(
        F.array(*(F.min(F.col("shares")[i]) for i in range(width))).alias("low"),
        F.array(*(F.max(F.col("shares")[i]) for i in range(width))).alias("high"),
        F.min("start_time").alias("first"), F.max("start_time").alias("last")), "ride-blocks")
    nearest = found.groupBy(*RIDE_KEYS).agg(
        F.min("distance").alias("nearest"), F.max_by("match_start", F.struct(-F.col("distance"), "match_start")).alias("since"))
    bound = least_distance(F.col("shares"), F.col("low"), F.col("high"))
    visits = materialize(
        rides.join(nearest, list(RIDE_KEYS), "left").join(blocks, ATHLETE)
        .where((F.col("other") != F.col("block")) & (F.col("first") < F.col("start_time")))
        .withColumn("bound", bound)
        .where(f"nearest is null or bound < nearest or (bound <= nearest + {SAME} and last >= since)")
        .select(*RIDE_KEYS, "start_time", "shares", F.col("other").alias("block")), "ride-visits")
    chunks = visits.groupBy(ATHLETE, "block").agg(F.ceil(F.count("*") / block_rides).alias("chunks"))
    keys = [ATHLETE, "block", "chunk"]
    left = visits.join(chunks, keys[:2]).withColumn("chunk", F.pmod(F.xxhash64(ACTIVITY), "chunks")).drop("chunks")
    right = rides.join(chunks, keys[:2]).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).drop("chunks")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(nearest_earlier, FOUND)


def like_for_like(profiles: DataFrame, block_rides: int = BLOCK_RIDES) -> DataFrame:
    """Per ride its most similar earlier ride, their distance (0 to 2) and the change in efficiency.

    Of equally near rides the latest counts, then the larger id. A first ride has no match.
    """
    rides = materialize(in_blocks(profiles, block_rides), "ride-profiles")
    own = materialize(rides.groupBy(ATHLETE, "block").applyInPandas(lambda block: nearest_earlier(block, block), FOUND), "ride-matches")
    found = own.unionByName(search_other_blocks(rides, own, block_rides))
    near = F.col("distance") <= F.min("distance").over(Window.partitionBy(*RIDE_KEYS)) + SAME
    best = found.withColumn("near", near).where("near").groupBy(*RIDE_KEYS).agg(
        F.max(F.struct("match_start", "match_id", "distance", "match_ef")).alias("match"))
    return rides.join(best, list(RIDE_KEYS), "left").select(
        *RIDE_KEYS, "start_time", "match.match_id", round_half_even(F.col("match.distance"), 6).alias("distance"), "ef",
        "match.match_ef", (F.col("ef") - F.col("match.match_ef")).alias("ef_change"))
