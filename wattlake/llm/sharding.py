"""A uniform shuffle into shards of exact sizes.

How many rows each stored partition sends to each shard is drawn first, as a matrix with
fixed margins: the multivariate hypergeometric distribution, which a uniform shuffle of all rows
would follow. It is drawn along a binary tree over the partitions, so that a task can compute
its own row of the matrix from the partitions' sizes and the seed. Each partition then
deals its rows in random order, rows travel to their shards, and are permuted again there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlake.session import materialize

CELL_ROWS = 100_000  # rows of a shard that are put in order by one task
PARTITION_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition below these


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good ones among ``drawn`` of ``good + bad``, for numbers of any size.

    Probabilities are summed outwards from the mode, as far as a double can tell them from 0.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = 12 * (drawn / total * good * (bad / total) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 40
    first, last = max(low, int(mode - spread)), min(high, int(mode + spread))
    k = np.arange(first, last, dtype="float64")  # log of P(k + 1) / P(k)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def rows_per_shard(partition: int, ends: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """A partition's row of the matrix. ``ends`` are running sums of the partitions' sizes, from 0."""
    first, last, room = 0, len(ends) - 1, sizes.copy()
    while last - first > 1:
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        left, drawn, others = np.zeros_like(room), int(ends[middle] - ends[first]), int(room.sum())
        for shard, own in enumerate(room.tolist()):
            others -= own
            left[shard] = hypergeometric(rng, own, others, drawn)
            drawn -= int(left[shard])
        first, last, room = (first, middle, left) if partition < middle else (middle, last, room - left)
    return room


def dealt(at: Column, partitions: np.ndarray, ends: np.ndarray, sizes: np.ndarray, seed: int) -> Column:
    """Shard of the row with the number ``at``."""
    @F.pandas_udf("int")
    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        current, order = None, None
        for numbers in batches:
            numbers = numbers.to_numpy()
            homes, places = numbers >> PARTITION_BITS, numbers & ((1 << PARTITION_BITS) - 1)
            shards = np.empty(len(numbers), "int32")
            for home in np.unique(homes):
                if home != current:
                    index = int(np.searchsorted(partitions, home))
                    order = np.repeat(np.arange(len(sizes), dtype="int32"), rows_per_shard(index, ends, sizes, seed))
                    np.random.default_rng([seed, index]).shuffle(order)
                    current = home
                shards[homes == home] = order[places[homes == home]]
            yield pd.Series(shards)

    return deal(at)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``row`` (all columns of the input), its ``shard`` from 0 and its ``slot`` there, gapless from 0.

    Every arrangement is equally likely, and shard sizes differ by one row at most; equal rows
    are rows of their own. The input is stored once with row numbers, so the result stays the
    same when tasks run again. The driver holds one number per stored partition. An empty
    table has no rows in any shard.
    """
    stored = materialize(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "numbered-rows")
    counts = stored.groupBy(F.shiftright("at", PARTITION_BITS).alias("home")).agg(F.count("*").alias("n")).toPandas().sort_values("home")
    ends = np.concatenate([[0], counts.n.cumsum()]).astype("int64")
    total = int(ends[-1])
    sizes = np.array([total // shards + (s < total % shards) for s in range(shards)], "int64")
    chance = F.shiftrightunsigned(F.xxhash64("at", F.lit(seed)), 11) / float(1 << 53)
    cells = max(1, -(-total // shards // CELL_ROWS))
    placed = (stored.withColumn("shard", dealt(F.col("at"), counts.home.to_numpy(), ends, sizes, seed))
              .withColumn("chance", chance).withColumn("cell", F.floor(F.col("chance") * cells)))
    filled = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("chance", "at"))
    return placed.join(starts, ["shard", "cell"]).select("row", "shard", (F.col("start") + place - 1).alias("slot"))
