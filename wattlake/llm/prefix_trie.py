"""Conversation prefix trie: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns, known by a chained 128-bit digest. Distinct
conversations are sorted by their digests, so that each subtree is one run of rows, and cut
into shards of bounded size, through hot openings too. Each shard numbers its nodes with a minimal
perfect hash, checks every slot against the stored digest, scatters counts into flat arrays and adds
them up through an array of parent slots, deepest nodes first. A node that a shard boundary
cuts is owned by the first shard that has it; its sums from all shards are added at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlake.session import materialize

SHARD_TURNS = 500_000  # turns of distinct conversations in a shard, about
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()

PATHS = "conv_id long, path array<long>, words array<long>"
ENDS = "conv_id long, members long, ends_sha256 string"
NODES = ("high long, low long, open boolean, conv_id long, depth long, parent_high long, parent_low long, parent_open boolean, "
         "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def paths(turns: DataFrame) -> DataFrame:
    """Per conversation the digests of its prefixes (two numbers a turn) and each turn's words."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), b.column(3)))
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            digest, path, words = b"", [], []
            for _, position, role, text in group:
                if position is not None:
                    role, text = (role.as_py() or "").encode("utf-8"), (text.as_py() or "").encode("utf-8")
                    digest = xxhash.xxh3_128_digest(digest + len(role).to_bytes(8, "little") + role + text)
                    path.append(digest)
                    words.append(len(text.split()))
            numbers = np.frombuffer(b"".join(path), "int64")
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([numbers], pa.list_(pa.int64())),
                                              pa.array([words], pa.list_(pa.int64()))], ["conv_id", "path", "words"])

    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("position").cast("long").alias("position"), "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position", "role", "text").mapInArrow(chain, PATHS))


def ends(found: DataFrame) -> DataFrame:
    """For each distinct path its smallest ``conv_id``, the number of conversations that take it,
    and the SHA-256 of their ids. Ids stream through in order and are never held together."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for _, group in groupby(rows, key=lambda row: row[:2]):
            first = next(group)[2]
            whole, members = hashlib.sha256(str(first).encode()), 1
            for *_, conv_id in group:
                whole.update(f",{conv_id}".encode())
                members += 1
            yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([members], pa.int64()),
                                              pa.array([whole.hexdigest()])], ["conv_id", "members", "ends_sha256"])

    size = F.size("path")
    end = [F.when(size > 0, F.try_element_at("path", size - i)).alias(n) for i, n in ((1, "high"), (0, "low"))]
    return (found.select(*end, "conv_id").repartition("high", "low").sortWithinPartitions("high", "low", "conv_id")
            .mapInArrow(digest, ENDS))


def shared_turns(a: Column, b: Column) -> Column:
    """Turns that two different paths have in common; -1 if either is missing."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.floor((F.array_position(same, False) - 1) / 2), F.lit(-1)).cast("long")


def cut_into_shards(distinct: DataFrame, shard_turns: int) -> DataFrame:
    """The rows with their ``shard``, its first and last conversation in the order of paths, and how
    many turns these share with the shards before and after."""
    turns = distinct.agg(F.sum(F.size("path") / 2 + 1)).first()[0] or 0
    parts = max(1, int(-(-turns // shard_turns)))
    rows = materialize(distinct.repartitionByRange(parts, "path").withColumn("shard", F.spark_partition_id()), "trie-shards")
    borders = rows.groupBy("shard").agg(
        F.min("path").alias("low"), F.max("path").alias("high"),
        F.min_by("conv_id", "path").alias("first_conv"), F.max_by("conv_id", "path").alias("last_conv"))
    order = Window.orderBy("shard")  # one row per shard
    borders = borders.withColumns({"previous": F.lag("high").over(order), "next": F.lead("low").over(order)}).select(
        "shard", "first_conv", "last_conv", shared_turns(F.col("previous"), F.col("low")).alias("before"),
        shared_turns(F.col("high"), F.col("next")).alias("after"))
    return rows.join(borders, "shard")


def mixed(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    x = (high ^ (low + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(16)


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests.

    Each level is a bit array in which keys that hash to a place of their own get a slot;
    the others go on to the next level. A slot is the number of set bits before it.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[np.ndarray] = []  # slot of each place, -1 where none
        n = len(high)
        self.high, self.low = np.empty(n, "uint64"), np.empty(n, "uint64")
        used, left = 0, np.arange(n)
        while len(left):
            places = (mixed(high[left], low[left], len(self.levels)) % np.uint64(2 * len(left))).astype("int64")
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            slots = np.where(alone, used + np.cumsum(alone) - 1, -1)
            settled = alone[places]
            at = slots[places[settled]]
            self.high[at], self.low[at] = high[left[settled]], low[left[settled]]
            self.levels.append(slots)
            used += int(alone.sum())
            left = left[~settled]

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slots of digests, each checked against the digest stored there."""
        out, left = np.full(len(high), -1), np.arange(len(high))
        for level, slots in enumerate(self.levels):
            found = slots[(mixed(high[left], low[left], level) % np.uint64(len(slots))).astype("int64")]
            out[left] = found
            left = left[found < 0]
        if len(left) or (self.high[out] != high).any() or (self.low[out] != low).any():
            raise ValueError("a digest is not in the table")
        return out


def shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard with the sums over its own rows."""
    column = {name: rows[name].combine_chunks() for name in rows.column_names}
    turns = np.diff(column["path"].offsets.to_numpy()) // 2
    numbers = column["path"].flatten().to_numpy().view("uint64")
    conv_id, members = column["conv_id"].to_numpy(), column["members"].to_numpy()
    before, after = column["before"][0].as_py(), column["after"][0].as_py()

    # one entry per row and depth; depth 0 is the root, with the digest 0
    entries = turns + 1
    row = np.repeat(np.arange(len(turns)), entries)
    starts = np.cumsum(entries) - entries
    depth = np.arange(len(row)) - starts[row]
    high, low, words = np.zeros(len(row), "uint64"), np.zeros(len(row), "uint64"), np.zeros(len(row), "int64")
    high[depth > 0], low[depth > 0] = numbers[::2], numbers[1::2]
    words[depth > 0] = column["words"].flatten().to_numpy()

    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    one = order[new]  # an entry of each distinct prefix
    table = SlotTable(high[one], low[one])
    slot = table.find(high, low)
    n = len(one)
    node_depth, node_words, parent = np.zeros(n, "int64"), np.zeros(n, "int64"), np.full(n, -1)
    node_depth[slot], node_words[slot] = depth, words
    parent[slot[depth > 0]] = slot[np.flatnonzero(depth > 0) - 1]
    n_convs, smallest = np.zeros(n, "int64"), np.full(n, np.iinfo("int64").max)
    np.add.at(n_convs, slot, members[row])
    np.minimum.at(smallest, slot, conv_id[row])

    first = starts[np.flatnonzero(conv_id == column["first_conv"][0].as_py())[0]]
    last_row = np.flatnonzero(conv_id == column["last_conv"][0].as_py())[0]
    foreign, open_ = np.zeros(n, bool), np.zeros(n, bool)
    foreign[slot[first:first + before + 1]] = True  # owned by an earlier shard
    open_[slot[first:first + before + 1]] = True
    open_[slot[starts[last_row]:starts[last_row] + after + 1]] = True
    own = ~foreign

    children = np.zeros(n, "int64")
    np.add.at(children, parent[own & (node_depth > 0)], 1)
    leaf = own & (children == 0)
    if after == turns[last_row]:  # the next shard goes on where the last row ends
        leaf[slot[starts[last_row] + after]] = False
    leaves, saved = leaf.astype("int64"), (n_convs - own) * node_words
    by_depth = np.argsort(-node_depth, kind="stable")
    bounds = np.flatnonzero(np.diff(node_depth[by_depth], prepend=-1, append=-1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        level = by_depth[a:b]
        if node_depth[level[0]]:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])

    digests = np.full(n, None, object)
    digests[slot[starts + turns]] = column["ends_sha256"].to_numpy(zero_copy_only=False)
    root = parent < 0
    closed_parent = ~root & ~open_[parent]
    return pa.table({
        "high": table.high.view("int64"), "low": table.low.view("int64"), "open": open_, "conv_id": smallest, "depth": node_depth,
        "parent_high": pa.array(table.high[parent].view("int64"), mask=root), "parent_low": pa.array(table.low[parent].view("int64"), mask=root),
        "parent_open": ~root & open_[parent], "parent_conv_id": pa.array(smallest[parent], mask=~closed_parent),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array(digests, pa.string())})


def prefix_trie(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row per distinct opening of conversations (``conv_id``, ``position``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation that starts with it and ``depth`` its number of turns; together
    they name the node, and ``parent_conv_id`` and ``depth - 1`` its parent. ``n_convs``, ``n_children`` and
    ``n_leaves`` count conversations, longer openings by one turn, and endings below. ``saved_tokens`` are
    the words that need not be processed again if shared turns are processed once. ``ends_sha256`` is the
    digest of the ids of conversations that end here. A row without a position stands for a conversation
    without turns; missing roles and texts are empty.
    Rows without a ``conv_id`` are left out. An empty table has no nodes.
    """
    found = materialize(paths(turns), "conversation-paths")
    distinct = materialize(found.join(ends(found), "conv_id"), "distinct-paths")
    shards = cut_into_shards(distinct, shard_turns)
    nodes = materialize(shards.groupBy("shard").applyInArrow(shard_nodes, NODES), "trie-nodes")
    cut = nodes.where("open").groupBy("high", "low", "depth", "parent_high", "parent_low", "parent_open").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    cut = materialize(cut, "cut-nodes")
    above = cut.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("cut_parent"))
    columns = ["parent_high", "parent_low", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               "ends_sha256"]
    whole = nodes.where("not open").select("parent_open", *columns).unionByName(cut.select("parent_open", *columns))
    below_cut = whole.where("parent_open").join(above, ["parent_high", "parent_low"]).withColumn("parent_conv_id", F.col("cut_parent"))
    return whole.where("not parent_open").select(columns[2:]).unionByName(below_cut.select(columns[2:])).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)))
