"""Exact search for the largest inner products with a pivot-distance index.

Vectors get one more coordinate that makes their lengths equal, so that the largest inner
product belongs to the nearest vector. Each is keyed by its nearest pivot and its distance
to it, and each pivot's vectors are cut into annuli. By the triangle inequality an annulus
between distances a and b holds nothing nearer to a query at distance d than d - b or a - d.
A query first searches its most promising annuli; its worst result there then rules out
every annulus whose bound is lower, and the rest are searched. Annuli are compared a
section at a time, so that a query travels once per section and not once per annulus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.session import materialize

SCALE = 256
PIVOT_ROWS = 4096  # vectors per pivot, up to MAX_PIVOTS
MAX_PIVOTS = 256
ANNULI = 8  # per pivot
BLOCK_VALUES = 2**21  # numbers of the vectors, and of the queries, that one task compares at once
SECTION_ROWS = 512  # least vectors of a section, so that small tables still make several tasks
SECTIONS = 64  # into which a table is cut unless that makes them larger than a block

HITS = "query_id long, vec_id long, score long"


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    bounds = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]]
    lengths = np.diff(bounds)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def quantized(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and whole numbers ``v``; rows with null or non-finite parts are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & sound & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("v"))


def best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


def leading(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best hits; of equal scores those of the smaller ids."""
    order = np.lexsort((vector, -score, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def top_in_block(ids: np.ndarray, v: np.ndarray, names: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Queries, vectors and scores: each query's k best of a block of vectors."""
    found = [(np.empty(0, "int64"),) * 3]
    at_once = max(1, BLOCK_VALUES // max(1, len(ids)))
    for at in range(0, len(names) if len(ids) else 0, at_once):
        q, name = queries[at:at + at_once], names[at:at + at_once]
        exact = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * v.shape[1] < 2**53
        score = (q @ v.T).astype("int64") if exact else q.astype("int64") @ v.T.astype("int64")
        own = name[:, None] == ids
        score[own] = np.iinfo("int64").min
        least = np.partition(score, -k, axis=1)[:, -k] if k < len(ids) else score.min(1)
        row, column = np.nonzero((score >= least[:, None]) & ~own)
        hit = score[row, column]
        keep = leading(row, ids[column], hit, k)
        found.append((name[row[keep]], ids[column[keep]], hit[keep]))
    return [np.concatenate(x) for x in zip(*found)]


def top_in_section(vectors: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    """Each query's k best among the vectors of those annuli (``cells``) that it visits."""
    ids, v, cell = vectors["vec_id"].to_numpy(), matrix(vectors["v"], width), vectors["cell"].to_numpy()
    names, q, visits = queries["query_id"].to_numpy(), matrix(queries["q"], width), queries["cells"].combine_chunks()
    visitor, visited = np.repeat(np.arange(len(names)), np.diff(visits.offsets.to_numpy())), visits.flatten().to_numpy()
    hits = [(np.empty(0, "int64"),) * 3]
    for c in np.unique(cell):
        here, guests = cell == c, visitor[visited == c]
        hits.append(top_in_block(ids[here], v[here], names[guests], q[guests], k))
    hits = [np.concatenate(x) for x in zip(*hits)]
    keep = leading(*hits, k)
    return pa.table({name: x[keep] for name, x in zip(("query_id", "vec_id", "score"), hits)})


class PivotIndex:
    """Stored vectors with their annulus (``cell``), and each annulus's limits and sections."""

    def __init__(self, vectors: DataFrame):
        vectors = materialize(vectors, "vectors")
        norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
        size = vectors.agg(F.count("*").alias("n"), F.max(norm).alias("norm"), F.max(F.size("v")).alias("width")).first()
        self.width, self.norm = size.width or 0, size.norm or 0.0
        pivots = min(MAX_PIVOTS, max(1, size.n // PIVOT_ROWS))
        chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").toArrow()
        self.pivots = self.lift(matrix(chosen["v"], self.width))

        def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distance = self.distances(self.lift(matrix(batch.column(1), self.width)))
                nearest = distance.argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(distance.min(1))],
                                                 ["vec_id", "v", "pivot", "distance"])

        keyed = vectors.mapInArrow(key, "vec_id long, v array<long>, pivot long, distance double") if size.n else \
            vectors.select("*", F.lit(0).cast("long").alias("pivot"), F.lit(0.0).alias("distance"))
        keyed = materialize(keyed, "pivot-distances")
        # stored, as approximate edges may differ each time they are computed
        edges = materialize(keyed.groupBy("pivot").agg(F.percentile_approx(
            "distance", [i / ANNULI for i in range(1, ANNULI)], 1000).alias("edges")), "annulus-edges")
        ring = F.size(F.filter("edges", lambda e: e < F.col("distance")))
        self.rows = keyed.join(F.broadcast(edges), "pivot").select(
            "vec_id", "v", "distance", (F.col("pivot") * ANNULI + ring).alias("cell"))
        #: at most MAX_PIVOTS * ANNULI rows
        self.cells = self.rows.groupBy("cell").agg(F.min("distance").alias("low"), F.max("distance").alias("high"),
                                                   F.count("*").alias("n")).orderBy("cell").toPandas()
        self.block_rows = max(1, BLOCK_VALUES // max(1, self.width))
        section_rows = min(self.block_rows, max(SECTION_ROWS, size.n // SECTIONS))
        end = self.cells.n.cumsum()
        #: a section holds neighbouring annuli, and a large annulus is spread over several sections
        self.cells["section"] = (end - self.cells.n) // section_rows
        self.cells["sections"] = (end - 1) // section_rows - self.cells.section + 1

    def __getstate__(self) -> dict:
        """Tasks get the pivots and limits, not the table."""
        return {name: value for name, value in vars(self).items() if name != "rows"}

    def lift(self, v: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that gives all the same length."""
        return np.hstack([v, np.sqrt(np.maximum(self.norm - (v * v).sum(1), 0))[:, None]])

    def distances(self, v: np.ndarray) -> np.ndarray:
        """To every pivot."""
        squared = (v * v).sum(1)[:, None] + (self.pivots * self.pivots).sum(1) - 2 * v @ self.pivots.T
        return np.sqrt(np.maximum(squared, 0))

    def bounds(self, q: np.ndarray) -> np.ndarray:
        """Upper bound on each query's inner products with the vectors of each annulus."""
        lifted = np.hstack([q, np.zeros((len(q), 1))])
        to_pivot = self.distances(lifted)[:, self.cells.cell.to_numpy() // ANNULI]
        low, high = self.cells.low.to_numpy(), self.cells.high.to_numpy()
        squares = (q * q).sum(1)[:, None] + self.norm
        error = 4 * (self.width + 4) * np.finfo("double").eps * squares  # more than any rounding of a squared distance

        def slack(distance: np.ndarray) -> np.ndarray:
            return error / np.maximum(distance, np.sqrt(error / 2))

        nearest = np.maximum(to_pivot - high - slack(high), low - to_pivot - slack(low)) - slack(to_pivot)
        return (squares - np.maximum(0, nearest)**2) / 2 + error

    def visits(self, queries: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
        """Each query once per section that holds some of its ``wanted`` annuli, with these as ``cells``."""
        row, column = np.nonzero(wanted)
        spread = self.cells.sections.to_numpy()[column]
        nth = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)
        row, column = np.repeat(row, spread), np.repeat(column, spread)
        section = self.cells.section.to_numpy()[column] + nth   # never falls within a query
        first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (section[1:] != section[:-1])][:len(row)])
        cells = pa.ListArray.from_arrays(pa.array(np.r_[first, len(row)], "int32"), pa.array(self.cells.cell.to_numpy()[column]))
        return pa.RecordBatch.from_arrays([c.take(pa.array(row[first])) for c in queries.columns[:2]] +
                                          [pa.array(section[first]), cells], ["query_id", "q", "section", "cells"])

    def compare(self, visits: DataFrame, chunks: int, k: int) -> DataFrame:
        """Best k per query and section over visits (``query_id``, ``q``, ``section``, ``cells``)."""
        sections = self.rows.sparkSession.createDataFrame(self.cells[["cell", "section", "sections"]])
        left = self.rows.join(F.broadcast(sections), "cell").select(
            "cell", (F.col("section") + F.pmod(F.xxhash64("vec_id"), "sections")).alias("section"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"), "vec_id", "v")
        right = visits.withColumn("chunk", F.pmod(F.xxhash64("query_id"), F.lit(chunks)))
        keys, width = ["section", "chunk"], self.width
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            lambda v, q: top_in_section(v, q, k, width), HITS)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """The k largest inner products of each query (``query_id``, ``q``) with other rows.

        A query that is given several times counts once; its own id is never a result.
        """
        if not len(self.cells):
            return queries.sparkSession.createDataFrame([], f"{HITS}, rank int")
        queries = materialize(queries.dropDuplicates(["query_id"]), "vector-queries")
        chunks = max(1, -(-queries.count() // self.block_rows))
        rows = self.cells.n.to_numpy()
        at_once = max(1, BLOCK_VALUES // max(2 * len(rows), (1 + int(self.cells.section.max())) * self.width))

        def visit(first: bool):
            def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in (b.slice(at, at_once) for b in batches for at in range(0, b.num_rows, at_once)):
                    bound = self.bounds(matrix(batch.column(1), self.width))
                    order = np.argsort(-bound, axis=1, kind="stable")
                    before = np.cumsum(rows[order], axis=1) - rows[order]
                    near = np.empty(bound.shape, bool)  # enough annuli for k rows beside the query's own
                    np.put_along_axis(near, order, before <= k, axis=1)
                    wanted = near if first else ~near & (bound >= batch.column(2).to_numpy(zero_copy_only=False)[:, None])
                    yield self.visits(batch, wanted)
            return choose

        schema = "query_id long, q array<long>, section long, cells array<long>"
        near = materialize(best(self.compare(queries.mapInArrow(visit(True), schema), chunks, k), k), "nearest-annuli")
        worst = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("worst"))
        known = queries.join(worst, "query_id", "left").select(
            "query_id", "q", F.coalesce(F.col("worst").cast("double"), F.lit(float("-inf"))).alias("worst"))
        rest = self.compare(known.mapInArrow(visit(False), schema), chunks, k)
        return best(near.drop("rank").unionByName(rest), k)
