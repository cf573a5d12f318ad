"""Lexical retrieval packing: fills training windows with documents that resemble each other.

Documents are dealt to shards by likeness: a tree, grown on a sample, parts them again and
again at the median of the direction in which their weighted tokens differ most, so related
texts meet in a shard wherever the table holds them. Each shard gets an inverted index with
BM25 weights. A seed document opens a window; its tokens look up the unused documents that
score highest, and these fill the window in order. The last one is cut, and its rest stays
in the shard as an unused document. Token frequencies for the weights come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.word_pieces import spread

WINDOW = 4096
SHARD_TOKENS = 1_000_000  # tokens of the documents indexed together
K1, B = 1.2, 0.75
TOKENS_AT_ONCE = 1 << 16  # looked at together, so that they stay in the processor's cache
SKETCH = 32  # numbers that stand for a document's weighted tokens in the tree
SAMPLE_ROWS = 131_072  # documents that the tree is grown on
LEAF_ROWS = 8  # documents of the sample per leaf, at least

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and row bounds of a column of packed ids."""
    bounds = np.frombuffer(column.buffers()[1], "int32")[column.offset:column.offset + len(column) + 1].astype("int64") // 4
    data = np.frombuffer(column.buffers()[2] or b"", "<u4", count=bounds[-1])
    return data[bounds[0]:], bounds - bounds[0]


def terms_of(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and count of every distinct token of every document."""
    small = len(bounds) <= 1 << 16 and ids.max(initial=0) < 1 << 16  # both fit one short number, which sorts faster
    kind, bits = ("uint32", 16) if small else ("int64", 32)
    keys = np.repeat(np.arange(len(bounds) - 1, dtype=kind) << bits, np.diff(bounds)) | ids.astype(kind, copy=False)
    keys.sort()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    distinct = keys[starts].astype("int64")
    return distinct >> bits, distinct & (1 << bits) - 1, np.diff(starts, append=len(keys))


def token_document_counts(tokens: DataFrame) -> pd.DataFrame:
    """Documents per token over all rows; as many rows as the vocabulary at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "int64")
        for batch in batches:
            ids, bounds = flat(batch.column(0))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + TOKENS_AT_ONCE)))
                part = slice(bounds[first], bounds[min(last, batch.num_rows)])
                found = np.bincount(terms_of(ids[part], bounds[first:last + 1] - bounds[first])[1])
                if len(found) > len(total):
                    total, found = found, total
                total[:len(found)] += found
                first = last
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "documents"])

    return (tokens.select("ids").mapInArrow(count, "token long, documents long")
            .groupBy("token").agg(F.sum("documents").alias("documents")).toPandas())


def bm25(idf: np.ndarray, term: np.ndarray, n: np.ndarray, length: np.ndarray, mean_length: float) -> np.ndarray:
    return idf[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean_length))


class Likeness:
    """Random projections of weighted tokens, and a tree whose leaves hold documents alike."""

    def __init__(self, idf: np.ndarray, mean_length: float):
        self.idf, self.mean_length = idf, mean_length
        self.directions, self.cuts = np.zeros((0, SKETCH), "float32"), np.zeros(0)

    def describe(self, names: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sketch of unit length and heaviest token of every document; none may be empty.

        A trace of the document's name lets the tree part exact copies evenly, too.
        """
        signs = np.random.default_rng(1).standard_normal((len(self.idf), SKETCH), "float32")
        sketch, telling = np.empty((len(names), SKETCH), "float32"), np.empty(len(names), "int64")
        first = 0
        while first < len(names):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + TOKENS_AT_ONCE)) - 1)
            own = bounds[first:last + 1] - bounds[first]
            doc, term, n = terms_of(ids[bounds[first]:bounds[last]], own)
            weight = bm25(self.idf, term, n, np.diff(own)[doc], self.mean_length).astype("float32")
            starts = np.searchsorted(doc, np.arange(last - first))
            rows, ends = signs.take(term, 0), np.append(starts, len(term)).tolist()
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:]), first):
                np.dot(weight[a:b], rows[a:b], sketch[i])
            heaviest = np.flatnonzero(weight == np.maximum.reduceat(weight, starts)[doc])
            telling[first:last] = term[heaviest[np.searchsorted(doc[heaviest], np.arange(last - first))]]
            first = last
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        factors = np.random.default_rng(2).integers(1, 2**63, SKETCH, "uint64") | np.uint64(1)
        trace = (names.astype("uint64")[:, None] + np.uint64(1)) * factors >> np.uint64(40)
        return sketch + trace.astype("float32") * np.float32(1e-5 / 2**24), telling

    def grow(self, sample: np.ndarray, leaves: float) -> None:
        """Parts the sample at medians until there are about so many leaves."""
        depth = max(0, int(np.ceil(np.log2(max(1.0, min(leaves, len(sample) / LEAF_ROWS))))))
        self.directions, self.cuts = np.zeros((2**depth - 1, SKETCH), "float32"), np.zeros(2**depth - 1)
        parts = [sample]
        for node in range(2**depth - 1):
            part = parts[node]
            if len(part):
                centred = part.astype("float64") - part.mean(0, dtype="float64")
                self.directions[node] = np.linalg.eigh(centred.T @ centred)[1][:, -1]
                along = part @ self.directions[node]
                self.cuts[node] = np.median(along)
                parts += [part[along <= self.cuts[node]], part[along > self.cuts[node]]]
            else:
                parts += [part, part]
            parts[node] = None

    def leaf(self, sketch: np.ndarray) -> np.ndarray:
        node = np.zeros(len(sketch), "int64")
        for _ in range((len(self.cuts) + 1).bit_length() - 1):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", sketch, self.directions[node]) > self.cuts[node])
        return node


def by_likeness(tokens: DataFrame, likeness: Likeness, shards: float) -> DataFrame:
    """``leaf``, ``doc_id`` and ``ids``, with the documents of a leaf in one partition and in a row.

    In leaves of several shards, which very large tables have, documents with the same
    heaviest token follow each other.
    """
    def described(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return likeness.describe(batch.column(0).fill_null(-1).to_numpy(), *flat(batch.column(1)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for row in described(batch)[0]]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["sketch"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, telling = described(batch)
            yield pa.RecordBatch.from_arrays([pa.array(likeness.leaf(sketches)), pa.array(telling), *batch.columns],
                                             ["leaf", "telling", "doc_id", "ids"])

    rows = tokens.count()
    sample = tokens if rows <= SAMPLE_ROWS else tokens.sample(SAMPLE_ROWS / rows, seed=3)
    found = sample.mapInArrow(sketch, "sketch binary").toArrow()["sketch"].to_pylist()
    likeness.grow(np.frombuffer(b"".join(found), "float32").reshape(-1, SKETCH), 1.5 * shards)
    return (tokens.mapInArrow(deal, "leaf long, telling long, doc_id long, ids binary").repartition("leaf")
            .sortWithinPartitions("leaf", "telling", "doc_id").select("leaf", "doc_id", "ids"))


class Shard:
    """Documents indexed together, each with a start from which it is unused."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, idf: np.ndarray, mean_length: float):
        self.ids, self.bounds = ids, bounds
        lengths = np.diff(bounds)
        doc, term, n = terms_of(ids, bounds)
        weight = bm25(idf, term, n, lengths[doc], mean_length)
        self.by_doc = np.searchsorted(doc, np.arange(len(lengths) + 1))
        self.term = term
        order = np.argsort(term, kind="stable")
        self.posting_doc, self.posting_weight = doc[order], weight[order]
        self.posting_at = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.at = np.zeros(len(lengths), "int64")
        self.left = lengths.copy()

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents by falling score against the seed, then in row order."""
        terms = self.term[self.by_doc[seed]:self.by_doc[seed + 1]]
        at = spread(self.posting_at[terms], self.posting_at[terms + 1] - self.posting_at[terms])
        scores = np.bincount(self.posting_doc[at], self.posting_weight[at], len(self.left))
        scores[self.left == 0] = -1
        scores[seed] = -1
        best = 32
        while True:
            top = np.argpartition(-scores, best - 1)[:best] if best < len(scores) else np.arange(len(scores))
            top = top[scores[top] >= 0]
            top = top[np.lexsort((top, -scores[top]))]
            yield from top.tolist()
            if best >= len(scores):
                return
            scores[top] = -1
            best *= 4

    def take(self, doc: int, room: int) -> tuple[int, int, int]:
        start, length = self.at[doc], min(room, self.left[doc])
        self.at[doc] += length
        self.left[doc] -= length
        return doc, int(start), int(length)

    def sequences(self, window: int) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows, then what is left in lengths that are powers of two."""
        rest: list[tuple[int, int, int]] = []
        unused = int(self.left.sum())
        for seed in range(len(self.left)):
            while self.left[seed]:
                if unused < window:
                    rest.append(self.take(seed, window))
                    continue
                pieces = [self.take(seed, window)]
                room = window - pieces[0][2]
                if room:
                    for doc in self.neighbours(seed):
                        pieces.append(self.take(doc, room))
                        room -= pieces[-1][2]
                        if not room:
                            break
                unused -= window
                yield pieces
        total = sum(p[2] for p in rest)
        while total:
            room = size = 1 << (total.bit_length() - 1)
            pieces = []
            while room:
                doc, start, length = rest.pop(0)
                cut = min(room, length)
                pieces.append((doc, start, cut))
                room -= cut
                if cut < length:
                    rest.insert(0, (doc, start + cut, length - cut))
            total -= size
            yield pieces


def pack(tokens: DataFrame, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Cuts tokenised documents into pieces and lays them out in sequences of ``window`` tokens.

    ``tokens`` has ``doc_id`` and ``ids`` (packed, as in the result) and should be a stored table, as
    it is read several times. Every id comes to lie in exactly one piece; documents without ids
    (null or empty) have none. Sequences are full, except for the end of each shard,
    which is laid out in powers of two and so needs no padding either. Rows with a
    repeated or null ``doc_id`` are packed as documents of their own. Shards hold documents
    alike, not neighbours in the table, and stay below ``shard_tokens`` plus one document.
    """
    size = tokens.agg(F.count("ids").alias("n"), F.sum(F.octet_length("ids") / 4).alias("tokens")).first()
    if not size.n:
        return tokens.sparkSession.createDataFrame([], PIECES)
    counts = token_document_counts(tokens)
    idf = np.zeros(int(counts.token.max()) + 1 if len(counts) else 1)
    idf[counts.token] = np.log1p((size.n - counts.documents + 0.5) / (counts.documents + 0.5))
    mean_length = max(1.0, (size.tokens or 0) / size.n)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32

        def shard(docs: list[np.ndarray], parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            names = pa.concat_arrays(docs)
            lengths = np.array([len(p) for p in parts])
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            ids = np.concatenate(parts)
            rows: list[tuple] = []
            for pieces in Shard(ids, bounds, idf, mean_length).sequences(window):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((doc, start, length, lengths[doc], next_id, offset))
                    offset += length
                next_id += 1
            if not rows:
                return
            doc, start, length, whole, sequence, offset = np.array(rows, "int64").T
            at = bounds[doc] + start
            out = np.concatenate([ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist())])
            packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.cumsum([0, *length * 4], dtype="int32")),
                                                                    pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(doc)), *map(pa.array, (start, length, whole, sequence, offset)), packed],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        docs, parts, held, leaf = [], [], 0, None
        for batch in batches:
            leaves = batch.column(0).to_numpy()
            ids, bounds = flat(batch.column(2))
            first = 0
            for i in range(batch.num_rows):
                if leaves[i] != leaf and parts:
                    yield from shard([*docs, batch.column(1)[first:i]], parts)
                    docs, parts, held, first = [], [], 0, i
                leaf = leaves[i]
                parts.append(ids[bounds[i]:bounds[i + 1]].copy())
                held += len(parts[-1])
                if held >= shard_tokens:
                    yield from shard([*docs, batch.column(1)[first:i + 1]], parts)
                    docs, parts, held, first = [], [], 0, i + 1
            docs.append(batch.column(1)[first:])
        if parts:
            yield from shard(docs, parts)
        batch = ids = docs = parts = None
        pa.default_memory_pool().release_unused()  # the worker process outlives this task

    filled = tokens.where("octet_length(ids) > 0").select(F.col("doc_id").cast("long"), "ids")
    dealt = by_likeness(filled, Likeness(idf, mean_length), (size.tokens or 0) / shard_tokens)
    return dealt.mapInArrow(lay_out, PIECES)
