"""A hidden Markov language model of the whole corpus.

Documents are grouped in chunks that hold their tokens as indexes into the chunk's own
vocabulary, so that counts and look-ups cross the network once per distinct word. Latent
states emit word classes (a fixed number of hash classes), and a class emits its words by
their training counts; the model so stays bounded while every word of the corpus counts.
Baum-Welch starts from a bounded sample and then passes over all training documents, whose
expected counts are summed across partitions. The scaled forward recursion gives the exact
likelihood of each whole document under the model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.session import materialize

STATES = 8
CLASSES = 1 << 14
CHUNK_TOKENS = 1_000_000
STRETCH = 64  # tokens that training treats as one sequence
SAMPLE_CHUNKS, SAMPLE_PASSES = 2, 12  # for the first estimate of the states
PASSES = 2  # over all training documents

CHUNK = ("chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, tokens binary, "
         "words array<long>, counts array<long>")
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def chunked(docs: DataFrame) -> DataFrame:
    """Chunks of documents (``doc_id``, ``text``, ``held_out``) with their vocabularies.

    Tokens are runs of characters other than blanks, A-Z lower-cased, and one end per
    document, which counts as the empty word. ``counts`` leaves held-out documents out.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held, parts = [], [], []
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        next_chunk = TaskContext.get().partitionId() << 32

        def chunk() -> pa.RecordBatch:
            tokens, lengths = np.concatenate(parts), np.array([len(p) for p in parts], "int32")
            words = np.array([xxhash.xxh64_intdigest(w) for w in index], "uint64").view("int64")
            trained = np.repeat(~np.array(held), lengths)
            counts = np.bincount(tokens[trained], minlength=len(words))
            row = {"chunk": [next_chunk], "doc_ids": [names], "held_out": [held], "lengths": [lengths],
                   "tokens": [zstandard.compress(tokens.tobytes())], "words": [words], "counts": [counts]}
            return pa.RecordBatch.from_arrays([pa.array(v) for v in row.values()], list(row))

        size = 0
        for batch in batches:
            for name, text, out in zip(*(c.to_pylist() if i != 1 else c for i, c in enumerate(batch.columns))):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(b"")
                names.append(name)
                held.append(bool(out))
                parts.append(np.fromiter(map(index.__getitem__, words), "int32", len(words)))
                size += len(words)
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    next_chunk += 1
                    names, held, parts, size = [], [], [], 0
                    index.clear()
        if parts:
            yield chunk()

    return docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(build, CHUNK)


class Model:
    """Start, transition and emission probabilities, the latter per class and state."""

    def __init__(self, counts: np.ndarray):
        """``counts``: a row per class, then one per state left, then the starts."""
        emit = counts[:CLASSES] + 0.1
        self.emit = emit / emit.sum(0)
        move = counts[CLASSES:-1] + 0.1
        self.move = move / move.sum(1, keepdims=True)
        self.start = (counts[-1] + 0.1) / (counts[-1] + 0.1).sum()
        self.middle = np.linalg.matrix_power(self.move, 1 << 20).mean(0)  # far from any start

    @classmethod
    def random(cls) -> Model:
        rng = np.random.default_rng(7)
        return cls(np.vstack([rng.gamma(1.0, 1.0, (CLASSES, STATES)) + 1,
                              np.eye(STATES) * 50 * STATES + 1, np.ones((1, STATES))]))

    def expected(self, classes: np.ndarray, opening: np.ndarray | None = None) -> np.ndarray:
        """Baum-Welch counts of equally long sequences, a row each; -1 fills the ends.

        ``opening`` tells which of them open a document (all by default); only these count as starts.
        """
        n, steps = classes.shape
        there = classes >= 0
        seen = np.where(there[..., None], self.emit[classes], 1.0)
        forward, scale = np.empty((steps, n, STATES)), np.empty((steps, n, 1))
        if opening is None:
            opening = np.ones(n, bool)
        now = np.where(opening[:, None], self.start, self.middle) * seen[:, 0]
        for t in range(steps):
            if t:
                now = (forward[t - 1] @ self.move) * seen[:, t]
            scale[t] = now.sum(1, keepdims=True)
            forward[t] = now / scale[t]
        counts = np.zeros((CLASSES + STATES + 1, STATES))
        back = np.ones((n, STATES))
        for t in range(steps - 1, -1, -1):
            forward_t = forward[t]
            if t < steps - 1:
                ahead = seen[:, t + 1] * back / scale[t + 1]
                alive = there[:, t + 1]
                counts[CLASSES:-1] += self.move * (forward_t[alive].T @ ahead[alive])
                back = ahead @ self.move.T
            forward[t] = forward_t * back
        counts[-1] = forward[0][opening].sum(0)
        flat = classes.T[there.T]
        for state in range(STATES):
            counts[:CLASSES, state] = np.bincount(flat, forward[:, :, state][there.T], minlength=CLASSES)
        return counts

    def log_likelihood(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithm of each sequence's probability; sequences lie end to end."""
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        total, now = np.zeros(len(lengths)), None
        for t, n in enumerate(alive.tolist()):
            seen = self.emit[classes[starts[:n] + t]]
            now = (self.start if now is None else now[:n] @ self.move) * seen
            scale = now.sum(1)
            now /= scale[:, None]
            total[:n] += np.log(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out


def stretches(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The classes of a chunk's training documents, cut to equal length, and which cuts open a document."""
    classes = np.mod(row["words"], CLASSES)[row["tokens"]]
    lengths = row["lengths"]
    first = np.cumsum(lengths) - lengths
    starts = [np.arange(a, a + n, STRETCH) for a, n, out in zip(first, lengths, row["held_out"]) if not out]
    ends = [np.full(len(s), a + n) for s, a, n in zip(starts, first[~row["held_out"]], lengths[~row["held_out"]])]
    if not starts:
        return np.empty((0, STRETCH), int), np.empty(0, bool)
    at = np.concatenate(starts)[:, None] + np.arange(STRETCH)
    cut = np.where(at < np.concatenate(ends)[:, None], classes[np.minimum(at, len(classes) - 1)], -1)
    return cut, np.isin(at[:, 0], first)


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows whose list columns are arrays (``doc_ids``, which may hold nulls, Arrow's own)."""
    def value(name: str, cell: pa.Scalar):
        if name == "tokens":
            return np.frombuffer(zstandard.decompress(cell.as_py()), "int32")
        if not isinstance(cell, pa.ListScalar) or not cell.is_valid:
            return cell.as_py()
        return cell.values if name == "doc_ids" else cell.values.to_numpy(zero_copy_only=False)

    for i in range(batch.num_rows):
        yield {name: value(name, column[i]) for name, column in zip(batch.schema.names, batch.columns)}


def baum_welch(chunks: DataFrame, model: Model, passes: int) -> np.ndarray:
    """Summed expected counts of all training documents after ``passes`` passes in each task."""
    columns = ", ".join(f"s{i} double" for i in range(STATES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = model, np.zeros((CLASSES + STATES + 1, STATES))
        if passes == 1:
            for batch in batches:
                for row in rows_of(batch):
                    total += now.expected(*stretches(row))
        else:
            sequences = [stretches(row) for batch in batches for row in rows_of(batch)]
            for _ in range(passes if sequences else 0):
                total = sum(now.expected(*s) for s in sequences)
                now = Model(total)
        rows = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, total[rows].T)],
                                         ["row", *(f"s{i}" for i in range(STATES))])

    summed = (chunks.select("words", "tokens", "lengths", "held_out").mapInArrow(count, f"row long, {columns}")
              .groupBy("row").agg(*(F.sum(f"s{i}").alias(f"s{i}") for i in range(STATES))).toPandas())
    counts = np.zeros((CLASSES + STATES + 1, STATES))
    counts[summed["row"]] = summed.iloc[:, 1:]
    return counts


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document (``doc_id``, ``text``, ``held_out``) under the model,
    which learns from the rows not held out, and under word counts alone (``base_score``).

    Null and empty texts consist of their end token. If every row is held out, the counts
    are zero and all tokens unknown.
    """
    chunks = materialize(chunked(docs), "language-model-chunks")
    words = (chunks.select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
             .groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")).where("n > 0"))
    words = materialize(words, "language-model-words")
    sizes = words.groupBy(F.pmod("word", F.lit(CLASSES)).alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    all_tokens, all_words = int(sizes.n.sum()), int(sizes.v.sum())
    class_size = np.ones(CLASSES)
    class_size[sizes.c] += sizes.n + sizes.v

    sample = chunks.limit(SAMPLE_CHUNKS).toArrow()
    model = Model.random()
    if sample.num_rows:
        model = Model(baum_welch(docs.sparkSession.createDataFrame(sample).coalesce(1), model, SAMPLE_PASSES))
    for _ in range(PASSES):
        model = Model(baum_welch(chunks, model, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                n = np.zeros(len(row["words"]))
                if row["at"] is not None:
                    n[row["at"]] = row["n"]
                classes = np.mod(row["words"], CLASSES)
                tokens, lengths = row["tokens"], row["lengths"].astype("int64")
                first = np.cumsum(lengths) - lengths

                def summed(of_word: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(of_word[tokens], first)

                in_class = np.log10((n + 1) / class_size[classes])
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"], pa.array(row["held_out"]), pa.array(lengths),
                    pa.array(summed((n > 0).astype("int64"))), pa.array(np.full(len(lengths), all_tokens)),
                    pa.array(summed(np.log10((n + 1) / (all_tokens + all_words + 1)))),
                    pa.array(model.log_likelihood(classes[tokens], lengths) / np.log(10) + summed(in_class)),
                ], [c.split()[0] for c in SCORES.split(", ")])

    found = (chunks.select("chunk", F.posexplode("words").alias("at", "word")).join(words, "word")
             .groupBy("chunk").agg(F.collect_list(F.struct("at", "n")).alias("w"))
             .select("chunk", F.col("w.at").alias("at"), F.col("w.n").alias("n")))
    return (chunks.select("chunk", "doc_ids", "held_out", "lengths", "tokens", "words")
            .join(found, "chunk", "left").mapInArrow(score, SCORES))
