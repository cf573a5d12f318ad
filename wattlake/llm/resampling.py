"""Importance resampling: keeps the documents most like a labelled target set.

Two generative models over hashed n-grams (words, and the first letters of longer words)
are counted on one half of the labelled documents: one on those of the target, one on all of the half,
as a sample of the raw text. A document's importance is the log-ratio of its probabilities, scaled by the root of
its length, and Gumbel top-k draws the documents to keep without replacement by these weights. How many to
keep follows from the other half, which the models have not seen. Words that no label covers speak neither
for nor against a document, however large the table is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.session import materialize

BUCKETS = 1 << 16
STEM = 5  # bytes at the start of a word that count as an n-gram of their own
SMOOTHING = 0.5
TEMPERATURE = 0.02  # of the draw; at 0 the best documents are kept, without chance
LABELLED_ROWS = 50_000  # labels that the target model and the cut are fitted on
REMEMBERED = 200_000  # words kept at once, some 30 MB; forgotten when a task ends
SETTLED = 10_000  # keys that are sorted on the driver to find the last one kept


class NGramBuckets(dict):
    """Packed buckets of a word's n-grams, computed once per word."""

    def __missing__(self, word: bytes) -> bytes:
        grams = [zlib.crc32(word)] + ([zlib.crc32(word[:STEM], 1)] if len(word) > STEM else [])
        packed = np.array([g % BUCKETS for g in grams], "uint16").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = packed
        return packed

    def of_text(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "uint16")


_buckets = NGramBuckets()


def log_ratios(labelled: DataFrame) -> np.ndarray:
    """Per bucket, log-probability in the documents with ``target`` true less that in all given ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), "int64")
        for batch in batches:
            for text, target in zip(batch.column(0), batch.column(1).to_pylist()):
                grams = np.bincount(_buckets.of_text(text.as_py()), minlength=BUCKETS)
                total[0] += grams
                if target:
                    total[1] += grams
        _buckets.clear()
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])], ["bucket", "n", "t"])

    found = (labelled.select("text", "target").mapInArrow(count, "bucket long, n long, t long")
             .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("t").alias("t")).toPandas())
    counts = np.zeros((2, BUCKETS)) + SMOOTHING
    counts[0, found.bucket] += found.n
    counts[1, found.bucket] += found.t
    if not found.t.sum():
        return np.zeros(BUCKETS)
    logs = np.log(counts / counts.sum(1, keepdims=True))
    return logs[1] - logs[0]


def importance(text: Column, ratios: np.ndarray) -> Column:
    """Log importance of a text; 0, which favours nothing, for null and blank ones."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            grams = map(_buckets.of_text, texts)
            yield pd.Series([float(ratios[g].sum() / np.sqrt(max(len(g), 1))) for g in grams], dtype="float64")
        _buckets.clear()

    return score(text)


def gumbel_key(score: Column, row: Column) -> Column:
    """Keys whose k largest are a draw of k rows; chance follows from the row's id alone."""
    uniform = (F.pmod(F.xxhash64(row, F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return score / TEMPERATURE - F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, found by counting in ever finer ranges."""
    ends = keys.agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("key").alias("n")).first()
    if k <= 0 or not ends.n:
        return float("inf")
    low, high, n, k = ends.low, ends.high, ends.n, min(k, ends.n)
    while n > SETTLED and low < high:
        width = (high - low) / 1024
        inside = keys.where(F.col("key").between(low, high))
        bins = sorted((r for r in inside.groupBy(F.floor((F.col("key") - low) / width).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()), reverse=True)
        for found in bins:
            if k <= found.n:
                break
            k -= found.n
        low, high, n = found.low, found.high, found.n
    if low == high:
        return low
    rows = keys.where(F.col("key").between(low, high)).select("key").toPandas()
    return float(np.sort(rows.key)[::-1][k - 1])


def held_out(row: Column) -> Column:
    """Whether a labelled document is kept from the models, to choose the cut."""
    return F.pmod(F.xxhash64(row, F.lit("held out")), F.lit(2)) == 1


def target_size(keyed: DataFrame) -> int:
    """How many documents lie above the key that best parts held-out target rows from others."""
    known = keyed.where(F.col("target").isNotNull() & held_out(F.col("doc_id"))).select("key", "target").toPandas().sort_values("key")
    total = keyed.count()
    if not len(known) or known.target.all() or not known.target.any():
        return total
    wrong = np.concatenate([[0], np.cumsum(known.target)]) + np.concatenate([np.cumsum(~known.target[::-1])[::-1], [0]])
    at = int(np.argmin(wrong))
    if at == 0:
        return total
    cut = known.key.iloc[at - 1:at + 1].mean()
    return keyed.where(F.col("key") > F.lit(float(cut))).count()


def label_sample(labels: DataFrame) -> DataFrame:
    """A bounded, even sample of labels: good and harmless documents are the target."""
    return (labels.where("doc_id is not null and quality is not null")
            .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("target"))
            .groupBy("doc_id").agg(F.min("target").alias("target"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None) -> tuple[DataFrame, np.ndarray, float]:
    """Keys of all documents, the models' log-ratios, and the smallest key kept.

    ``k`` defaults to the number that labelled rows suggest. Without labels of both kinds
    every document is kept. Equal keys at the cut (repeated rows) are all kept.
    """
    known = F.broadcast(materialize(label_sample(labels), "label-sample"))
    texts = docs.select("doc_id", "text")
    ratios = log_ratios(texts.join(known.where(~held_out(F.col("doc_id"))), "doc_id"))
    score = importance(F.col("text"), ratios)
    keyed = materialize(texts.join(known, "doc_id", "left").select("doc_id", "target", score.alias("score"))
                        .select("*", gumbel_key(F.col("score"), F.col("doc_id")).alias("key")), "importance")
    return keyed, ratios, kth_largest(keyed, target_size(keyed) if k is None else k)


def drawn(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, log importance and whether the document is kept."""
    keyed, _, cut = resample(docs, labels)
    return keyed.select("doc_id", "score", (F.col("key") >= F.lit(cut)).alias("kept"))


def keep_drawn(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The kept documents with all their columns; scored again rather than shuffled."""
    _, ratios, cut = resample(docs, labels)
    return docs.where(gumbel_key(importance(F.col("text"), ratios), F.col("doc_id")) >= F.lit(cut))
