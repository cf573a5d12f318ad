"""URL rules held as a sorted digest array that tasks map into memory.

Rules are keyed by the 64-bit xxHash of host and path. The sorted keys, with the rules'
full strings behind them, are written in segments to the shared folder and shipped with
``SparkContext.addFile``; tasks map them rather than load them, so a list may exceed a
worker's memory. A batch of URLs looks up all its host suffixes and path prefixes with
binary searches, and each hit is confirmed against the stored string.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import job_dir

SEGMENT_ROWS = 1_000_000  # rules that pass through the driver at a time
RESULT = "host string, path string, rule string, verdict string"


def digest(texts: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), "<u8", len(texts))


def segment_bytes(rules: list[str]) -> bytes:
    """Count, sorted digests, string bounds and strings of one segment."""
    keys = digest([r[1:] for r in rules])
    order = np.argsort(keys, kind="stable")
    texts = [rules[i].encode() for i in order]
    bounds = np.cumsum([0, *map(len, texts)], dtype="<u8")
    return np.array([len(texts)], "<u8").tobytes() + keys[order].tobytes() + bounds.tobytes() + b"".join(texts)


def build_index(spark: SparkSession, rules: DataFrame, segment_rows: int = SEGMENT_ROWS) -> tuple[list[str], list[int], int]:
    """Ships the rules (``host``, ``path``, ``verdict``) to all executors.

    Returns the segments' file names, the path lengths that occur and the most labels of a host. Rows with a null
    are left out; of rules with equal host and path, a blocking one counts.
    """
    marked = (rules.dropna(subset=["host", "path", "verdict"])
              .groupBy(F.concat(F.lower("host"), "path").alias("rule"), F.length("path").alias("depth"),
                       F.size(F.split("host", r"\.")).alias("labels"))
              .agg(F.max("verdict").alias("verdict")))  # "block" sorts after "allow"
    lengths = [r.depth for r in marked.select("depth").distinct().collect()]
    labels = marked.agg(F.max("labels")).first()[0] or 0
    parts = max(1, -(-marked.count() // segment_rows))
    folder, files = job_dir(spark, "url-index"), []
    jvm = spark._jvm
    for part in range(parts):
        own = marked.where(F.pmod(F.xxhash64("rule"), F.lit(parts)) == part)
        texts = [r.verdict[0] + r.rule for r in own.toLocalIterator()]
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{os.path.basename(folder)}-{part}")
        out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(segment_bytes(texts)))
        out.close()
        spark.sparkContext.addFile(path.toString())
        files.append(path.getName())
    return files, sorted(lengths), labels


class Segment:
    def __init__(self, path: str):
        n = int(np.memmap(path, "<u8", "r", shape=1)[0])
        whole = np.memmap(path, "u1", "r")
        self.keys = whole[8:8 + 8 * n].view("<u8")
        self.bounds = whole[8 + 8 * n:16 + 16 * n].view("<u8")
        self.text = whole[16 + 16 * n:]

    def find(self, keys: np.ndarray, texts: list[str]) -> Iterator[tuple[int, str]]:
        """Positions of the texts that are rules, with their verdicts' first letters."""
        at = np.searchsorted(self.keys, keys)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys) if len(self.keys) else []:
            k, wanted = int(at[i]), texts[i].encode()
            while k < len(self.keys) and self.keys[k] == keys[i]:  # unlike strings may share a digest
                stored = self.text[int(self.bounds[k]):int(self.bounds[k + 1])].tobytes()
                if stored[1:] == wanted:
                    yield int(i), chr(stored[0])
                    break
                k += 1


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path, without query and fragment; empty without a scheme."""
    rest = (url or "").partition("://")[2]
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    host = rest[:min(ends, default=len(rest))]
    path = rest[len(host):]
    for mark in "?#":
        path = path.partition(mark)[0]
    return host.encode().lower().decode(), path


def candidates(host: str, path: str, lengths: list[int], most_labels: int) -> list[str]:
    """Rules that would fit, longest first; of equally long ones, the longer host."""
    labels = host.rsplit(".", most_labels)[-most_labels:] if most_labels else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    fits = [(len(h) + n, len(h), h + path[:n]) for h in hosts for n in lengths if n <= len(path) and h]
    return [text for _, _, text in sorted(fits, reverse=True)]


def judge_urls(pages: DataFrame, index: tuple[list[str], list[int], int], otherwise: str = "allow") -> DataFrame:
    """``page_id`` with host, path, the longest fitting rule and its verdict.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    URLs without a rule get ``otherwise``; null and malformed URLs have no host. Of a host, only as many
    labels are looked up as the longest rule has.
    """
    files, lengths, most_labels = index

    @F.pandas_udf(RESULT)
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        segments = [Segment(SparkFiles.get(f)) for f in files]
        for urls in batches:
            split = [split_url(u) for u in urls]
            texts, owner = [], []
            for i, (host, path) in enumerate(split):
                found = candidates(host, path, lengths, most_labels)
                texts += found
                owner += [i] * len(found)
            keys, best = digest(texts), {}
            for at, verdict in sorted(hit for s in segments for hit in s.find(keys, texts)):
                best.setdefault(owner[at], (texts[at], "block" if verdict == "b" else "allow"))
            yield pd.DataFrame([(*s, *best.get(i, (None, otherwise))) for i, s in enumerate(split)],
                               columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.select("page_id", look_up("url").alias("found")).select("page_id", "found.*")
