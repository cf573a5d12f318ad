"""Near-duplicate documents by BagMinHash over five-word shingles with their counts.

Each document gets a weighted minwise signature: every shingle has a Poisson process of points in time,
drawn from its hash, for each unit of its count. Units are grouped in shells of doubling
size whose points carry a mark that says to which unit they belong, so a high count costs
only a few more draws. Each signature position keeps its earliest point, and two texts agree
at a position with the probability of their weighted Jaccard similarity.

Documents with the same words are one text, whose first document stands for it. Texts whose
signatures agree in a band are candidates. In each band they are held against the group's
most central text first: the one that meets most others over all its bands. Only those that
this leaves outside the component of their group's centre are held against the rest of it,
and only where the shingles that they have in common with any other such text could suffice.
Every candidate pair that passes a comparison of signatures is verified on the shingle
counts of the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import components
from wattlake.session import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # finds a pair at the threshold with probability 0.99995
POSITIONS = 128
UNLIKE = 42  # positions; at similarity 0.8, 24 are expected, and more than 42 one time in 10,000
BINS = 1024  # of the second sketch, for texts in crowded bands only
SPREAD = 4  # deviations from what the threshold leads to expect; one pair in 30,000 lies further off
SMALL = 5_000_000  # ids that may be sent to every executor
NIBBLES = 0x1111111111111111  # the lowest of every four bits
REMEMBERED = 200_000  # word hashes kept at once, some 25 MB; forgotten when documents have been signed
SHINGLES_AT_ONCE = 1 << 18

SIGNATURE = "doc_id long, same string, size long, bands array<long>, marks array<long>"


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingles(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct five-word shingles and their counts. One to four words are one shingle."""
    h = np.fromiter(map(_hashes.__getitem__, words), "uint64", len(words))
    n = max(len(h) - WORDS + 1, min(len(h), 1))
    s = np.zeros(n, "uint64")
    for i in range(min(WORDS, len(h))):
        s = mixed(s + h[i:i + n] + np.uint64(i + 1))
    return np.unique(s, return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], positions: int = POSITIONS) -> np.ndarray:
    """BagMinHash signatures of bags of hashes with counts, a row each."""
    out = np.full((len(bags), positions), np.inf)
    todo = np.flatnonzero([len(b[0]) > 0 for b in bags])
    patience = np.log(positions) + 4
    while len(todo):
        owner = np.repeat(todo, [len(bags[i][0]) for i in todo])
        item = np.concatenate([bags[i][0] for i in todo])
        count = np.concatenate([bags[i][1] for i in todo])
        weight = np.zeros(len(bags))
        np.add.at(weight, owner, count)
        limit = (patience * positions / np.maximum(weight, 1))[owner]
        shell = 0
        while len(item):
            size = 1 << max(shell - 1, 0)  # units 0, 1, 2-3, 4-7, ...
            who, seed, room = owner, mixed(item + np.uint64(shell * 0x9E3779B97F4A7C15 & (1 << 64) - 1)), count - (size if shell else 0)
            time, until = np.zeros(len(seed)), limit
            while len(seed):
                seed = mixed(seed + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(((seed >> np.uint64(11)).astype("float64") + 0.5) / 2**53) / size
                early = time < until
                who, seed, room, time, until = who[early], seed[early], room[early], time[early], until[early]
                where = mixed(seed ^ np.uint64(0xD6E8FEB86659FD93))
                unit = (where >> np.uint64(32)) % np.uint64(size)
                inside = unit.astype("int64") < room
                at = (where & np.uint64(0xFFFFFFFF)) % np.uint64(positions)
                np.minimum.at(out, (who[inside], at[inside].astype("int64")), time[inside])
            more = count > (1 << shell)
            owner, item, count, limit = owner[more], item[more], count[more], limit[more]
            shell += 1
        todo = todo[np.isinf(out[todo]).any(1)]  # a position saw no point in time: look further
        out[todo] = np.inf
        patience *= 2
    return out


def packed(nibbles: np.ndarray) -> np.ndarray:
    """Numbers below 16, sixteen to a long."""
    return (nibbles[:, ::2] << 4 | nibbles[:, 1::2]).view("int64")


def lists(rows: np.ndarray) -> pa.ListArray:
    """An Arrow list for each row of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype="int32") * rows.shape[1]), pa.array(rows.ravel()))


def digest(words: list[bytes]) -> str:
    return xxhash.xxh3_128_hexdigest(b" ".join(words))


def sign(docs: DataFrame) -> DataFrame:
    """A digest of the words, the number of shingles, band hashes and four bits per position
    (``marks``) for documents with words."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(names: list[int], same: list[str], bags: list) -> pa.RecordBatch:
            points = mixed(signatures(bags).view("uint64"))
            bands = np.zeros((len(names), BANDS), "uint64")
            for row in range(ROWS):
                bands = mixed(bands + points[:, row * BANDS:(row + 1) * BANDS] + np.uint64(row + 1))
            bands = mixed(bands + np.arange(BANDS, dtype="uint64")).view("int64")
            marks = packed((points & np.uint64(15)).astype("uint8"))
            sizes = pa.array([int(count.sum()) for _, count in bags], pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(same), sizes, lists(bands), lists(marks)],
                                              ["doc_id", "same", "size", "bands", "marks"])

        names, same, bags, held = [], [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                if words:
                    names.append(name)
                    same.append(digest(words))
                    bags.append(shingles(words))
                    held += len(bags[-1][0]) + POSITIONS
                if held >= SHINGLES_AT_ONCE:
                    yield finish(names, same, bags)
                    names, same, bags, held = [], [], [], 0
        if names:
            yield finish(names, same, bags)
        _hashes.clear()

    return docs.select("doc_id", "text").mapInArrow(build, SIGNATURE)


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two texts' shingles."""
    @F.pandas_udf("double")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        last, found = (None, None), []
        for x, y in zip(left, right):
            last = last if last[0] == y else (y, shingles(words_of(y)))
            (s, n), (t, m) = shingles(words_of(x)), last[1]
            both, i, j = np.intersect1d(s, t, assume_unique=True, return_indices=True)
            shared = np.minimum(n[i], m[j]).sum()
            found.append(shared / max(n.sum() + m.sum() - shared, 1))
        return pd.Series(found, dtype="float64")

    return overlap(a, b)


def unequal(x: Column, y: Column) -> Column:
    """How many of sixteen packed numbers differ."""
    x = x.bitwiseXOR(y)
    x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
    return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(NIBBLES)))


def alike(a: str, b: str) -> Column:
    """Whether the signatures leave the similarity in reach."""
    return sum(unequal(F.col(f"{a}.marks")[i], F.col(f"{b}.marks")[i]) for i in range(POSITIONS // 16)) <= UNLIKE


def sketch(words: list[bytes]) -> np.ndarray:
    """One-permutation sketch of a text's shingles, each occurrence on its own: four bits of the smallest hash in
    every bin, 0 for an empty bin. Short texts keep nearly all their shingles."""
    found, counts = shingles(words)
    occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = np.sort(mixed(np.repeat(found, counts) + occurrence.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)))
    bins, first = np.unique(hashes >> np.uint64(64 - BINS.bit_length() + 1), return_index=True)
    nibbles = np.zeros(BINS, "uint8")
    nibbles[bins.astype("int64")] = hashes[first] % np.uint64(15) + np.uint64(1)
    return packed(nibbles[None])[0]


def closely_alike(a: str, b: str, threshold: float) -> Column:
    """Whether the sketches leave the similarity in reach.

    A bin can only differ if a shingle does, and of two texts at the threshold a known number does. In long texts bins
    hold many shingles, and fewer bins differ than that: then chance sets the limit.
    """
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    filled = BINS * (1 - F.exp(-sizes / ((1 + threshold) * BINS)))
    rate = (1 - threshold) * 14 / 15  # different hashes may agree in four bits
    most = F.least(sizes * (1 - threshold) / (1 + threshold), rate * filled + SPREAD * F.sqrt(rate * (1 - rate) * filled))
    return F.aggregate(F.zip_with(f"{a}.sketch", f"{b}.sketch", unequal), F.lit(0), lambda total, n: total + n) <= most + 1e-6


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ``rep`` is in the stored table ``wanted``. Few ids go to the texts, instead of all texts to the ids."""
    return texts.join(F.broadcast(wanted) if wanted.count() <= SMALL else wanted, "rep", "left_semi")


def sketched(texts: DataFrame) -> DataFrame:
    """``rep`` and ``sketch`` of texts."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sketch(words_of(text.as_py())) for text in batch.column(1)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), lists(np.stack(rows))], ["rep", "sketch"])

    return texts.select("rep", "text").mapInArrow(build, "rep long, sketch array<long>")


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` of texts that are similar enough."""
    pairs = materialize(pairs, "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct()
    texts = materialize(texts_of(texts, materialize(wanted, "candidate-ids")), "candidate-texts")
    left, right = (texts.select(F.col("rep").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .where(similarity(F.col("text_a"), F.col("text_b")) >= threshold).select("a", "b"))


def group_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` of its near-duplicates.

    Groups are the connected components of texts whose shingles, with counts, have a
    weighted Jaccard similarity of at least ``threshold``. Documents that no other
    resembles, and those without words, are groups of one. Rows without a ``doc_id``
    are left out; a repeated ``doc_id`` gets one row, in the smallest group of its texts.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(sign(docs), "signatures")
    reps = signed.groupBy("same").agg(F.min("doc_id").alias("rep"))
    members = materialize(signed.select("doc_id", "same").join(reps, "same").select("doc_id", "rep").distinct(), "members")
    texts = docs.withColumnRenamed("doc_id", "rep")
    signed = signed.join(reps, "same").where("doc_id = rep").dropDuplicates(["same"]).drop("doc_id")
    banded = signed.select("rep", F.explode("bands").alias("band"))
    crowded = materialize(banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "band-groups")
    central = crowded.groupBy("rep").agg(F.sum("n").alias("met"))
    centres = crowded.join(central, "rep").groupBy("band").agg(F.max(F.struct("met", -F.col("rep"))).alias("c")).select(
        "band", (-F.col("c.col2")).alias("centre"))
    groups = materialize(crowded.select("band", "rep").join(centres, "band"), "band-centres")
    marks = materialize(signed.join(crowded.select("rep").distinct(), "rep", "left_semi"), "candidate-signatures")
    near = groups.where("rep != centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct()
    near = near.join(marks.alias("x"), F.col("a") == F.col("x.rep")).join(marks.alias("y"), F.col("b") == F.col("y.rep"))
    links = materialize(verified(near.where(alike("x", "y")).select("a", "b").distinct(), texts, threshold), "links")

    # in each band group, those that are not in one component with its centre
    placed = components(links)
    groups = groups.join(placed.withColumnRenamed("node", "rep"), "rep", "left").withColumn("group", F.coalesce("group", "rep"))
    centre = placed.select(F.col("node").alias("centre"), F.col("group").alias("centre_group"))
    groups = materialize(groups.join(centre, "centre", "left")
                         .withColumn("apart", F.col("group") != F.coalesce("centre_group", "centre")), "band-members")
    open_bands = groups.where("apart and rep != centre").select("band").distinct()
    groups = groups.join(open_bands, "band", "left_semi")
    open_texts = texts_of(texts, materialize(groups.select("rep").distinct(), "open-ids"))
    sketches = materialize(sketched(open_texts).dropDuplicates(["rep"]), "open-sketches")
    groups = materialize(groups.join(marks, "rep").join(sketches, "rep").drop("same"), "open-texts")
    smaller, larger = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    rest = groups.where("apart").alias("x").join(groups.alias("y"), "band").where(
        (F.col("x.group") != F.col("y.group")) & (F.col("y.rep") != F.col("x.centre"))
        & (~F.col("y.apart") | (F.col("x.rep") > F.col("y.rep"))) & (smaller >= threshold * larger) & alike("x", "y")
        & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band"))  # once per pair
        & closely_alike("x", "y", threshold))
    more = verified(rest.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct(), texts, threshold)
    placed = components(links.unionByName(materialize(more, "links")))
    found = members.join(placed.withColumnRenamed("node", "rep"), "rep", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("group", "rep")).alias("group_id"))
    return docs.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Rows whose ``doc_id`` is null or repeated are told apart by id and text.
    """
    number = F.col("doc_id").cast("long")
    unclear = materialize(docs.groupBy(number.alias("id")).agg(F.count("*").alias("n")).where("id is null or n > 1").select("id"),
                          "unclear-ids")
    if unclear.isEmpty():
        kept = group_near_duplicates(docs).where("doc_id = group_id").select("doc_id").distinct()
        return docs.join(kept, "doc_id", "left_semi")
    # keys of unclear rows lie above usual ids, so that clear rows are kept before them
    digest = F.xxhash64(number, "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    rows = docs.select(F.struct("*").alias("row"), number.alias("id"), digest.alias("digest"))
    rows = rows.join(unclear.withColumnRenamed("id", "other"), F.col("id").eqNullSafe(F.col("other")), "left_semi").select(
        "row", F.col("digest").alias("key")).dropDuplicates(["key"]).unionByName(
        rows.join(unclear.withColumnRenamed("id", "other"), F.col("id").eqNullSafe(F.col("other")), "left_anti").select(
            "row", F.col("id").alias("key")))
    rows = materialize(rows, "keyed-documents")
    groups = group_near_duplicates(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    kept = groups.where("doc_id = group_id").select(F.col("doc_id").alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")
