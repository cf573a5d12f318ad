"""Near-duplicates and vector search against brute force. All rows are made up for these tests."""

import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wattlake.llm import near_duplicates, vectors


def brute_groups(texts):
    bags = []
    for text in texts:
        w = (text or "").lower().split()
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))))
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(11)
    word = [f"w{i}" for i in range(400)]
    texts = [None, "", "short text", "Short text", " \n"]
    for _ in range(12):
        base = [rng.choice(word) for _ in range(150)]
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(word)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rep", F.lit("clash"))
    found = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    want = brute_groups(texts)
    assert [found[i] for i in range(len(texts))] == want
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want)
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_rows_with_null_or_repeated_ids_are_told_apart_by_text(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(1, a), (2, b), (3, c), (None, d)]


def test_links_beside_the_centre_of_a_large_group_are_found(spark):
    rng = random.Random(5)
    word = [f"w{i}" for i in range(3000)]

    def edited(text, places):
        return [rng.choice(word) if i in places else w for i, w in enumerate(text)]

    base = [rng.choice(word) for _ in range(200)]
    texts = [edited(base, rng.sample(range(200), 3)) for _ in range(40)]
    for _ in range(15):  # pairs too far from the base, each close to its partner
        far = edited(base, rng.sample(range(200), 8))
        texts += [far, edited(far, rng.sample(range(200), 2))]
    chain = base
    for _ in range(8):  # each close to the one before only
        chain = edited(chain, rng.sample(range(200), 3))
        texts.append(chain)
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    want = brute_groups(texts)
    assert len(set(want)) > 5
    assert dict(found.collect()) == dict(enumerate(want))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    items = rng.integers(0, 2**63, 60).astype("uint64")
    a, b = (items[:50], rng.integers(1, 40, 50)), (items[10:], rng.integers(1, 40, 50))
    x, y = dict(zip(*a)), dict(zip(*b))
    true = sum(min(x.get(k, 0), y.get(k, 0)) for k in x | y) / sum(max(x.get(k, 0), y.get(k, 0)) for k in x | y)
    signed = near_duplicates.signatures([a, b], positions=8192)
    assert abs((signed[0] == signed[1]).mean() - true) < 0.03


def test_vector_search_is_exact_when_edges_vary_between_runs(spark, monkeypatch):
    @F.pandas_udf("array<double>")
    def some_edges(distance: pd.Series) -> list:
        return sorted(np.random.default_rng().choice(distance, vectors.ANNULI - 1).tolist())

    monkeypatch.setattr(vectors.F, "percentile_approx", lambda column, *_: some_edges(column))
    monkeypatch.setattr(vectors, "PIVOT_ROWS", 100)
    data = np.random.default_rng(6).integers(-500, 500, (400, 3))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, v array<long>")
    queries = rows.where("vec_id % 4 = 0").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vectors.PivotIndex(rows).search(queries, 5).collect()}
    scores = data @ data.T
    for q in range(0, 400, 4):
        best = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:5]
        assert [found[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]


def test_vector_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PIVOT_ROWS", 40)
    rng = np.random.default_rng(4)
    data = [list(map(float, v)) for v in rng.normal(size=(300, 6))]
    data[5:60] = [data[5]] * 55  # one very common vector
    data[70], data[71], data[72] = None, [float("nan")] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0]
    df = spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>")
    rows = vectors.quantized(df)
    queries = rows.where("vec_id % 7 = 0").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    found = {}
    for r in vectors.PivotIndex(rows).search(queries, 5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(np.array(v) * 256) for i, v in enumerate(data) if i not in (70, 71, 72)}
    for q in (i for i in whole if i % 7 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        assert found.pop(q) == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
    assert not found


def test_a_repeated_query_counts_once(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(8)], "vec_id long, v array<long>")
    queries = rows.where("vec_id < 2").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    found = vectors.PivotIndex(rows).search(queries.unionByName(queries), 2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 1, 1), (0, 2, 2, 1), (1, 1, 7, 8), (1, 2, 6, 7)]


def test_bounds_hold_beside_a_very_long_vector(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PIVOT_ROWS", 40)
    data = np.random.default_rng(8).integers(-300, 300, (400, 1))
    data[0] = 256_000_000
    index = vectors.PivotIndex(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, v array<long>"))
    bounds = index.bounds(data.astype("double"))
    at = {cell: i for i, cell in enumerate(index.cells.cell)}
    for r in index.rows.collect():
        assert (bounds[:, at[r.cell]] >= data @ np.array(r.v)).all()


def test_a_query_travels_once_per_section(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PIVOT_ROWS", 40)
    monkeypatch.setattr(vectors, "SECTION_ROWS", 150)
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 4000)
    data = np.random.default_rng(9).integers(-300, 300, (600, 20))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, v array<long>")
    queries = rows.where("vec_id % 3 = 0").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    index, sent, visits = vectors.PivotIndex(rows), [], vectors.PivotIndex.compare
    monkeypatch.setattr(vectors.PivotIndex, "compare", lambda self, v, *rest: sent.append(v) or visits(self, v, *rest))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in index.search(queries, 5).collect()}
    scores = data @ data.T
    for q in range(0, 600, 3):
        best = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:5]
        assert [found[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]
    for v in sent:
        assert v.count() == v.select("query_id", "section").distinct().count()
    assert sent[1].count() * 4 < sent[1].selectExpr("sum(size(cells))").first()[0]
