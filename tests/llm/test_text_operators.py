"""Text operators against brute force and the tokenizers library. All texts are made up for these tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattlake.llm import bpe, hmm, licences, packing, resampling, rollups, rules, urls, word_pieces
from wattlake.session import job_dir, materialize

TEXTS = [
    None, "", " \n\t ", "one", "same words here and there " * 8, "same words here and there " * 8,
    "Under the MIT License, and CC BY-NC 4.0; under the MIT license.", "a\n\na\nb # $ *",
    "x" * 5000 + " tail", "  two  spaces and more ", "ÀÉ straße 漢字 'twas don't <|endoftext|> end",
    " ".join(f"word{i}" for i in range(3000)),
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i == 3 else "web", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string")


def test_encoding_equals_the_library_and_decodes_back(spark, docs):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(path(name))
        for r in docs.select("text", bpe.encode_column(F.col("text"), path(name)).alias("ids")).collect():
            assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
    ids = bpe.encode_column(F.col("text"), path("byte_bpe_50k.json"))
    back = docs.select("text", ids.alias("ids")).select("text", bpe.decode_column(F.col("ids"), path("byte_bpe_50k.json")).alias("back"))
    assert all(r.back == (r.text or "") for r in back.collect())


def test_encoding_lets_a_batch_go_before_it_takes_the_next():
    held = []

    def batches():
        for _ in range(3):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.array(["some made-up words"] * 100_000 if len(held) < 3 else [], pa.string())

    before = pa.total_allocated_bytes()
    assert sum(map(len, word_pieces.packed_ids(batches(), path("word_bpe_49k.json"), 2))) == 200_000
    assert len(held) == 3 and max(held) < 100_000


def test_packed_ids_equal_the_library(spark):
    # made-up texts: marks, special tokens in both cases, combining letters, all kinds of white space
    odd = ["a.. b", "A. b, c", "a<|endoftext|> a|> b", "<|ENDOFTEXT|> A.", "\u0130x", "\xe9. \xc9. e\u0301 x", "don't. DON'T",
           ".", "x\u0144.\n y", "\uff11\uff12 ab1 \xdf. \u0149", "a\tb c. d", "a\r\nb.", "a!?'s b", "we'll;= x&*( 's", "x." * 5000]
    texts = TEXTS + odd
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    found = rows.select("n", word_pieces.packed_column(F.col("text"), path("word_bpe_49k.json"), 2).alias("ids")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*library.encode(texts[r.n] or "", add_special_tokens=False).ids, 2]
    assert rows.limit(0).select(word_pieces.packed_column(F.col("text"), path("word_bpe_49k.json"), 2)).count() == 0


def test_unsplit_text_is_joined_exactly():
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    raw = Tokenizer(tokenizer.model)
    for letters in ("ab", "etaoinshrdlu", "a"):
        text = "".join(rng.choice(letters) for _ in range(3000))
        assert bpe.encode_unsplit(text, raw, leaf=37) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, docs):
    tokens = materialize(docs.select("doc_id", word_pieces.packed_column(F.col("text"), path("word_bpe_49k.json"), 2).alias("ids")), "t")
    whole = {r.doc_id: np.frombuffer(r.ids, "<u4") for r in tokens.collect()}
    pieces = packing.pack(tokens, window=64, shard_tokens=5000).collect()
    ends, at = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == at[p.doc_id] and len(whole[p.doc_id]) == p.doc_tokens
        assert np.array_equal(np.frombuffer(p.ids, "<u4"), whole[p.doc_id][p.start:p.start + p.length])
        at[p.doc_id] += p.length
    assert at == {k: len(v) for k, v in whole.items()}
    assert all(n == 64 or n & (n - 1) == 0 for n in ends.values())
    assert packing.pack(tokens.limit(0)).count() == 0


def test_related_texts_stored_apart_share_windows(spark):
    rng = np.random.default_rng(9)
    topics = 16
    rows = [(i, (i % topics * 50 + rng.integers(0, 50, 40)).astype("<u4").tobytes()) for i in range(1600)]
    tokens = materialize(spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), "t")
    windows = {}
    for p in packing.pack(tokens, window=400, shard_tokens=1600).collect():
        windows.setdefault(p.sequence_id, Counter())[p.doc_id % topics] += p.length
    alike = sum(max(w.values()) for w in windows.values()) / (1600 * 40)
    assert alike > 0.8  # by table order, 40 documents of 16 topics share a shard


def test_rules_match_counts_made_in_python(docs):
    for r in rules.judge(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if counts[w] > 1:
                covered.update(range(i, i + 5))
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rules.judge(docs).where("kept").collect()}


def test_longest_url_rule_wins_and_digest_collisions_are_confirmed(spark, monkeypatch):
    site = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), (None, "/", "block")],
                                 "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://www.A.org/xy?q"), (2, "http://b.org/xy"), (3, None), (4, "http://ba.org"), (5, "no")],
                                  "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, urls.build_index(spark, site, segment_rows=1)).collect()}
    assert found == {1: ("www.a.org", "/xy", "a.org/x", "block"), 2: ("b.org", "/xy", "org/", "allow"),
                     3: ("", "", None, "allow"), 4: ("ba.org", "", None, "allow"), 5: ("", "", None, "allow")}


def test_licences_by_phrase_and_by_covered_template(docs, spark):
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert (found[6].n_base, found[6].first_word, found[6].last_word, found[6].base_labels) == (3, 0, 10, "cc-by-nc,mit")
    assert found[0].labels == "" and found[0].n_words == 0
    text = "xx " + next(t for t, label in licences.TEMPLATES.items() if label == "bsd").replace("binary", "other") + " yy"
    row = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "bsd" and row.base_labels == "" and 0.8 < row.score < 1


def test_licence_spans_tell_related_licences_apart(spark):
    notice = "xx is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License."
    file = "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use " \
           "this file except in compliance with the License. You may obtain a copy of the License at"
    texts = {notice.format(""): "gpl", notice.format("Lesser "): "lgpl", notice.format("Affero "): "agpl", file: "mpl-1.1",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa",
             notice.format("Lesser ") + " yy " * 20 + notice.format(""): "gpl,lgpl"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())
    assert [tuple(s) for s in found[1].spans] == [("lgpl", 2, 21, 1.0)]
    assert [s.label for s in found[5].spans] == ["lgpl", "gpl"]
    own = spark.createDataFrame([("house", "Use it, but: never on Sundays!"), ("short", "copy freely")], "label string, text string")
    docs = spark.createDataFrame([(1, "a use it but never on sundays b. Copy freely")], "doc_id long, text string")
    assert [tuple(s) for s in licences.scan_licences(docs, own).first().spans] == [("house", 1, 6, 1.0), ("short", 8, 9, 1.0)]


def test_language_model_is_a_distribution_and_scores_exactly():
    rng = np.random.default_rng(1)
    model = hmm.Model.random()
    lengths = np.array([3, 1, 5])
    classes = rng.integers(0, hmm.CLASSES, lengths.sum())
    for got, part in zip(model.log_likelihood(classes, lengths), np.split(classes, np.cumsum(lengths)[:-1])):
        p = model.start * model.emit[part[0]]
        for c in part[1:]:
            p = (p @ model.move) * model.emit[c]
        assert got == pytest.approx(np.log(p.sum()))
    padded = np.full((3, 5), -1)
    for row, part in zip(padded, np.split(classes, np.cumsum(lengths)[:-1])):
        row[:len(part)] = part
    counts = model.expected(padded)
    assert counts[:hmm.CLASSES].sum() == pytest.approx(9) and counts[hmm.CLASSES:-1].sum() == pytest.approx(6)


def test_only_document_starts_train_the_start_probabilities():
    lengths = np.array([3 * hmm.STRETCH, 5, hmm.STRETCH + 1])
    row = {"words": np.arange(9), "tokens": np.arange(lengths.sum()) % 9, "lengths": lengths, "held_out": np.array([False, True, False])}
    cut, opening = hmm.stretches(row)
    assert len(cut) == 5 and opening.tolist() == [True, False, False, True, False]
    counts = hmm.Model.random().expected(cut, opening)
    assert counts[-1].sum() == pytest.approx(2) and counts[:hmm.CLASSES].sum() == pytest.approx(4 * hmm.STRETCH + 1)


def test_language_model_scores_every_document(docs):
    held = docs.withColumn("held_out", F.col("doc_id") % 4 == 1)
    rows = hmm.score_documents(held).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert all(r.n_tokens == len((TEXTS[r.doc_id] or "").encode().split()) + 1 and r.score < 0 for r in rows)


def test_rollups_take_signed_changes_once(spark, docs):
    store, file = job_dir(spark, "rollup"), path("byte_bpe_50k.json")
    old = rollups.inserted(docs, file, "v1")
    rollups.commit(old, store, "1")
    rollups.commit(old, store, "1")
    before = {tuple(r)[:3]: tuple(r)[3:] for r in rollups.totals(spark, store).collect()}
    assert before[(None, "en", "v1")] == (1, 1) and before[("web", "en", "v1")][0] == len(TEXTS) - 1
    rollups.commit(rollups.revised(old, rollups.inserted(docs, file, "v2")), store, "2")
    after = {tuple(r)[:3]: tuple(r)[3:] for r in rollups.totals(spark, store).collect()}
    assert after == {(s, lang, "v2"): n for (s, lang, _), n in before.items()}


def test_resampling_drops_what_the_target_lacks(spark):
    rng = random.Random(5)
    plain = [" ".join(rng.choice(["river", "stone", "light", "tree", "house"]) for _ in range(40)) for _ in range(60)]
    rows = [(i, t + (" vileword" * 3 if i % 5 == 0 else "")) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resampling.keep_drawn(docs, labels).collect()}
    assert kept == {i for i in range(60) if i % 5}
    assert resampling.keep_drawn(docs, labels.limit(0)).count() == 60
    keys = spark.range(1000).select(F.sqrt("id").alias("key"))
    assert resampling.kth_largest(keys, 10) == pytest.approx(990**0.5)


def test_importance_is_the_ratio_of_two_word_models(spark):
    texts = ["red green red", "green blue", None, "", "Blue  blue"]
    target = [True, False, True, False, True]
    rows = spark.createDataFrame(list(zip(texts, target)), "text string, target boolean")
    ratios = resampling.log_ratios(rows)
    every = " ".join(t or "" for t in texts).lower().split()
    wanted = " ".join(t or "" for t, good in zip(texts, target) if good).lower().split()

    def share(word, words):
        return (words.count(word) + resampling.SMOOTHING) / (len(words) + resampling.SMOOTHING * resampling.BUCKETS)

    for word in ("red", "green", "blue", "none"):
        bucket = zlib.crc32(word.encode()) % resampling.BUCKETS
        assert ratios[bucket] == pytest.approx(np.log(share(word, wanted) / share(word, every)))
    scores = [r[0] for r in rows.select(resampling.importance(F.col("text"), ratios)).collect()]
    red, green = (ratios[zlib.crc32(w) % resampling.BUCKETS] for w in (b"red", b"green"))
    assert scores[0] == pytest.approx((2 * red + green) / 3**0.5) and scores[2:4] == [0, 0]


def test_resampling_keeps_clean_documents_that_no_label_covers(spark):
    rng = random.Random(6)  # each text has words of its own beside common ones
    rows = [(i, " ".join([rng.choice(["river", "stone", "light"]) for _ in range(20)] + [f"name{i}"] * 20 + ["vileword"] * (4 * (i % 5 == 0))))
            for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("target", F.lit("clash"))
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 200)], "doc_id long, quality int, toxic int")
    found = resampling.keep_drawn(docs, labels)
    kept = {r.doc_id for r in found.collect()}
    assert found.columns == docs.columns and {400, 401} <= kept
    assert sum(i in kept for i in range(200, 400) if i % 5) >= 0.95 * 160 and sum(i in kept for i in range(200, 400, 5)) <= 4
    assert resampling.keep_drawn(docs.limit(0), labels).count() == 0


def test_hosts_of_very_many_labels_are_looked_up_by_their_end(spark):
    site = spark.createDataFrame([("b.org", "/", "block"), ("org", "/x", "allow")], "host string, path string, verdict string")
    index = urls.build_index(spark, site)
    assert urls.candidates("a." * 50_000 + "b.org", "/x", index[1], index[2]) == ["b.org/x", "b.org/", "org/x", "org/"]
    pages = spark.createDataFrame([(1, "http://" + "a." * 50_000 + "b.org/x"), (2, "http://..org/x"), (3, "http://org/y")], "page_id long, url string")
    assert [r.rule for r in urls.judge_urls(pages, index).orderBy("page_id").collect()] == ["b.org/", "org/x", None]
    nothing = urls.build_index(spark, site.limit(0))
    assert [r.verdict for r in urls.judge_urls(pages, nothing, "block").collect()] == ["block"] * 3


def test_crc_of_packed_ids(spark, docs):
    packed = docs.select(F.crc32(word_pieces.packed_column(F.col("text"), path("word_bpe_49k.json"), 2)).alias("c")).first()
    assert packed.c == zlib.crc32(np.array([2], "<u4").tobytes())


def test_sketches_take_few_tokens_at_a_time(monkeypatch):
    sizes, terms_of = [], packing.terms_of
    monkeypatch.setattr(packing, "terms_of", lambda ids, bounds: sizes.append(len(ids)) or terms_of(ids, bounds))
    rng = np.random.default_rng(4)
    ids, bounds = rng.integers(0, 70_000, 200_000).astype("<u4"), np.arange(0, 200_001, 1000)
    idf = rng.random(70_000)
    sketch, telling = packing.Likeness(idf, 1000.0).describe(np.arange(200), ids, bounds)
    assert sum(sizes) == 200_000 and max(sizes) <= 1 << 16
    for doc in (0, 64, 199):
        term, n = np.unique(ids[bounds[doc]:bounds[doc + 1]], return_counts=True)
        assert telling[doc] == term[np.argmax(packing.bm25(idf, term, n, 1000, 1000.0).astype("float32"))]
    assert np.allclose(np.linalg.norm(sketch, axis=1), 1, atol=1e-3)
