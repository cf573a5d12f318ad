"""The operators applied to whole tables of a data folder, one function per job.

Each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import (
    bpe,
    hmm,
    licences,
    near_duplicates,
    packing,
    resampling,
    rollups,
    rules,
    sharding,
    urls,
    vectors,
    word_pieces,
)
from wattlake.session import job_dir, materialize


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return rules.judge(table(spark, data_dir, "documents"))


# Host, path and verdict of the site rules that pages are held against.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    index = urls.build_index(spark, spark.createDataFrame(SITE_RULES, "host string, path string, verdict string"))
    return urls.judge_urls(table(spark, data_dir, "pages"), index)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens per source and language, committed as one batch of insertions."""
    store = job_dir(spark, "token-totals")
    docs = table(spark, data_dir, "documents")
    rollups.commit(rollups.inserted(docs, tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k"), store, "documents")
    return rollups.totals(spark, store)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licences.scan_licences(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under the corpus's hidden Markov model; about one
    document in seven is held out of its training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return hmm.score_documents(table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document against the good and harmless labelled ones, and the draw."""
    return resampling.drawn(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    rows = vectors.quantized(table(spark, data_dir, "embeddings"))
    queries = rows.where("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    return vectors.PivotIndex(rows).search(queries, 5).select("query_id", "rank", "vec_id", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.group_near_duplicates(table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    ids = bpe.encode_column(F.col("text"), path)
    return (table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2(bpe.decode_column(F.col("ids"), path), 256).alias("decoded_sha256")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of tokenised documents laid out in windows of 4096 tokens."""
    ids = word_pieces.packed_column(F.col("text"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    tokens = materialize(docs.select("doc_id", ids.alias("ids")), "packing-tokens")
    return packing.pack(tokens).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                       "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training windows, beside documents with like words."""
    return pack_documents(table(spark, data_dir, "documents"))


SHARDS = 8


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "row.*", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
