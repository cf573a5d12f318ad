"""From raw documents to training sequences: quality rules, resampling by importance,
one document per group of near-duplicates, and packing into windows.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.llm import near_duplicates, queries, resampling, rules
from wattlake.session import job_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return rules.keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return resampling.keep_drawn(docs, queries.table(spark, data_dir, "labels"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicate removal", near_duplicate_removal),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored and read back."""
    docs = queries.table(spark, data_dir, "documents")
    folder = job_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
