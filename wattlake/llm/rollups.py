"""Token totals per source, language and tokenizer version, kept current by signed changes.

Each batch of changes is reduced to one additive row per group and stored as a partition
named for the batch. Committing a batch again replaces its own partition, so a retried or
repeated commit changes nothing. Totals are the sum over batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.bpe import encoder

GROUP = ["source", "lang", "tokenizer"]
TOTALS = ["documents", "tokens"]


def count_column(text: Column, tokenizer_path: str) -> Column:
    """Tokens of a text (null: 0)."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(ids) for ids in encoder(tokenizer_path).encode(texts)], dtype="int64")

    return count(text)


def inserted(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Changes that add documents (``source``, ``lang``, ``text``) under a tokenizer version."""
    return docs.select("source", "lang", F.lit(version).alias("tokenizer"), F.lit(1).cast("long").alias("sign"),
                       count_column(F.col("text"), tokenizer_path).alias("tokens"))


def deleted(changes: DataFrame) -> DataFrame:
    """The changes that take back earlier ones."""
    return changes.withColumn("sign", -F.col("sign"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts: the old ones leave, the new ones enter."""
    return deleted(before).unionByName(after)


def commit(changes: DataFrame, store: str, batch: str) -> None:
    """Adds a batch of changes to the totals below ``store``; a repeated batch replaces itself."""
    (changes.groupBy(*GROUP)
     .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
     .coalesce(1).write.mode("overwrite").parquet(f"{store}/batch={batch}"))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current documents and tokens per group; groups without documents are gone.
    Null sources and languages form groups of their own."""
    return (spark.read.parquet(store).groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in TOTALS))
            .where("documents != 0 or tokens != 0"))
