"""Raw input tables and stored tables.

The raw store holds three tables, one Parquet dataset each:

* ``fit_files``: one row per uploaded file (path, owner, size, landing time);
* ``fit_messages``: decoded non-record messages of each file, or a decode error;
* ``fit_records``: decoded per-second record messages.

Stored tables are Parquet datasets replaced whole, or merged by athlete
partition where a job updates them incrementally.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("fit_files", "fit_messages", "fit_records")


@dataclass(frozen=True)
class RawTables:
    files: DataFrame
    messages: DataFrame
    records: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a folder: ``<name>.parquet`` if present, else ``<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """The three raw tables of an upload store."""
    return RawTables(
        files=read_table(spark, data_dir, "fit_files"),
        messages=read_table(spark, data_dir, "fit_messages"),
        records=read_table(spark, data_dir, "fit_records"),
    )


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row and ';' as separator, for spreadsheet and dashboard tools."""
    df.write.mode("overwrite").option("header", True).option("sep", ";").csv(path)
