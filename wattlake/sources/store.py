"""Stored tables that are replaced whole or changed group by group.

A :class:`TableStore` keeps named Parquet tables below one folder. Every change writes new files
and never touches old ones: a merge writes only groups (say, rides) whose rows differ, next to a
list of these groups' keys, and readers leave out older rows of listed groups. All changes between
two commits become visible together, when a line in the log names them; a job that dies before
leaves the store as it was and can simply run again. A store takes one writer at a time. Files that
no committed version uses any more may be removed by the storage's retention rules.

Rows are laid out in hash buckets, so that a merge reads only the buckets of the groups it concerns.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StructType

from wattlake.session import materialize

BUCKETS = 32
UNSORTED = -1  # bucket of rows that were stored as they came


@dataclass(frozen=True)
class Layout:
    """What a merge replaces together (``group``), what the whole key is, and how rows are spread."""

    key: tuple[str, ...]
    group: tuple[str, ...]
    bucket: tuple[str, ...]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns that tells missing values apart by position."""
    columns = []
    for field in df.schema.fields:
        value = F.col(field.name)
        columns += [F.sort_array(F.map_entries(value)) if isinstance(field.dataType, MapType) else value, value.isNull()]
    return F.xxhash64(*columns)


def fingerprints(df: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """One row per group that is equal for equal sets of rows, in whatever order."""
    h = row_hash(df)
    found = df.select(*group, h.alias("_h")).groupBy(*group).agg(
        F.count("*").alias("n"), F.bit_xor("_h").alias("x"), F.sum(F.shiftright("_h", 32)).alias("s"))
    return found.select(*group, F.struct("n", "x", "s").alias("print"))


class TableStore:
    def __init__(self, spark: SparkSession, root: str, layouts: dict[str, Layout], buckets: int = BUCKETS):
        self.spark, self.root, self.layouts, self.buckets = spark, root.rstrip("/"), layouts, buckets
        self._pending: list[tuple] = []
        log = f"{self.root}/commits"
        rows = spark.read.parquet(log).drop("commit").collect() if path_exists(spark, log) else []  # one row per change of a table
        self._log = sorted(tuple(r) for r in rows)

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(*self.layouts[name].bucket), F.lit(self.buckets)).cast("int")

    def versions(self, name: str, before: int | None = None) -> list[tuple]:
        """Log entries that make up a table: its last whole version and the merges since."""
        found = [e for e in self._log + self._pending if e[1] == name and (before is None or e[0] < before)]
        last = max((i for i, e in enumerate(found) if e[2]), default=len(found))
        return found[last:]

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, only: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """A table as it stands (or stood before a version), or just its rows with keys in ``only``."""
        entries = self.versions(name, before)
        if not entries:
            raise LookupError(f"no table {name} below {self.root}")
        schema = StructType.fromJson(json.loads(entries[0][3]))
        stored = StructType(schema.fields).add("version", LongType()).add("bucket", IntegerType())
        base = f"{self.root}/{name}"
        rows = self.spark.read.schema(stored).option("basePath", base).parquet(*(f"{base}/version={e[0]}" for e in entries))
        if only is not None:
            if set(self.layouts[name].bucket) <= set(only.columns):
                rows = rows.where(F.col("bucket").isin([UNSORTED] + [r[0] for r in only.select(self._bucket(name)).distinct().collect()]))
            rows = rows.join(only.distinct(), only.columns, "left_semi")
        if len(entries) > 1:
            group = self.layouts[name].group
            last = self._changed(name, [e[0] for e in entries[1:]]).groupBy(*group).agg(F.max("version").alias("_last"))
            rows = rows.join(last, list(group), "left").where("_last is null or version >= _last")
        return rows.select(*schema.names)

    def _changed(self, name: str, versions: list[int]) -> DataFrame:
        base = f"{self.root}/{name}_changed"
        return self.spark.read.option("basePath", base).parquet(*(f"{base}/version={v}" for v in versions))

    def _write(self, name: str, rows: DataFrame, whole: bool, version: int, bucketed: bool = True) -> None:
        if bucketed:
            rows = rows.withColumn("bucket", self._bucket(name)).hint("rebalance", F.col("bucket"))
        else:
            rows = rows.withColumn("bucket", F.lit(UNSORTED))
        rows.write.partitionBy("bucket").parquet(f"{self.root}/{name}/version={version}")
        self._pending.append((version, name, whole, rows.drop("bucket").schema.json()))

    def next_version(self) -> int:
        last = max((e[0] for e in self._log + self._pending), default=0)
        return max(last + 1, time.time_ns() // 1000)

    def replace(self, name: str, rows: DataFrame, bucketed: bool = True) -> DataFrame:
        """Store ``rows`` as the whole table and return it as stored.

        Without buckets the rows need no shuffle, but later merges read all of them.
        """
        self._write(name, rows, True, self.next_version(), bucketed)
        return self.read(name)

    def merge(self, name: str, fresh: DataFrame, scope: DataFrame | None = None) -> DataFrame:
        """Make the table's rows within ``scope`` equal to ``fresh``; returns the keys of changed groups.

        ``scope`` has some of the key columns, and ``fresh`` all rows that the table shall have there
        (without a scope: all rows). Groups that are equal already are not written.
        """
        group = self.layouts[name].group
        stored_types = StructType.fromJson(json.loads(self.versions(name)[0][3])).simpleString() if self.has(name) else None
        if stored_types != fresh.schema.simpleString():
            if scope is not None and stored_types:
                raise ValueError(f"{name} is stored with other columns; replace it whole")
            return self.replace(name, fresh).select(*group).distinct()
        fresh = materialize(fresh, f"merge-{name}")
        old, new = (fingerprints(df, group).withColumnRenamed("print", p)
                    for df, p in ((self.read(name, scope), "old"), (fresh, "new")))
        version = self.next_version()
        path = f"{self.root}/{name}_changed/version={version}"
        old.join(new, list(group), "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select(*group).write.parquet(path)
        changed = self.spark.read.parquet(path)
        if not changed.isEmpty():
            self._write(name, fresh.join(changed, list(group), "left_semi"), False, version)
        return changed

    def commit(self) -> None:
        """Make all changes since the last commit visible to others, together."""
        if self._pending:
            self.spark.createDataFrame(self._pending, "version long, name string, whole boolean, schema string").coalesce(1).write.parquet(
                f"{self.root}/commits/commit={self._pending[-1][0]}")
            self._log, self._pending = self._log + self._pending, []

    def difference(self, name: str, since: int) -> DataFrame:
        """``rows_before``, ``rows_after``, ``added`` and ``removed`` keys of a table since a version."""
        key, nothing = list(self.layouts[name].key), F.lit(0).cast("long")
        parts = [self.read(name, before=since).select(F.count("*").alias("b"), nothing.alias("a"), nothing.alias("new"), nothing.alias("gone")),
                 self.read(name).select(nothing.alias("b"), F.count("*").alias("a"), nothing.alias("new"), nothing.alias("gone"))]
        later = [e[0] for e in self.versions(name) if e[0] >= since]
        if later:
            groups = self._changed(name, later).drop("version").distinct()
            old, new = (self.read(name, groups, b).select(*key, F.lit(1).alias(n)) for n, b in (("o", since), ("n", None)))
            parts.append(old.join(new, key, "full_outer").select(
                nothing.alias("b"), nothing.alias("a"), F.count_if(F.col("o").isNull()).alias("new"), F.count_if(F.col("n").isNull()).alias("gone")))
        return reduce(DataFrame.unionByName, parts).select(
            *(F.sum(c).alias(n) for c, n in (
                ("b", "rows_before"), ("a", "rows_after"), ("new", "added"), ("gone", "removed")))).select(
            F.lit(name).alias("table_name"), "*")
