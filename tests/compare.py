"""Comparing a Spark result with a DuckDB result, row for row, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = ("fit_files", "fit_messages", "fit_records")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted((k, v2) for k, v2 in v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff_rows(spark_df, sql_cols, sql_rows, rel=1e-9, limit=5) -> list[str]:
    """Differences between a Spark DataFrame and SQL rows, matched after sorting."""
    cols = spark_df.columns
    problems = []
    if list(cols) != list(sql_cols):
        problems.append(f"columns differ: {cols} vs {list(sql_cols)}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        bad = [c for c, x, y in zip(cols, a, b) if not _close(x, y, rel)]
        if bad:
            problems.append(f"{bad}: spark {a} vs sql {b}")
            if len(problems) >= limit:
                break
    return problems
