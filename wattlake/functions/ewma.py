"""Exponentially weighted means over gap-free daily series, as window expressions.

``y₀ = x₀`` and ``yₜ = (1 − α)·yₜ₋₁ + α·xₜ`` with ``α = 1 − 2^(−1/h)`` for
half-life ``h`` days. Spark has no recursive window function, so the
recursion is written in closed form: with ``d = 1 − α``, ``z₀ = x₀`` and
``zₖ = α·xₖ``, ``yₜ = Σₖ≤ₜ d^(t−k)·zₖ``. Days are cut into chunks of ``B``
days so that ``d^(−j)`` stays finite: within chunk ``c`` at offset ``j``,
``yₜ = d^j·(Σ over chunk c up to j of zₖ·d^(−jₖ) + d^B·Σ over chunk c−1 of
zₖ·d^(−jₖ))``. Terms older than one chunk weigh less than ``d^B`` and are
dropped; ``B`` lies between ``64·h``, where that is below 2⁻⁶⁴, and ``900·h``,
where the powers stay within a double's range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_ewmas(df: DataFrame, keys: list[str], day: str, specs: dict[str, tuple[str, float]]) -> DataFrame:
    """Add EWMA columns: ``specs`` maps an output name to (input column, half-life in days).

    Each key's rows must be consecutive days without gaps and the inputs non-NULL.
    All outputs share two window specifications, so Spark computes them in
    two sorted passes per key whatever the number of outputs.
    """
    wkey = Window.partitionBy(*keys)
    df = df.withColumn("_t", F.datediff(F.col(day), F.min(day).over(wkey)))
    tmp = []
    chunks = {}
    for name, (col, h) in specs.items():
        d = 2.0 ** (-1.0 / h)
        alpha = 1.0 - d
        block = int(min(max(64 * h, 4096), 900 * h))
        cname = f"_c{block}"
        if cname not in chunks:
            chunks[cname] = block
            df = df.withColumn(cname, F.floor(F.col("_t") / block))
        j = F.col("_t") - F.col(cname) * block
        z = F.when(F.col("_t") == 0, F.col(col)).otherwise(F.col(col) * alpha)
        df = df.withColumn(f"_u_{name}", z * F.pow(F.lit(2.0), j / float(h)))
        tmp.append((name, cname, block, d, h))
    for cname in chunks:
        within = Window.partitionBy(*keys, cname).orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
        before = Window.partitionBy(*keys).orderBy(cname).rangeBetween(-1, -1)
        for name, c2, block, d, h in tmp:
            if c2 != cname:
                continue
            j = F.col("_t") - F.col(cname) * block
            s_in = F.sum(f"_u_{name}").over(within)
            s_prev = F.coalesce(F.sum(f"_u_{name}").over(before), F.lit(0.0))
            df = df.withColumn(name, F.pow(F.lit(d), j) * (s_in + math.pow(d, block) * s_prev))
    drop = ["_t", *chunks, *[f"_u_{n}" for n, *_ in tmp]]
    return df.drop(*drop)


def previous_day(col: str, keys: list[str], day: str):
    """Yesterday's value of ``col`` within each key, 0 on the first day."""
    return F.coalesce(F.lag(col).over(Window.partitionBy(*keys).orderBy(day)), F.lit(0.0))
