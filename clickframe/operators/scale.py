"""Numeric scalers and bucketizers fitted on a training table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.operators.ordering import values_at


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fit_standard(df: DataFrame, columns: Sequence[str], fill: float = 0.0) -> dict[str, tuple[float, float]]:
    """Mean and population std per column over filled, non-NaN values; std 0 becomes 1."""
    aggs = []
    for c in columns:
        x = F.coalesce(F.col(c).cast("double"), F.lit(fill))
        x = F.when(~F.isnan(x), x)
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in columns:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        out[c] = (m if m is not None else 0.0, s if s not in (None, 0.0) else 1.0)
    return out


def fit_minmax(df: DataFrame, columns: Sequence[str], fill: float = 0.0) -> dict[str, tuple[float, float]]:
    """Minimum and range per column over filled, non-NaN values; range 0 becomes 1."""
    aggs = []
    for c in columns:
        x = F.coalesce(F.col(c).cast("double"), F.lit(fill))
        x = F.when(~F.isnan(x), x)
        aggs += [F.min(x).alias(f"{c}__lo"), F.max(x).alias(f"{c}__hi")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in columns:
        lo, hi = row[f"{c}__lo"], row[f"{c}__hi"]
        lo = lo if lo is not None else 0.0
        rng = (hi - lo) if hi is not None else 0.0
        out[c] = (lo, rng if rng != 0.0 else 1.0)
    return out


def apply_affine(c, shift: float, div: float, fill: float = 0.0) -> Column:
    """(x - shift) / div with null filled first; NaN stays NaN."""
    x = F.coalesce(_c(c).cast("double"), F.lit(fill))
    return (x - F.lit(shift)) / F.lit(div)


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Linearly interpolated quantiles at ``probs`` over non-null, non-NaN values.

    Position (N - 1) q in the ascending values. Equal values are counted first,
    so a frequent one is a single row; only those at the needed positions are collected.
    """
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    n = vals.count()
    if n == 0:
        return [None for _ in probs]
    needed = {end((n - 1) * q) + 1 for q in probs for end in (math.floor, math.ceil)}
    counts = vals.groupBy("x").agg(F.count(F.lit(1)).alias("_n"))
    got = {p: row["x"] for p, row in values_at(counts, ["x"], "_n", needed).items()}
    out = []
    for q in probs:
        h = (n - 1) * q
        lo, hi = int(math.floor(h)), int(math.ceil(h))
        a, b = got[lo + 1], got[hi + 1]
        out.append(a + (h - lo) * (b - a))
    return out


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10000) -> list[float | None]:
    """Quantiles from Spark's bounded-memory sketch; rank error at most N / accuracy."""
    x = F.col(column).cast("double")
    row = df.where(x.isNotNull() & ~F.isnan(x)).agg(
        F.percentile_approx(x, list(probs), accuracy).alias("q")).collect()[0]
    return list(row["q"]) if row["q"] is not None else [None for _ in probs]


def bucketize(c, boundaries: Sequence[float]) -> Column:
    """Number of boundaries <= x (a value on a boundary goes up); null and NaN give null."""
    x = _c(c).cast("double")
    count = F.lit(0)
    for b in boundaries:
        count = count + F.when(x >= F.lit(b), 1).otherwise(0)
    return F.when(x.isNotNull() & ~F.isnan(x), count.cast("int"))
