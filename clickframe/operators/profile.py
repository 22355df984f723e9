"""Profiling: label counts, dense-list shapes, pair audits and spec inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EMPTY, FIXED, PAIRED, VARIABLE = "empty", "fixed", "paired_seq", "variable"


def label_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def profile_dense(df: DataFrame, columns: Sequence[str], paired: Mapping[str, str]) -> DataFrame:
    """Per float-list column, in one pass: distinct non-empty lengths, longest,
    null-or-empty count and the dense class (empty, fixed, paired_seq, variable)."""
    aggs = []
    for i, c in enumerate(columns):
        n = F.size(F.col(c))
        nonempty = F.col(c).isNotNull() & (n > 0)
        aggs += [F.array_sort(F.collect_set(F.when(nonempty, n.cast("int")))).alias(f"_d{i}"),
                 F.count_if(~nonempty).alias(f"_m{i}")]
    row = df.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        dims = F.col(f"_d{i}")
        is_paired = F.lit(c in paired)
        klass = (F.when(F.size(dims) == 0, EMPTY)
                 .when((F.size(dims) == 1) & ~is_paired, FIXED)
                 .when(is_paired, PAIRED).otherwise(VARIABLE))
        parts.append(row.select(F.lit(c).alias("column_name"), dims.alias("dims_seen"),
                                F.coalesce(F.array_max(dims), F.lit(0)).cast("int").alias("max_dim"),
                                F.col(f"_m{i}").cast("long").alias("n_missing"), klass.alias("dense_class")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (id list, value list) pair: rows, rows whose lengths differ, rows where both are empty."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (a, b) in enumerate(pairs):
        la = F.coalesce(F.size(F.col(a)), F.lit(0))
        lb = F.coalesce(F.size(F.col(b)), F.lit(0))
        aggs += [F.count_if(la != lb).alias(f"_x{i}"), F.count_if((la == 0) & (lb == 0)).alias(f"_e{i}")]
    row = df.agg(*aggs)
    parts = [row.select(F.lit(a).alias("id_column"), F.lit(b).alias("value_column"), F.col("_n").cast("long").alias("n_rows"),
                        F.col(f"_x{i}").cast("long").alias("n_mismatch"), F.col(f"_e{i}").cast("long").alias("n_both_empty"))
             for i, (a, b) in enumerate(pairs)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_stats(written: DataFrame, batch_size: int, dense_column: str) -> DataFrame:
    """Per written split: rows, ceil(rows / batch_size) batches, data files and dense widths."""
    return written.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_samples"), F.ceil(F.count(F.lit(1)) / F.lit(batch_size)).cast("long").alias("n_batches"),
        F.countDistinct(F.col("_metadata.file_path")).alias("n_blocks"),
        F.array_sort(F.collect_set(F.size(dense_column).cast("int"))).alias("dense_dims"))
