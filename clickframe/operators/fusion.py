"""Combining pretrained vectors with learned id vectors, and field-aware FM scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.functions import vectors as V

USAGES = ("init", "sum", "concat")


def fuse_embeddings(pretrained: DataFrame, id_vectors: DataFrame, usage: str, oov_id: int, dim: int,
                    projection: Sequence[Sequence[float]] | None = None, freeze: bool = True) -> DataFrame:
    """Per id: combine the pretrained vector and the learned id vector, then project.

    ``init`` starts from the pretrained vector, ``sum`` adds the two and
    ``concat`` joins them. Ids above ``oov_id`` (pretrained-only keys) lose the
    id vector, and also the pretrained one when not frozen. ``projection`` is an
    optional output-by-input matrix applied last.
    """
    if usage not in USAGES:
        raise ValueError(f"unknown usage {usage!r}")
    p = pretrained.select("id", F.col("vec").alias("_pv"))
    q = id_vectors.select("id", F.col("vec").alias("_iv"))
    j = p.join(q, "id", "full")
    above = F.col("id") > F.lit(oov_id)
    pv = V.or_zeros("_pv", dim)
    if not freeze:
        pv = F.when(above, V.zeros(dim, "float")).otherwise(pv)
    iv = F.when(above, V.zeros(dim, "float")).otherwise(V.or_zeros("_iv", dim))
    if usage == "init":
        fused = V.as_double(pv, dim)
        width = dim
    elif usage == "sum":
        fused = V.add([pv, iv], dim)
        width = dim
    else:
        fused = F.concat(V.as_double(pv, dim), V.as_double(iv, dim))
        width = 2 * dim
    out = j.select("id", fused.alias("vec"))
    if projection is not None:
        rows = [F.lit(0.0) for _ in projection]
        proj = []
        for r, row in enumerate(projection):
            acc = F.lit(0.0)
            for c in range(width):
                acc = acc + F.lit(float(row[c])) * V.elem("vec", c)
            proj.append(acc)
        out = out.select("id", F.array(*proj).alias("vec"))
    return out


def attach_ffm(df: DataFrame, factors: DataFrame, fields: Sequence[str], dim: int,
               tokens: dict[str, Column] | None = None) -> DataFrame:
    """Add ``_f{i}_{j}``: field i's token vector meant for field j (zeros when absent)."""
    tokens = dict(tokens or {})
    fac = factors.select("field", "token", "other_field", "factor")
    out = df
    for i, f in enumerate(fields):
        tok = tokens.get(f, F.col(f).cast("string"))
        sub = fac.where(F.col("field") == F.lit(f)).groupBy("token").agg(
            F.map_from_entries(F.collect_list(F.struct("other_field", "factor"))).alias(f"_m{i}"))
        out = out.withColumn(f"_t{i}", tok).join(sub.withColumnRenamed("token", f"_tt{i}"),
                                                 F.col(f"_t{i}") == F.col(f"_tt{i}"), "left")
        for j, g in enumerate(fields):
            if i != j:
                out = out.withColumn(f"_f{i}_{j}", V.or_zeros(F.element_at(F.col(f"_m{i}"), F.lit(g)), dim))
        out = out.drop(f"_t{i}", f"_tt{i}", f"_m{i}")
    return out


def ffm_pairs(n_fields: int, dim: int) -> Column:
    """sum over field pairs i<j of e(i, j) . e(j, i)."""
    out = F.lit(0.0)
    for i in range(n_fields):
        for j in range(i + 1, n_fields):
            out = out + V.dot(f"_f{i}_{j}", f"_f{j}_{i}", dim)
    return out
