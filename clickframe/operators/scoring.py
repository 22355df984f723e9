"""Score samples with supplied linear and factorization parameters.

Parameters are an id-keyed table ``(field, token, weight, factor)``. Each field
joins its slice of the table on the token; the table is broadcast only after
its row count is checked, so the sample side is never shuffled for it. Pair
interactions use closed forms (the FM square-of-sums identity and Newton's
power-sum identities), so cost grows with fields, not field subsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.functions.clean import split_tokens
from clickframe.functions import vectors as V


def attach_params(df: DataFrame, params: DataFrame, fields: Sequence[str], dim: int,
                  tokens: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``_w{i}`` (weight, 0 when absent) and ``_e{i}`` (factor, zeros when absent) per field.

    A field's token is its stored value as text, compared exactly; null adds nothing.
    """
    tokens = dict(tokens or {})
    out = df
    for i, f in enumerate(fields):
        p = params.where(F.col("field") == F.lit(f)).select(
            F.col("token").alias(f"_pt{i}"), F.col("weight").alias(f"_pw{i}"), F.col("factor").alias(f"_pe{i}"))
        tok = tokens.get(f, F.col(f).cast("string"))
        out = out.withColumn(f"_tk{i}", tok)
        out = out.join(p, out[f"_tk{i}"] == p[f"_pt{i}"], "left")
        out = (out.withColumn(f"_w{i}", F.coalesce(F.col(f"_pw{i}"), F.lit(0.0)))
               .withColumn(f"_e{i}", V.or_zeros(f"_pe{i}", dim))
               .drop(f"_tk{i}", f"_pt{i}", f"_pw{i}", f"_pe{i}"))
    return out


def linear_part(n_fields: int) -> Column:
    out = F.lit(0.0)
    for i in range(n_fields):
        out = out + F.col(f"_w{i}")
    return out


def sequence_weight_sum(df: DataFrame, key: str, column: str, params: DataFrame, field: str,
                        splitter: str = "^") -> DataFrame:
    """Per key: the summed ``field`` weights of every non-empty token of ``column``.

    Rows sharing ``key`` must be copies; sequences are scored once per key.
    """
    p = params.where(F.col("field") == F.lit(field)).select(F.col("token"), F.col("weight").alias("_sw"))
    toks = (df.select(key, column).dropDuplicates([key])
            .select(key, F.explode(split_tokens(F.col(column), splitter)).alias("token"))
            .where(F.col("token") != ""))
    return toks.join(p, "token", "inner").groupBy(key).agg(F.sum("_sw").alias("_seqw"))


def fm_terms(n_fields: int, dim: int) -> tuple[Column, Column]:
    """(bi-interaction vector, pair sum): 0.5 * ((sum e)^2 - sum e^2) per dimension."""
    bi = []
    for d in range(dim):
        s = F.lit(0.0)
        sq = F.lit(0.0)
        for i in range(n_fields):
            x = V.elem(f"_e{i}", d)
            s = s + x
            sq = sq + x * x
        bi.append(F.lit(0.5) * (s * s - sq))
    total = bi[0]
    for b in bi[1:]:
        total = total + b
    return F.array(*bi), total


def pair_weighted(n_fields: int, dim: int, weight) -> Column:
    """sum over field pairs i<j (1-based) of weight(i, j) * (e_i . e_j)."""
    out = F.lit(0.0)
    for i in range(n_fields):
        for j in range(i + 1, n_fields):
            out = out + F.lit(float(weight(i + 1, j + 1))) * V.dot(f"_e{i}", f"_e{j}", dim)
    return out


def high_order_terms(n_fields: int, dim: int, max_order: int = 5) -> list[Column]:
    """o_k for k = 2..max_order: per dimension, the k-th elementary symmetric
    polynomial of the field values (from power sums by Newton's identities),
    summed over dimensions."""
    per_dim = []
    for d in range(dim):
        xs = [V.elem(f"_e{i}", d) for i in range(n_fields)]
        p = [None]
        for k in range(1, max_order + 1):
            s = F.lit(0.0)
            for x in xs:
                s = s + F.pow(x, F.lit(float(k)))
            p.append(s)
        e = [F.lit(1.0)]
        for k in range(1, max_order + 1):
            acc = F.lit(0.0)
            for i in range(1, k + 1):
                term = e[k - i] * p[i]
                acc = acc + term if i % 2 == 1 else acc - term
            e.append(acc / F.lit(float(k)))
        per_dim.append(e)
    outs = []
    for k in range(2, max_order + 1):
        s = per_dim[0][k]
        for d in range(1, dim):
            s = s + per_dim[d][k]
        outs.append(s)
    return outs


def lorentz_sum(n_fields: int, dim: int) -> Column:
    """Sum over pairs of 1 + (1 - u.v - u0 - v0) / (u0 v0), u0 = sqrt(1 + u.u)."""
    norms = [F.sqrt(F.lit(1.0) + V.dot(f"_e{i}", f"_e{i}", dim)) for i in range(n_fields)]
    out = F.lit(0.0)
    for i in range(n_fields):
        for j in range(i + 1, n_fields):
            uv = V.dot(f"_e{i}", f"_e{j}", dim)
            out = out + F.lit(1.0) + (F.lit(1.0) - uv - norms[i] - norms[j]) / (norms[i] * norms[j])
    return out


def cross_pair_rows(df: DataFrame, key: str, n_fields: int, dim: int) -> DataFrame:
    """One row per key and field pair i<j (1-based): inner product and element-wise product.

    Pairs are exploded first, so each row evaluates one small product instead
    of all pairs in one very large expression.
    """
    stacked = F.array(*[F.col(f"_e{i}") for i in range(n_fields)])
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("field_i"), F.lit(j + 1).alias("field_j"))
                      for i in range(n_fields) for j in range(i + 1, n_fields)])
    rows = df.select(key, stacked.alias("_st"), F.explode(pairs).alias("_p"))
    rows = rows.select(key, F.col("_p.field_i").cast("int").alias("field_i"), F.col("_p.field_j").cast("int").alias("field_j"),
                       F.get("_st", F.col("_p.field_i") - 1).alias("_u"), F.get("_st", F.col("_p.field_j") - 1).alias("_v"))
    return rows.select(key, "field_i", "field_j", V.dot("_u", "_v", dim).alias("inner"),
                       V.mul("_u", "_v", dim).alias("hadamard"))
