"""Encoding tokens to vocabulary ids.

Categorical columns join their vocabulary on the token (adaptive execution
broadcasts small vocabularies and splits skewed keys). Sequence columns are
cut to ``max_len`` tokens first, then exploded once in long form
``(key, field, pos, token)``, looked up in the long vocabulary table and
regrouped by key, so any number of features costs the same few joins.

Ids follow frequency. The first ids of every vocabulary therefore hold all
frequent tokens; these few rows are broadcast, and only what they don't hold
of a larger vocabulary is shuffled by token. No frequent token is a join key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickframe.functions.arrays import fit_post, fit_pre, head, tail
from clickframe.functions.clean import list_tokens, split_tokens
from clickframe.operators.vocab import Vocabulary


# Rows of all vocabularies together that are broadcast to look up frequent tokens.
FREQUENT_ROWS = 200_000


def token_of(df: DataFrame, column: str, fill: str | None = "") -> Column:
    """The raw value as a token: integers as decimal text, null as ``fill``."""
    c = F.col(column).cast("string")
    return F.coalesce(c, F.lit(fill)) if fill is not None else c


def encode_categorical(df: DataFrame, vocab: Vocabulary, columns: Mapping[str, str],
                       outputs: Mapping[str, str] | None = None,
                       tokens: Mapping[str, Column] | None = None) -> DataFrame:
    """Replace each column's token by its id; unseen, rare, '' and null give OOV.

    ``columns`` maps a column to its vocabulary name; ``outputs`` optionally
    renames the result; ``tokens`` optionally gives the token expression.
    """
    outputs = dict(outputs or {})
    tokens = dict(tokens or {})
    out = df
    for i, (col, vname) in enumerate(columns.items()):
        tok = tokens.get(col, token_of(df, col, None))
        tcol, icol = f"_tok{i}", f"_id{i}"
        v = vocab.of(vname).select(F.col("token").alias(f"_vt{i}"), F.col("id").alias(icol))
        out = out.withColumn(tcol, tok)
        out = out.join(v, out[tcol] == v[f"_vt{i}"], "left")
        target = outputs.get(col, col)
        out = (out.withColumn(target, F.coalesce(F.col(icol), F.lit(vocab.oov[vname])).cast("long"))
               .drop(tcol, f"_vt{i}", icol))
    return out


@dataclass(frozen=True)
class SequenceColumn:
    """How one sequence column is tokenized and fitted to a fixed length."""

    column: str
    vocab: str
    max_len: int = 50
    padding: str = "pre"
    splitter: str = "^"
    output: str | None = None


def _tokens(df: DataFrame, s: SequenceColumn) -> Column:
    if isinstance(df.schema[s.column].dataType, T.ArrayType):
        toks = list_tokens(s.column)
    else:
        toks = split_tokens(F.col(s.column), s.splitter)
    return tail(toks, s.max_len) if s.padding == "pre" else head(toks, s.max_len)


def _field_is(i: int):
    return lambda x: x["f"] == F.lit(i)


def encode_sequences(df: DataFrame, vocab: Vocabulary, key: str, specs: Sequence[SequenceColumn],
                     scalars: Mapping[str, str] | None = None, frequent_rows: int = FREQUENT_ROWS) -> DataFrame:
    """Encode sequence columns to fixed-length id arrays, and optionally scalar
    categorical columns to ids, in one long form with one regroup.

    Sequence tokens: '' gives PAD 0, a token not in the vocabulary gives OOV.
    ``pre`` keeps the tail and left-pads with 0; ``post`` keeps the head and
    right-pads. Scalar tokens (``scalars`` maps column to vocabulary): null,
    '' and unseen give OOV. ``key`` must determine the encoded values of a row
    (rows that share a key are copies), because values are encoded once per key.
    """
    scalars = dict(scalars or {})
    if not specs and not scalars:
        return df
    names = [s.column for s in specs] + [c for c in scalars if c not in {s.column for s in specs}]
    base = df.select(key, *names).dropDuplicates([key])
    vocab_of = [s.vocab for s in specs] + list(scalars.values())
    parts = [F.struct(F.lit(i).alias("f"), _tokens(df, s).alias("toks")) for i, s in enumerate(specs)]
    n_seq = len(specs)
    for j, c in enumerate(scalars):
        tok = F.coalesce(F.col(c).cast("string"), F.lit(""))
        parts.append(F.struct(F.lit(n_seq + j).alias("f"), F.array(tok).alias("toks")))
    long = (base.select(key, F.explode(F.array(*parts)).alias("_p"))
            .select(key, F.col("_p.f").alias("f"), F.posexplode("_p.toks").alias("pos", "token")))
    vname = F.element_at(F.create_map(*[x for i, v in enumerate(vocab_of) for x in (F.lit(i), F.lit(v))]), F.col("f"))
    oov = F.element_at(F.create_map(*[x for i, v in enumerate(vocab_of) for x in (F.lit(i), F.lit(vocab.oov[v]))]),
                       F.col("f"))
    empty_id = F.when(F.col("f") < F.lit(n_seq), F.lit(0).cast("long")).otherwise(oov.cast("long"))
    used = sorted(set(vocab_of))
    first_ids = max(1, frequent_rows // len(used))
    vt = vocab.table.where(F.col("vocab").isin(used)).select(
        F.col("vocab").alias("_v"), "token", F.col("id").alias("_id"))
    large = [r[0] for r in vt.where(F.col("_id") > first_ids).select("_v").distinct().collect()]  # at most one row per vocabulary
    found = long.withColumn("_v", vname).join(F.broadcast(vt.where(F.col("_id") <= first_ids)), ["_v", "token"], "left")
    value = F.when(F.col("token") == "", empty_id).otherwise(F.coalesce(F.col("_id"), oov)).cast("long").alias("id")
    encoded = found.select(key, "f", "pos", value)
    if large:
        rare = F.col("_id").isNull() & (F.col("token") != "") & F.col("_v").isin(large)
        rest = found.where(rare).drop("_id").join(vt.where(F.col("_id") > first_ids), ["_v", "token"], "left")
        encoded = found.where(~rare).select(key, "f", "pos", value).unionByName(rest.select(key, "f", "pos", value))
    grouped = encoded.groupBy(key).agg(F.collect_list(F.struct("f", "pos", "id")).alias("_l"))
    cols = []
    for i, s in enumerate(specs):
        ids = F.transform(F.array_sort(F.filter("_l", _field_is(i))), lambda x: x["id"])
        fitted = fit_pre(ids, s.max_len, F.lit(0).cast("long")) if s.padding == "pre" else \
            fit_post(ids, s.max_len, F.lit(0).cast("long"))
        cols.append(fitted.alias(f"_enc{i}"))
    for j, c in enumerate(scalars):
        cols.append(F.element_at(F.filter("_l", _field_is(n_seq + j)), 1)["id"].alias(f"_sc{j}"))
    enc = grouped.select(key, *cols)
    out = df.join(enc, key, "left")
    for i, s in enumerate(specs):
        zeros = F.array_repeat(F.lit(0).cast("long"), s.max_len)
        out = out.withColumn(s.output or s.column, F.coalesce(F.col(f"_enc{i}"), zeros)).drop(f"_enc{i}")
    for j, (c, v) in enumerate(scalars.items()):
        out = out.withColumn(c, F.coalesce(F.col(f"_sc{j}"), F.lit(vocab.oov[v])).cast("long")).drop(f"_sc{j}")
    return out


def hash_bucket(c, n: int = 10, mode: str = "md5") -> Column:
    """Bucket 0..n-1 of a value, with no vocabulary.

    ``md5``: the first 16 hex digits of the MD5 of the UTF-8 text, read as an
    unsigned 64-bit integer, modulo n. ``xxhash``: ``pmod(xxhash64(c), n)``.
    """
    c = F.col(c) if isinstance(c, str) else c
    if mode == "xxhash":
        return F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    unsigned = F.conv(F.substring(F.md5(c.cast("string")), 1, 16), 16, 10).cast("decimal(20,0)")
    return (unsigned % F.lit(n)).cast("int")
