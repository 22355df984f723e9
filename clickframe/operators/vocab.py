"""Vocabularies as long tables ``(vocab, token, id, freq)``.

Ids follow count descending, then token ascending (byte order, which is code
point order). PAD is 0, kept ids run 1..V and OOV is one past the last id.
Ranks are distributed (see ``ordering``), so a vocabulary of any size is
numbered without a single-partition window. Only the OOV id of each
vocabulary, one number per feature, comes back to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickframe.functions.clean import split_tokens
from clickframe.operators.ordering import rank_within

VOCAB_SCHEMA = T.StructType([
    T.StructField("vocab", T.StringType()), T.StructField("token", T.StringType()),
    T.StructField("id", T.LongType()), T.StructField("freq", T.LongType())])


@dataclass
class Vocabulary:
    """A set of named vocabularies: the long table and each one's OOV id."""

    table: DataFrame
    oov: dict[str, int]

    def size(self, name: str) -> int:
        return self.oov[name] + 1

    def of(self, name: str) -> DataFrame:
        return self.table.where(F.col("vocab") == F.lit(name))


def field_tokens(df: DataFrame, scalars: Sequence[str] = (), sequences: Mapping[str, str] | None = None) -> DataFrame:
    """Rows (field, toks): the tokens of each value, repeats inside a sequence included.

    Scalars are cast to text and a null counts as ''; ``sequences`` maps a
    column to its separator, and a null or empty sequence counts as one ''.
    """
    parts = []
    for c in scalars:
        tok = F.coalesce(F.col(c).cast("string"), F.lit(""))
        parts.append(F.struct(F.lit(c).alias("field"), F.array(tok).alias("toks")))
    for c, sep in (sequences or {}).items():
        if isinstance(df.schema[c].dataType, T.ArrayType):
            toks = F.transform(F.col(c), lambda x: F.coalesce(x.cast("string"), F.lit("")))
            missing = F.col(c).isNull() | (F.size(F.col(c)) == 0)
        else:
            toks, missing = split_tokens(F.col(c), sep), F.col(c).isNull() | (F.col(c) == F.lit(""))
        parts.append(F.struct(F.lit(c).alias("field"), F.when(missing, F.array(F.lit(""))).otherwise(toks).alias("toks")))
    return df.select(F.explode(F.array(*parts)).alias("_f")).select("_f.field", "_f.toks")


def token_counts(df: DataFrame, scalars: Sequence[str] = (), sequences: Mapping[str, str] | None = None) -> DataFrame:
    """Occurrences ``n`` per (field, token) of :func:`field_tokens`."""
    return (field_tokens(df, scalars, sequences).select("field", F.explode("toks").alias("token"))
            .groupBy("field", "token").agg(F.count(F.lit(1)).alias("n")))


def longest_values(df: DataFrame, scalars: Sequence[str] = (), sequences: Mapping[str, str] | None = None) -> DataFrame:
    """``max_len`` per field: the most tokens in one value."""
    return field_tokens(df, scalars, sequences).groupBy("field").agg(F.max(F.size("toks")).cast("int").alias("max_len"))


def fit_vocab(counts: DataFrame, min_freq: int | Mapping[str, int] = 1, na_value: str = "",
              max_features: int | None = None) -> Vocabulary:
    """Number each field's tokens 1..V by count descending, then token ascending.

    ``counts`` has columns (field, token, n). Tokens below ``min_freq`` and the
    NA token are dropped; a ``max_features`` cap keeps the first tokens in that
    order before the NA token is removed.
    """
    if isinstance(min_freq, Mapping):
        floor = F.coalesce(F.element_at(F.create_map(*[x for k, v in min_freq.items()
                                                          for x in (F.lit(k), F.lit(v))]), F.col("field")), F.lit(1))
    else:
        floor = F.lit(min_freq)
    counts = counts.select("field", "token", "n").persist()
    kept = counts.where(F.col("n") >= floor)
    order = [F.col("n").desc(), F.col("token").asc()]
    if max_features is None:
        kept = kept.where(F.col("token") != F.lit(na_value))
        ranked = rank_within(kept.select("field", "token", "n"), ["field"], order, "id")
    else:
        ranked = rank_within(kept.select("field", "token", "n"), ["field"], order, "_r")
        na_rank = ranked.where(F.col("token") == F.lit(na_value)).select("field", F.col("_r").alias("_na"))
        ranked = (ranked.where((F.col("_r") <= max_features) & (F.col("token") != F.lit(na_value)))
                  .join(na_rank, "field", "left")
                  .withColumn("id", F.col("_r") - F.when(F.col("_na") < F.col("_r"), 1).otherwise(0))
                  .drop("_r", "_na"))
    table = ranked.select(F.col("field").alias("vocab"), "token", F.col("id").cast("long"),
                          F.col("n").cast("long").alias("freq"))
    names = sorted(r[0] for r in counts.select("field").distinct().collect())
    counts.unpersist()
    return _with_oov(table, names)


def _with_oov(table: DataFrame, names: Sequence[str] = ()) -> Vocabulary:
    oov = {n: 1 for n in names}
    for name, top in table.groupBy("vocab").agg(F.max("id")).collect():
        oov[name] = int(top) + 1
    return Vocabulary(table, oov)


def merge_shared(vocab: Vocabulary, owner: str, others: Sequence[str]) -> Vocabulary:
    """Fold ``others`` into ``owner``'s vocabulary, field by field in order.

    Owner ids stay. Each other field's tokens that are not yet present follow
    from the owner's old OOV id in that field's own id order; OOV moves last.
    Afterwards every listed field uses the owner's merged vocabulary.
    """
    return merge_shared_groups(vocab, {owner: list(others)})


def merge_shared_groups(vocab: Vocabulary, groups: Mapping[str, Sequence[str]]) -> Vocabulary:
    """:func:`merge_shared` for several owners at once, with one ranking for all of them.

    Folding fields one after another equals ranking every candidate token by
    (first field holding it, its id there) among tokens the owner lacks.
    """
    t = vocab.table
    cands = None
    for owner, others in groups.items():
        for i, name in enumerate(others):
            part = t.where(F.col("vocab") == name).select(F.lit(owner).alias("_owner"), "token", F.lit(i).alias("_fo"),
                                                          F.col("id").alias("_fid"), "freq")
            cands = part if cands is None else cands.unionByName(part)
    owned = t.where(F.col("vocab").isin(list(groups))).select(F.col("vocab").alias("_owner"), "token")
    fresh = (cands.join(owned, ["_owner", "token"], "left_anti")
             .groupBy("_owner", "token").agg(F.min(F.struct("_fo", "_fid", "freq")).alias("_k"))
             .select("_owner", "token", "_k._fo", "_k._fid", "_k.freq"))
    ranked = rank_within(fresh, ["_owner"], [F.col("_fo").asc(), F.col("_fid").asc()], "_r").cache()
    base = F.element_at(F.create_map(*[x for o in groups for x in (F.lit(o), F.lit(vocab.oov[o]))]), F.col("_owner"))
    added = ranked.select("_owner", "token", (F.col("_r") + base - F.lit(1)).cast("long").alias("id"), "freq")
    n_added = dict(ranked.groupBy("_owner").count().collect())
    members = [(o, n) for o, others in groups.items() for n in [o, *others]]
    all_names = [n for _, n in members]
    new_table = t.where(~F.col("vocab").isin(all_names))
    member_map = vocab.table.sparkSession.createDataFrame(members, "_owner string, vocab string")
    own = t.where(F.col("vocab").isin(list(groups))).select(F.col("vocab").alias("_owner"), "token", "id", "freq")
    merged = own.unionByName(added).join(F.broadcast(member_map), "_owner").select("vocab", "token", "id", "freq")
    oov = dict(vocab.oov)
    for o, n in members:
        oov[n] = vocab.oov[o] + int(n_added.get(o, 0))
    return Vocabulary(new_table.unionByName(merged), oov)


def extend_vocab(vocab: Vocabulary, name: str, new_tokens: DataFrame, order=None,
                 keep_empty: bool = False) -> tuple[Vocabulary, DataFrame]:
    """Append ``new_tokens`` (column ``token``) absent from vocabulary ``name``.

    New tokens are numbered from the old OOV id in ``order`` (token ascending
    by default); OOV moves to one past the last id. Empty tokens are missing
    values unless ``keep_empty``. Returns the new vocabulary and the appended rows.
    """
    cur = vocab.of(name).select("token")
    fresh = (new_tokens.where(F.col("token").isNotNull() & ((F.col("token") != "") | F.lit(keep_empty)))
             .join(cur, "token", "left_anti"))
    if "freq" not in fresh.columns:
        fresh = fresh.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    order = order or [F.col("token").asc()]
    ranked = rank_within(fresh, [], order, "_r")
    base = vocab.oov[name]
    added = ranked.select(F.lit(name).alias("vocab"), "token",
                          (F.col("_r") + F.lit(base - 1)).cast("long").alias("id"),
                          F.col("freq").cast("long"))
    added = added.cache()
    n_added = added.count()
    oov = dict(vocab.oov)
    oov[name] = base + n_added
    return Vocabulary(vocab.table.unionByName(added), oov), added


def add_pretrained(vocab: Vocabulary, name: str, keys: DataFrame) -> tuple[Vocabulary, int]:
    """Append pretrained-only keys after the OOV id, which does not move.

    Keys (column ``token``) absent from the vocabulary get ids OOV+1, OOV+2, ...
    in token order. Returns the vocabulary and its new size (last id + 1).
    """
    cur = vocab.of(name).select("token")
    fresh = keys.select("token").where(F.col("token").isNotNull()).distinct().join(cur, "token", "left_anti")
    ranked = rank_within(fresh, [], [F.col("token").asc()], "_r")
    base = vocab.oov[name]
    added = ranked.select(F.lit(name).alias("vocab"), "token", (F.col("_r") + F.lit(base)).cast("long").alias("id"),
                          F.lit(0).cast("long").alias("freq"))
    n_added = added.count()
    return Vocabulary(vocab.table.unionByName(added), dict(vocab.oov)), base + n_added + 1


def identity_vocab(df: DataFrame, column: str, name: str | None = None) -> Vocabulary:
    """Integer tokens as their own ids; OOV = the largest id + 1."""
    name = name or column
    table = (df.select(F.col(column).cast("long").alias("id")).where(F.col("id").isNotNull()).distinct()
             .select(F.lit(name).alias("vocab"), F.col("id").cast("string").alias("token"), "id",
                     F.lit(0).cast("long").alias("freq")))
    top = df.agg(F.max(F.col(column).cast("long"))).collect()[0][0]
    return Vocabulary(table, {name: (int(top) + 1) if top is not None else 1})


def declared_vocab(spark, name: str, size: int) -> Vocabulary:
    """Pre-encoded data: ids 0..size-2 stand for themselves, OOV = size - 1 (no scan)."""
    table = spark.range(0, max(size - 1, 0)).select(
        F.lit(name).alias("vocab"), F.col("id").cast("string").alias("token"), F.col("id").cast("long"),
        F.lit(0).cast("long").alias("freq"))
    return Vocabulary(table, {name: size - 1})
