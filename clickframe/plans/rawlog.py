"""Queries over the raw wide impression log ``impression_log``: label and id
cleaning, list cleaning, dense-list profiling, spec inference, and the
prepare-then-encode build of the flat dataset."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.functions.clean import binarize, clean_floats, clean_id, clean_id_list
from clickframe.functions.dense import dense_pad, dense_stats, paired_align
from clickframe.operators import profile
from clickframe.operators.splits import split_by_time
from clickframe.plans.build import build_dataset, with_split
from clickframe.plans.spec import CATEGORICAL, DENSE_SEQ, EMBEDDING, SEQUENCE, DatasetSpec, Feature
from clickframe.session import input_digest, load_table, stable_dir


def _r(a: int, b: int) -> list[int]:
    return list(range(a, b + 1))


# The raw log's expected column layout, by feature number.
USER_SCALARS = [f"user_int_feats_{k}" for k in [1, 3, 4, *_r(48, 59), 82, 86, *_r(92, 109)]]
ITEM_SCALARS = [f"item_int_feats_{k}" for k in [*_r(5, 10), 12, 13, 16, 81, *_r(83, 85)]]
ID_LISTS = ([f"user_int_feats_{k}" for k in [15, 60, *_r(62, 66), 80, *_r(89, 91)]] + ["item_int_feats_11"]
            + [f"domain_a_seq_{k}" for k in _r(38, 46)] + [f"domain_b_seq_{k}" for k in [*_r(67, 79), 88]]
            + [f"domain_c_seq_{k}" for k in [*_r(27, 37), 47]] + [f"domain_d_seq_{k}" for k in _r(17, 26)])
DENSE_LISTS = [f"user_dense_feats_{k}" for k in [*_r(61, 66), 87, *_r(89, 91)]]
DENSE_PAIRS = {f"user_dense_feats_{k}": f"user_int_feats_{k}" for k in [*_r(62, 66), *_r(89, 91)]}
LABEL, META_COLUMNS, ID_COLUMNS = "label_type", ["log_id", "label_time", "timestamp"], ["user_id", "item_id"]
MAX_LEN = 50


def raw_log(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "impression_log")


def present(df: DataFrame, cols) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_counts(raw_log(spark, folder), LABEL).select(LABEL, F.col("n").cast("long"))


LABEL_DISTRIBUTION_SQL = "SELECT label_type, CAST(COUNT(*) AS BIGINT) AS n FROM impression_log GROUP BY label_type"


def binarize_labels(spark: SparkSession, folder: str) -> DataFrame:
    return raw_log(spark, folder).select("log_id", binarize(LABEL, 2).alias("label"))


BINARIZE_LABEL_SQL = "SELECT log_id, CASE WHEN label_type = 2 THEN 1.0 ELSE 0.0 END AS label FROM impression_log"


def clean_ids(spark: SparkSession, folder: str) -> DataFrame:
    df = raw_log(spark, folder)
    return df.select("log_id", *[clean_id(c, df.schema[c].dataType).alias(c) for c in
                                 ["user_id", "item_id", "user_int_feats_82"]])


CLEAN_ID_SQL = """
SELECT log_id, COALESCE(CAST(user_id AS VARCHAR), '0') AS user_id, COALESCE(CAST(item_id AS VARCHAR), '0') AS item_id,
       COALESCE(CAST(user_int_feats_82 AS VARCHAR), '0') AS user_int_feats_82 FROM impression_log
"""


def clean_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    df = raw_log(spark, folder)
    return df.select("log_id", *[clean_id_list(c, MAX_LEN).alias(c) for c in ["domain_a_seq_38", "user_int_feats_62"]])


_LIST_SQL = ("COALESCE(ARRAY_TO_STRING(LIST_TRANSFORM({c}, lambda x: CAST(COALESCE(x, 0) AS VARCHAR))"
             "[GREATEST(LEN({c}) - 49, 1):], '^'), '')")
CLEAN_ID_LIST_SQL = f"""
SELECT log_id, {_LIST_SQL.format(c='domain_a_seq_38')} AS domain_a_seq_38,
       {_LIST_SQL.format(c='user_int_feats_62')} AS user_int_feats_62 FROM impression_log
"""


def clean_float_lists(spark: SparkSession, folder: str) -> DataFrame:
    df = raw_log(spark, folder)
    return df.select("log_id", clean_floats("user_dense_feats_62", max_len=MAX_LEN).alias("user_dense_feats_62"),
                     clean_floats("user_dense_feats_61", pad_dim=32).alias("user_dense_feats_61"))


_CLEAN_ELEM = "lambda x: CAST(CASE WHEN x IS NULL OR ISNAN(x) OR ISINF(x) THEN 0.0 ELSE x END AS FLOAT)"
CLEAN_FLOAT_LIST_SQL = f"""
WITH c AS (SELECT log_id, LIST_TRANSFORM(user_dense_feats_62, {_CLEAN_ELEM}) AS a,
                  LIST_TRANSFORM(user_dense_feats_61, {_CLEAN_ELEM}) AS b FROM impression_log)
SELECT log_id, COALESCE(a[GREATEST(LEN(a) - 49, 1):], []) AS user_dense_feats_62,
       CASE WHEN b IS NULL OR LEN(b) = 0 THEN LIST_TRANSFORM(RANGE(32), lambda x: CAST(0.0 AS FLOAT))
            ELSE LIST_CONCAT(b, LIST_TRANSFORM(RANGE(32), lambda x: CAST(0.0 AS FLOAT)))[1:32] END AS user_dense_feats_61
FROM c
"""


def dense_seq_pad(spark: SparkSession, folder: str) -> DataFrame:
    values, mask = dense_pad("user_dense_feats_62", MAX_LEN)
    return raw_log(spark, folder).select("log_id", values.alias("values"), mask.alias("mask"))


def dense_seq_stats(spark: SparkSession, folder: str) -> DataFrame:
    m, last, cnt = dense_stats("user_dense_feats_62")
    return raw_log(spark, folder).select("log_id", m.alias("mean_v"), last.alias("last_v"), cnt.alias("log_count"))


DENSE_SEQ_PAD_SQL = """
WITH t AS (SELECT log_id, COALESCE(user_dense_feats_62, [])[GREATEST(LEN(COALESCE(user_dense_feats_62, [])) - 49, 1):] AS v
           FROM impression_log),
p AS (SELECT log_id, LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(v)), lambda x: CAST('NaN' AS FLOAT)), v) AS v FROM t)
SELECT log_id, v AS "values", LIST_TRANSFORM(v, lambda x: x IS NOT NULL AND NOT ISNAN(x)) AS mask FROM p
"""

DENSE_SEQ_STATS_SQL = """
WITH t AS (SELECT log_id, LIST_TRANSFORM(user_dense_feats_62, lambda x: CAST(x AS DOUBLE)) AS v FROM impression_log),
u AS (SELECT log_id, v, LIST_FILTER(v, lambda x: x IS NOT NULL AND NOT ISNAN(x)) AS ok FROM t)
SELECT log_id,
       CASE WHEN COALESCE(LEN(ok), 0) = 0 THEN 0.0
            ELSE LIST_SUM(LIST_TRANSFORM(ok, lambda x: SIGN(x) * LN(1 + ABS(x)))) / LEN(ok) END AS mean_v,
       CASE WHEN v IS NULL OR LEN(v) = 0 OR v[-1] IS NULL OR ISNAN(v[-1]) THEN 0.0
            ELSE SIGN(v[-1]) * LN(1 + ABS(v[-1])) END AS last_v,
       LN(1 + COALESCE(LEN(ok), 0)) AS log_count
FROM u
"""


def paired_align_62(spark: SparkSession, folder: str) -> DataFrame:
    ids, vals, gap = paired_align("user_int_feats_62", "user_dense_feats_62")
    return raw_log(spark, folder).select("log_id", ids.alias("ids"), vals.alias("values"), gap.alias("length_gap"))


PAIRED_ALIGN_SQL = """
WITH t AS (SELECT log_id, COALESCE(user_int_feats_62, []) AS i, COALESCE(user_dense_feats_62, []) AS v FROM impression_log),
k AS (SELECT *, LEAST(LEN(i), LEN(v)) AS k FROM t)
SELECT log_id, i[LEN(i) - k + 1:] AS ids, v[LEN(v) - k + 1:] AS "values", CAST(LEN(i) - LEN(v) AS INTEGER) AS length_gap FROM k
"""


def audit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return profile.audit_pairs(raw_log(spark, folder), [("user_int_feats_62", "user_dense_feats_62"),
                                                        ("user_int_feats_89", "user_dense_feats_89")])


AUDIT_PAIRS_SQL = """
SELECT 'user_int_feats_62' AS id_column, 'user_dense_feats_62' AS value_column, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE COALESCE(LEN(user_int_feats_62), 0) <> COALESCE(LEN(user_dense_feats_62), 0)) AS BIGINT) AS n_mismatch,
       CAST(COUNT(*) FILTER (WHERE COALESCE(LEN(user_int_feats_62), 0) = 0 AND COALESCE(LEN(user_dense_feats_62), 0) = 0) AS BIGINT) AS n_both_empty
FROM impression_log
UNION ALL
SELECT 'user_int_feats_89', 'user_dense_feats_89', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE COALESCE(LEN(user_int_feats_89), 0) <> COALESCE(LEN(user_dense_feats_89), 0)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE COALESCE(LEN(user_int_feats_89), 0) = 0 AND COALESCE(LEN(user_dense_feats_89), 0) = 0) AS BIGINT)
FROM impression_log
"""


def profile_dense_columns(df: DataFrame) -> DataFrame:
    cols = present(df, DENSE_LISTS)
    return profile.profile_dense(df, cols, {c: DENSE_PAIRS[c] for c in cols if c in DENSE_PAIRS})


def profile_dense(spark: SparkSession, folder: str) -> DataFrame:
    return profile_dense_columns(raw_log(spark, folder))


PROFILE_DENSE_SQL = """
WITH cols AS (
  SELECT 'user_dense_feats_61' AS column_name, user_dense_feats_61 AS v, FALSE AS paired FROM impression_log
  UNION ALL SELECT 'user_dense_feats_62', user_dense_feats_62, TRUE FROM impression_log
  UNION ALL SELECT 'user_dense_feats_89', user_dense_feats_89, TRUE FROM impression_log),
p AS (SELECT column_name, BOOL_OR(paired) AS paired,
             LIST_SORT(LIST_DISTINCT(LIST(CAST(LEN(v) AS INTEGER)) FILTER (WHERE v IS NOT NULL AND LEN(v) > 0))) AS dims,
             CAST(COUNT(*) FILTER (WHERE v IS NULL OR LEN(v) = 0) AS BIGINT) AS n_missing
      FROM cols GROUP BY column_name)
SELECT column_name, COALESCE(dims, []) AS dims_seen, CAST(COALESCE(LIST_MAX(dims), 0) AS INTEGER) AS max_dim, n_missing,
       CASE WHEN dims IS NULL OR LEN(dims) = 0 THEN 'empty' WHEN LEN(dims) = 1 AND NOT paired THEN 'fixed'
            WHEN paired THEN 'paired_seq' ELSE 'variable' END AS dense_class
FROM p
"""


def infer_spec_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One spec row per expected column and per present label, id or meta column."""
    prof = {r["column_name"]: r for r in profile_dense_columns(df).collect()}
    have = set(df.columns)
    rows = []
    for c in [LABEL, *META_COLUMNS, *ID_COLUMNS]:
        if c in have:
            kind = "label" if c == LABEL else ("meta" if c in META_COLUMNS else "categorical")
            rows.append((c, kind, None, None, None))
    for c in USER_SCALARS + ITEM_SCALARS:
        rows.append((c, "categorical" if c in have else "absent", None, None, None))
    for c in ID_LISTS:
        rows.append((c, "sequence", MAX_LEN, None, None) if c in have else (c, "absent", None, None, None))
    for c in DENSE_LISTS:
        if c not in have:
            rows.append((c, "absent", None, None, None))
            continue
        klass = prof[c]["dense_class"]
        if klass == profile.FIXED:
            rows.append((c, EMBEDDING, None, int(prof[c]["max_dim"]), None))
        else:
            rows.append((c, DENSE_SEQ, MAX_LEN, None, DENSE_PAIRS.get(c) if c in DENSE_PAIRS else None))
    schema = "column_name string, feature_type string, max_len int, dim int, paired_with string"
    return spark.createDataFrame(rows, schema)


def infer_spec(spark: SparkSession, folder: str) -> DataFrame:
    return infer_spec_table(spark, raw_log(spark, folder))


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Only the spec's label, feature and meta columns of every part file."""
    from clickframe.sources.readers import read_samples
    columns = {"label_type": "bigint", "user_id": "bigint", "item_id": "bigint", "user_int_feats_1": "bigint",
               "item_int_feats_5": "bigint", "user_int_feats_62": "array<bigint>",
               "user_dense_feats_62": "array<float>", "timestamp": "bigint"}
    return read_samples(spark, f"{folder}/impression_log.parquet", columns, "parquet")


SCAN_PARQUET_SQL = """SELECT label_type, user_id, item_id, user_int_feats_1, item_int_feats_5, user_int_feats_62,
user_dense_feats_62, timestamp FROM impression_log"""

# ---------------------------------------------------------------- flat log preparation

def prepare_frame(df: DataFrame) -> tuple[DataFrame, list[str], list[str], list[str]]:
    """Label, id strings, joined id lists and cleaned dense lists, plus a time split."""
    scalars = present(df, ID_COLUMNS + [c for c in USER_SCALARS + ITEM_SCALARS])
    scalars = [c for c in df.columns if c in set(scalars)]
    lists = [c for c in df.columns if c in set(ID_LISTS)]
    dense = [c for c in df.columns if c in set(DENSE_LISTS)]
    prof = {r["column_name"]: r for r in profile_dense_columns(df).collect()} if dense else {}
    cols = ["log_id", binarize(LABEL, 2).cast("float").alias("label")]
    cols += [clean_id(c, df.schema[c].dataType).alias(c) for c in scalars]
    cols += [clean_id_list(c, MAX_LEN).alias(c) for c in lists]
    for c in dense:
        p = prof[c]
        if p["dense_class"] == profile.FIXED:
            cols.append(clean_floats(c, pad_dim=int(p["max_dim"])).alias(c))
        else:
            cols.append(clean_floats(c, max_len=MAX_LEN).alias(c))
    ts = F.coalesce(F.col("timestamp"), F.lit(0)).alias("_ts")
    prepared = df.select(*cols, ts)
    split = split_by_time(prepared, [F.col("_ts"), F.col("log_id")], 0.8, 0.1).drop("_ts")
    return split, scalars, lists, dense


def prepare_log(spark: SparkSession, df: DataFrame, out: str) -> None:
    """Write train, valid and test Parquet folders (no timestamp), the inferred
    spec, the absent-column report and per-split read-back stats under ``out``."""
    prepared, _, _, _ = prepare_frame(df)
    prepared.write.mode("overwrite").partitionBy("split").parquet(f"{out}/data")
    spec = infer_spec_table(spark, df)
    spec.write.mode("overwrite").parquet(f"{out}/feature_spec")
    spec.where(F.col("feature_type") == "absent").write.mode("overwrite").parquet(f"{out}/absent_columns")
    if "user_dense_feats_61" in df.columns:
        profile.split_stats(spark.read.parquet(f"{out}/data"), 4096, "user_dense_feats_61").write.mode("overwrite").parquet(f"{out}/split_stats")


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    """The written rows of every split that has any, with a ``split`` column."""
    from clickframe.plans.encoder import _write_text, read_manifest
    out = stable_dir(spark, f"flat_log/{input_digest(spark, folder, "impression_log")}")
    man = read_manifest(spark, out)
    if man is None or not man.get("complete"):
        prepare_log(spark, raw_log(spark, folder), out)
        _write_text(spark, f"{out}/manifest", '{"dataset_id": "flat_log", "complete": true}')
    return spark.read.parquet(f"{out}/data")


def prepare_flat_log(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows of every split, read back from the written folders."""
    df = _prepared(spark, folder)
    first = ["log_id", "split", "label"]
    return df.select(*first, *[c for c in df.columns if c not in first])


def split_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.split_stats(_prepared(spark, folder), 4096, "user_dense_feats_61")


def flat_spec(columns: list[str], dataset_id: str = "flat_v1") -> DatasetSpec:
    feats = []
    for c in columns:
        if c in ID_COLUMNS or c in USER_SCALARS or c in ITEM_SCALARS:
            feats.append(Feature(c, CATEGORICAL, "item" if c.startswith("item") else "user"))
    for c in columns:
        if c in ID_LISTS:
            share = "item_id" if c.startswith("domain_") else None
            feats.append(Feature(c, SEQUENCE, "user", max_len=MAX_LEN, padding="pre", share_embedding=share))
    for c in columns:
        if c in DENSE_LISTS:
            feats.append(Feature(c, DENSE_SEQ, "user"))
    return DatasetSpec(dataset_id, "log_id", tuple(feats), ("label",))


def build_flat_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the prepared train split and write every split encoded (reused when finished)."""
    prepared = _prepared(spark, folder)
    parts = {s: prepared.where(F.col("split") == s).drop("split") for s in ("train", "valid", "test")}
    spec = flat_spec(parts["train"].columns)
    out = stable_dir(spark, f"flat_build/{spec.dataset_id}-{input_digest(spark, folder, "impression_log")}")
    _, written = build_dataset(spark, spec, parts, out)
    df = with_split(written)
    cats = [f.name for f in spec.features if f.type == CATEGORICAL]
    seqs = [f.name for f in spec.features if f.type == SEQUENCE]
    dense = [f.name for f in spec.features if f.type == DENSE_SEQ]
    dense_order = [c for c in ["user_dense_feats_62", "user_dense_feats_89", "user_dense_feats_61"] if c in dense]
    dense_order += [c for c in dense if c not in dense_order]
    return df.select("log_id", "split", "label", *cats, *seqs, *dense_order)


def grouped_log_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """One id array per field group of the encoded log, and dense-history statistics, as models that mix groups take them.

    Columns of a group come by their number, and lists are joined end to end with their padding.
    """
    df = build_flat_dataset(spark, folder)

    def numbered(*names: str) -> list[str]:
        return sorted(present(df, names), key=lambda c: (re.sub(r"\d+$", "", c), int(c.rsplit("_", 1)[1])))

    lists = {group: numbered(*(c for c in ID_LISTS if c.startswith(start))) for group, start in
             (("user_seq", "user_"), ("item_seq", "item_"), ("domain_a", "domain_a"), ("domain_b", "domain_b"), ("domain_cd", ("domain_c", "domain_d")))}
    stats = [part.cast("double") for c in ("user_dense_feats_62", "user_dense_feats_89") for part in dense_stats(c)]
    return df.select("log_id", "split", F.array(*ID_COLUMNS).alias("ids"), F.array(*numbered(*USER_SCALARS)).alias("user_cate"),
                     F.array(*numbered(*ITEM_SCALARS)).alias("item_cate"), *(F.concat(*c).alias(group) for group, c in lists.items()),
                     F.array(*stats).alias("dense_stats"), "label")


def sequence_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited-string and list sequences in one token-list form, tagged by source column."""
    from clickframe.functions.clean import as_tokens
    from clickframe.plans.ads import ads
    a = ads(spark, folder)
    r = raw_log(spark, folder)
    s1 = a.select(F.lit("click_sequence").alias("source_column"), F.col("sample_id").alias("row_id"),
                  as_tokens("click_sequence", a.schema["click_sequence"].dataType).alias("tokens"))
    s2 = r.select(F.lit("domain_b_seq_67").alias("source_column"), F.col("log_id").alias("row_id"),
                  as_tokens("domain_b_seq_67", r.schema["domain_b_seq_67"].dataType).alias("tokens"))
    return s1.unionByName(s2)


SEQUENCE_NORMALIZE_SQL = """
SELECT 'click_sequence' AS source_column, sample_id AS row_id,
       CASE WHEN click_sequence IS NULL OR click_sequence = '' THEN [] ELSE STRING_SPLIT(click_sequence, '^') END AS tokens
FROM ad_impressions
UNION ALL
SELECT 'domain_b_seq_67', log_id, COALESCE(LIST_TRANSFORM(domain_b_seq_67, lambda x: COALESCE(CAST(x AS VARCHAR), '')), [])
FROM impression_log
"""


# Columns of the flat sample log as delivered, for the reference SQL below.
FLAT_SCALARS = ["user_id", "item_id"] + [f"user_int_feats_{k}" for k in [1, 3, 4, 48, 49, 50, 82, 86, 92, 93]] + \
    [f"item_int_feats_{k}" for k in [5, 6, 7, 12, 16, 81]]
FLAT_LISTS = ["user_int_feats_15", "user_int_feats_62", "user_int_feats_89", "item_int_feats_11", "domain_a_seq_38",
              "domain_b_seq_67", "domain_c_seq_27", "domain_d_seq_17"]
FLAT_DENSE = ["user_dense_feats_62", "user_dense_feats_89", "user_dense_feats_61"]


def _dense_sql(c: str) -> str:
    v = f"LIST_TRANSFORM({c}, {_CLEAN_ELEM})"
    tail = f"COALESCE({v}[GREATEST(LEN({v}) - 49, 1):], [])"
    if c in DENSE_PAIRS:
        return f"{tail} AS {c}"
    zeros = f"LIST_TRANSFORM(RANGE(pr.w_{c}), lambda q: CAST(0.0 AS FLOAT))"
    fixed = f"CASE WHEN {c} IS NULL OR LEN({c}) = 0 THEN {zeros} ELSE LIST_CONCAT({v}, {zeros})[1:pr.w_{c}] END"
    return f"CASE WHEN pr.w_{c} IS NOT NULL THEN {fixed} ELSE {tail} END AS {c}"


_PREPARED_CTE = """pr AS (SELECT """ + ", ".join(
    f"CASE WHEN LEN(LIST_DISTINCT(LIST(LEN({c})) FILTER (WHERE LEN({c}) > 0))) = 1 "
    f"THEN LIST_DISTINCT(LIST(LEN({c})) FILTER (WHERE LEN({c}) > 0))[1] END AS w_{c}" for c in FLAT_DENSE) + """ FROM impression_log),
rn AS (SELECT *, ROW_NUMBER() OVER (ORDER BY COALESCE(timestamp, 0), log_id) AS pos, COUNT(*) OVER () AS n FROM impression_log),
prep AS (SELECT log_id, CASE WHEN pos <= FLOOR(0.8 * n) THEN 'train' WHEN pos <= FLOOR(0.9 * n) THEN 'valid' ELSE 'test' END AS split,
                CAST(CASE WHEN label_type = 2 THEN 1.0 ELSE 0.0 END AS FLOAT) AS label, """ + ", ".join(
    [f"COALESCE(CAST({c} AS VARCHAR), '0') AS {c}" for c in FLAT_SCALARS]
    + [f"{_LIST_SQL.format(c=c)} AS {c}" for c in FLAT_LISTS] + [_dense_sql(c) for c in FLAT_DENSE]) + """
         FROM rn CROSS JOIN pr)"""

PREPARE_FLAT_LOG_SQL = "WITH " + _PREPARED_CTE + "\nSELECT * FROM prep"


def _flat_build_sql() -> str:
    toks = " UNION ALL ".join([f"SELECT '{c}' AS field, {c} AS token FROM tr" for c in FLAT_SCALARS]
                              + [f"SELECT '{c}', UNNEST(STRING_SPLIT({c}, '^')) FROM tr" for c in FLAT_LISTS])
    domains = [c for c in FLAT_LISTS if c.startswith("domain_")]
    dom_vals = ", ".join(f"('{c}', {i})" for i, c in enumerate(domains))
    vocab_of = {c: ("item_id" if c in domains else c) for c in FLAT_LISTS}
    scal = ", ".join(f"CAST(COALESCE(v_{c}.id, (SELECT oov FROM oo WHERE field = '{c}')) AS BIGINT) AS {c}" for c in FLAT_SCALARS)
    sjoin = " ".join(f"LEFT JOIN v AS v_{c} ON v_{c}.field = '{c}' AND v_{c}.token = p.{c}" for c in FLAT_SCALARS)
    seq_src = " UNION ALL ".join(f"SELECT log_id, '{c}' AS col, '{vocab_of[c]}' AS vname, {c} AS s FROM (SELECT DISTINCT log_id, {c} FROM prep)"
                                 for c in FLAT_LISTS)
    seq_cols = ", ".join(f"COALESCE(q_{i}.ids, z.z) AS {c}" for i, c in enumerate(FLAT_LISTS))
    seq_join = " ".join(f"LEFT JOIN sp2 q_{i} ON q_{i}.log_id = p.log_id AND q_{i}.col = '{c}'" for i, c in enumerate(FLAT_LISTS))
    return "WITH " + _PREPARED_CTE + f""",
tr AS (SELECT * FROM prep WHERE split = 'train'),
tok AS ({toks}),
cnt AS (SELECT field, token, COUNT(*) AS n FROM tok WHERE token <> '' GROUP BY ALL),
v0 AS (SELECT field, token, ROW_NUMBER() OVER (PARTITION BY field ORDER BY n DESC, token) AS id FROM cnt),
dm AS (SELECT * FROM (VALUES {dom_vals}) t(field, fo)),
cand AS (SELECT v0.token, MIN([dm.fo, v0.id]) AS k FROM v0 JOIN dm USING (field)
         WHERE v0.token NOT IN (SELECT token FROM v0 WHERE field = 'item_id') GROUP BY v0.token),
na AS (SELECT 'item_id' AS field, token, (SELECT COUNT(*) FROM v0 WHERE field = 'item_id') + ROW_NUMBER() OVER (ORDER BY k) AS id FROM cand),
v AS (SELECT * FROM v0 WHERE field NOT IN (SELECT field FROM dm) UNION ALL SELECT * FROM na),
oo AS (SELECT field, MAX(id) + 1 AS oov FROM v GROUP BY field
       UNION ALL SELECT c, 1 FROM (VALUES {", ".join(f"('{c}')" for c in FLAT_SCALARS + FLAT_LISTS)}) t(c)
       WHERE c NOT IN (SELECT field FROM v)),
sq AS ({seq_src}),
sl AS (SELECT log_id, col, vname, CASE WHEN s = '' THEN [] ELSE STRING_SPLIT(s, '^') END AS t FROM sq),
st AS (SELECT log_id, col, vname, UNNEST(t[GREATEST(LEN(t) - 49, 1):]) AS token,
              GENERATE_SUBSCRIPTS(t[GREATEST(LEN(t) - 49, 1):], 1) AS pos FROM sl),
se AS (SELECT st.log_id, st.col, st.pos,
              CASE WHEN st.token = '' THEN 0 ELSE COALESCE(v.id, (SELECT oov FROM oo WHERE oo.field = st.vname)) END AS id
       FROM st LEFT JOIN v ON v.field = st.vname AND v.token = st.token),
sg AS (SELECT log_id, col, LIST(CAST(id AS BIGINT) ORDER BY pos) AS ids FROM se GROUP BY log_id, col),
sp2 AS (SELECT log_id, col, LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(ids)), lambda q: CAST(0 AS BIGINT)), ids) AS ids FROM sg),
z AS (SELECT LIST_TRANSFORM(RANGE(50), lambda q: CAST(0 AS BIGINT)) AS z)
SELECT p.log_id, p.split, p.label, {scal}, {seq_cols}, {", ".join("p." + c for c in FLAT_DENSE)}
FROM prep p CROSS JOIN z {sjoin} {seq_join}
"""


BUILD_FLAT_DATASET_SQL = _flat_build_sql()


def _infer_spec_sql() -> str:
    present_cols = set(FLAT_SCALARS + FLAT_LISTS + FLAT_DENSE + [LABEL, *META_COLUMNS])
    rows = []
    for c in [LABEL, *META_COLUMNS, *ID_COLUMNS]:
        kind = "label" if c == LABEL else ("meta" if c in META_COLUMNS else "categorical")
        rows.append(f"('{c}', '{kind}', NULL, NULL)")
    for c in USER_SCALARS + ITEM_SCALARS:
        rows.append(f"('{c}', '{'categorical' if c in present_cols else 'absent'}', NULL, NULL)")
    for c in ID_LISTS:
        rows.append(f"('{c}', 'sequence', 50, NULL)" if c in present_cols else f"('{c}', 'absent', NULL, NULL)")
    for c in DENSE_LISTS:
        if c not in present_cols:
            rows.append(f"('{c}', 'absent', NULL, NULL)")
    dense = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CASE WHEN dims IS NOT NULL AND LEN(dims) = 1 AND {str(c not in DENSE_PAIRS).upper()} "
        f"THEN 'embedding' ELSE 'dense_seq' END AS feature_type, "
        f"CASE WHEN dims IS NOT NULL AND LEN(dims) = 1 AND {str(c not in DENSE_PAIRS).upper()} THEN NULL ELSE 50 END AS max_len, "
        f"CASE WHEN dims IS NOT NULL AND LEN(dims) = 1 AND {str(c not in DENSE_PAIRS).upper()} THEN dims[1] END AS dim, "
        + (f"'{DENSE_PAIRS[c]}'" if c in DENSE_PAIRS else "CAST(NULL AS VARCHAR)") + " AS paired_with "
        f"FROM (SELECT LIST_DISTINCT(LIST(LEN({c})) FILTER (WHERE LEN({c}) > 0)) AS dims FROM impression_log)"
        for c in DENSE_LISTS if c in present_cols)
    return f"""
SELECT column_name, feature_type, CAST(max_len AS INTEGER) AS max_len, CAST(dim AS INTEGER) AS dim,
       CAST(NULL AS VARCHAR) AS paired_with
FROM (VALUES {", ".join(rows)}) t(column_name, feature_type, max_len, dim)
UNION ALL
SELECT column_name, feature_type, CAST(max_len AS INTEGER), CAST(dim AS INTEGER), paired_with FROM ({dense})
"""


INFER_SPEC_SQL = _infer_spec_sql()


def _dense_numbers_sql(c: str) -> str:
    ok, value = f"LIST_FILTER({c}, lambda x: NOT ISNAN(x))", "SIGN({x}) * LN(1 + ABS(CAST({x} AS DOUBLE)))"
    return (f"CASE WHEN LEN({ok}) > 0 THEN LIST_SUM(LIST_TRANSFORM({ok}, lambda x: {value.format(x='x')})) / LEN({ok}) ELSE 0 END, "
            f"CASE WHEN LEN({c}) > 0 THEN {value.format(x=c + '[-1]')} ELSE 0 END, LN(1 + LEN({ok}))")


GROUPED_LOG_INPUTS_SQL = f"""
WITH e AS ({BUILD_FLAT_DATASET_SQL})
SELECT log_id, split, [user_id, item_id] AS ids, [{", ".join(c for c in FLAT_SCALARS if c.startswith("user_int"))}] AS user_cate,
       [{", ".join(c for c in FLAT_SCALARS if c.startswith("item_int"))}] AS item_cate,
       FLATTEN([user_int_feats_15, user_int_feats_62, user_int_feats_89]) AS user_seq, item_int_feats_11 AS item_seq, domain_a_seq_38 AS domain_a,
       domain_b_seq_67 AS domain_b, FLATTEN([domain_c_seq_27, domain_d_seq_17]) AS domain_cd,
       [{_dense_numbers_sql("user_dense_feats_62")}, {_dense_numbers_sql("user_dense_feats_89")}] AS dense_stats, label
FROM e
"""
