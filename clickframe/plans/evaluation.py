"""Queries over supplied predictions ``model_scores`` and parameters ``feature_params``:
exact ranking metrics per model and task, the combined report and training objectives."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators import metrics as M
from clickframe.session import load_table

KEYS = ["model_id", "task"]


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Usable prediction rows as (model_id, task, group, sample_id, y, p)."""
    df = load_table(spark, folder, "model_scores").select(
        *KEYS, F.col("group_index").alias("group"), "sample_id", F.col("y_true").alias("y"), F.col("y_pred").alias("p"))
    return M.usable(df)


def metric_logloss(spark: SparkSession, folder: str) -> DataFrame:
    return M.logloss(predictions(spark, folder), KEYS).select(*KEYS, F.col("n").cast("long"), "logloss")


USABLE = "(SELECT * FROM model_scores WHERE y_true IS NOT NULL AND y_pred IS NOT NULL AND NOT ISNAN(y_pred))"

METRIC_LOGLOSS_SQL = f"""
SELECT model_id, task, CAST(COUNT(*) AS BIGINT) AS n,
       AVG(-(y_true * LN(LEAST(GREATEST(y_pred, 1e-7), 1 - 1e-7)) + (1 - y_true) * LN(1 - LEAST(GREATEST(y_pred, 1e-7), 1 - 1e-7)))) AS logloss
FROM {USABLE} GROUP BY model_id, task
"""


def metric_auc(spark: SparkSession, folder: str) -> DataFrame:
    return M.auc(predictions(spark, folder), KEYS)


_AUC_PARTS = """
d AS (SELECT {keys}, y_pred AS s, SUM(CASE WHEN y_true > 0.5 THEN 1 ELSE 0 END) AS pc,
             SUM(CASE WHEN y_true > 0.5 THEN 0 ELSE 1 END) AS nc FROM {src} GROUP BY {keys}, y_pred),
c AS (SELECT *, COALESCE(SUM(nc) OVER (PARTITION BY {keys} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM d),
a AS (SELECT {keys}, SUM(pc) AS pp, SUM(nc) AS nn, SUM(pc * (below + 0.5 * nc)) AS num FROM c GROUP BY {keys})
"""

METRIC_AUC_SQL = "WITH " + _AUC_PARTS.format(keys="model_id, task", src=USABLE) + """
SELECT model_id, task, CASE WHEN pp > 0 AND nn > 0 THEN num / (pp * nn) END AS auc FROM a
"""


def metric_gauc(spark: SparkSession, folder: str) -> DataFrame:
    return M.group_auc(predictions(spark, folder), KEYS, "group").select(*KEYS, F.col("n_groups").cast("long"), "gauc")


METRIC_GAUC_SQL = "WITH " + _AUC_PARTS.format(keys="model_id, task, group_index", src=USABLE) + """
SELECT model_id, task, CAST(COUNT(*) FILTER (WHERE pp > 0 AND nn > 0) AS BIGINT) AS n_groups,
       SUM(CASE WHEN pp > 0 AND nn > 0 THEN num / (pp * nn) * (pp + nn) END) / SUM(CASE WHEN pp > 0 AND nn > 0 THEN pp + nn END) AS gauc
FROM a GROUP BY model_id, task
"""


def metric_avg_auc(spark: SparkSession, folder: str) -> DataFrame:
    return M.group_auc(predictions(spark, folder), KEYS, "group").select(*KEYS, "avg_auc")


METRIC_AVG_AUC_SQL = "WITH " + _AUC_PARTS.format(keys="model_id, task, group_index", src=USABLE) + """
SELECT model_id, task, AVG(CASE WHEN pp > 0 AND nn > 0 THEN num / (pp * nn) END) AS avg_auc FROM a GROUP BY model_id, task
"""


def metric_mrr(spark: SparkSession, folder: str) -> DataFrame:
    return M.mrr(predictions(spark, folder), KEYS, "group", "sample_id")


METRIC_MRR_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_id, task, group_index ORDER BY y_pred DESC, sample_id) AS rk FROM {USABLE}),
g AS (SELECT model_id, task, group_index, SUM(y_true / rk) / (SUM(y_true) + 1e-12) AS m FROM r GROUP BY ALL)
SELECT model_id, task, AVG(m) AS mrr FROM g GROUP BY model_id, task
"""


def metric_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    out = M.ndcg(predictions(spark, folder), KEYS, "group", "sample_id", [1, 5])
    return out.select(*KEYS, F.col("k").cast("int"), "ndcg")


METRIC_NDCG_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_id, task, group_index ORDER BY y_pred DESC, sample_id) AS rp,
                  ROW_NUMBER() OVER (PARTITION BY model_id, task, group_index ORDER BY y_true DESC, sample_id) AS ry FROM {USABLE}),
k AS (SELECT UNNEST([1, 5]) AS k),
g AS (SELECT model_id, task, group_index, k,
             SUM(CASE WHEN rp <= k THEN (POW(2, y_true) - 1) / LOG2(rp + 1) ELSE 0 END) AS dcg,
             SUM(CASE WHEN ry <= k THEN (POW(2, y_true) - 1) / LOG2(ry + 1) ELSE 0 END) AS idcg
      FROM r CROSS JOIN k GROUP BY ALL)
SELECT model_id, task, CAST(k AS INTEGER) AS k, AVG(dcg / (idcg + 1e-12)) AS ndcg FROM g GROUP BY model_id, task, k
"""

REPORT_COLUMNS = {"logloss": "logloss", "AUC": "auc", "gAUC": "gauc", "avgAUC": "avg_auc", "MRR": "mrr",
                  "NDCG(k=5)": "ndcg_5"}


def evaluate(df: DataFrame, metric_names: Sequence[str], keys: Sequence[str], group: str | None = None,
             tie: str = "sample_id") -> DataFrame:
    """Many metrics at once, one row per key, plus one 'mean' row per first key.

    Unknown metric names, and group metrics without a group column, are errors.
    """
    keys = list(keys)
    cols = {}
    for name in metric_names:
        base = name.split("(")[0]
        if not re.fullmatch(r"NDCG\(k=[1-9][0-9]*\)", name) and (name == "NDCG" or name not in M.KNOWN_METRICS):
            raise ValueError(f"unknown metric {name!r}")
        if base in M.GROUP_METRICS and group is None:
            raise ValueError(f"metric {name!r} needs a group column")
        cols[name] = REPORT_COLUMNS.get(name, name.lower())
    parts = []
    if "logloss" in cols or "binary_crossentropy" in cols:
        parts.append(M.logloss(df, keys).select(*keys, "logloss"))
    if "AUC" in cols:
        parts.append(M.auc(df, keys))
    if "gAUC" in cols or "avgAUC" in cols:
        parts.append(M.group_auc(df, keys, group).select(*keys, "gauc", "avg_auc"))
    if "MRR" in cols:
        parts.append(M.mrr(df, keys, group, tie))
    ndcg_ks = [int(n.split("=")[1].rstrip(")")) for n in cols if n.startswith("NDCG")]
    if ndcg_ks:
        nd = M.ndcg(df, keys, group, tie, ndcg_ks)
        parts.append(nd.groupBy(*keys).pivot("k", ndcg_ks).agg(F.first("ndcg"))
                     .select(*keys, *[F.col(str(k)).alias(f"ndcg_{k}") for k in ndcg_ks]))
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, keys, "full")
    wanted = [c for c in ["logloss", "auc", "gauc", "avg_auc", "mrr", *[f"ndcg_{k}" for k in ndcg_ks]] if c in out.columns]
    out = out.select(*keys, *wanted)
    if len(keys) >= 2:
        mean = out.groupBy(keys[0]).agg(*[F.avg(c).alias(c) for c in wanted])
        mean = mean.select(keys[0], *[F.lit("mean").alias(k) for k in keys[1:]], *wanted)
        out = out.unionByName(mean)
    return out


_REPORT_BASE_SQL = f"""
SELECT model_id, task, l.logloss, a.auc, g.gauc, v.avg_auc, m.mrr, n.ndcg AS ndcg_5
FROM ({METRIC_LOGLOSS_SQL}) l JOIN ({METRIC_AUC_SQL}) a USING (model_id, task) JOIN ({METRIC_GAUC_SQL}) g USING (model_id, task)
JOIN ({METRIC_AVG_AUC_SQL}) v USING (model_id, task) JOIN ({METRIC_MRR_SQL}) m USING (model_id, task)
JOIN (SELECT * FROM ({METRIC_NDCG_SQL}) WHERE k = 5) n USING (model_id, task)
"""

METRIC_REPORT_SQL = f"""
WITH b AS ({_REPORT_BASE_SQL})
SELECT * FROM b
UNION ALL
SELECT model_id, 'mean', AVG(logloss), AVG(auc), AVG(gauc), AVG(avg_auc), AVG(mrr), AVG(ndcg_5) FROM b GROUP BY model_id
"""


def metric_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(predictions(spark, folder), list(REPORT_COLUMNS), KEYS, "group")


def metric_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    return M.binned_auc(predictions(spark, folder), KEYS)


def parameter_table(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "feature_params")


def objective_value(spark: SparkSession, folder: str, emb_reg: float = 1e-5, net_reg: float = 1e-4) -> DataFrame:
    """Summed task losses plus L2 on factor elements (lambda / 2) and L1 on weights."""
    loss = M.logloss(predictions(spark, folder), KEYS).groupBy("model_id").agg(F.sum("logloss").alias("loss"))
    params = parameter_table(spark, folder)
    sq = F.aggregate(F.coalesce(F.col("factor"), F.array().cast("array<float>")), F.lit(0.0),
                     lambda acc, x: acc + F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x.cast("double") * x))
    pen = params.agg((F.lit(emb_reg / 2) * F.sum(sq) + F.lit(net_reg) * F.sum(F.abs("weight"))).alias("penalty"))
    return loss.crossJoin(pen).select("model_id", "loss", "penalty", (F.col("loss") + F.col("penalty")).alias("objective"))


OBJECTIVE_VALUE_SQL = f"""
WITH l AS (SELECT model_id, task,
                  AVG(-(y_true * LN(LEAST(GREATEST(y_pred, 1e-7), 1 - 1e-7)) + (1 - y_true) * LN(1 - LEAST(GREATEST(y_pred, 1e-7), 1 - 1e-7)))) AS ll
           FROM {USABLE} GROUP BY model_id, task),
m AS (SELECT model_id, SUM(ll) AS loss FROM l GROUP BY model_id),
f AS (SELECT UNNEST(factor) AS x FROM feature_params),
pen AS (SELECT 1e-5 / 2 * (SELECT SUM(CASE WHEN x IS NULL OR ISNAN(x) THEN 0.0 ELSE CAST(x AS DOUBLE) * x END) FROM f)
               + 1e-4 * (SELECT SUM(ABS(weight)) FROM feature_params) AS penalty)
SELECT model_id, loss, penalty, loss + penalty AS objective FROM m, pen
"""


def parameter_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = parameter_table(spark, folder)
    a = p.agg(F.sum(F.coalesce(F.size("factor"), F.lit(0))).cast("long").alias("embedding_params"),
              F.count("weight").cast("long").alias("other_params"))
    return a.select((F.col("embedding_params") + F.col("other_params")).alias("total"), "embedding_params", "other_params")


PARAMETER_COUNTS_SQL = """
SELECT CAST(SUM(COALESCE(LEN(factor), 0)) + COUNT(weight) AS BIGINT) AS total,
       CAST(SUM(COALESCE(LEN(factor), 0)) AS BIGINT) AS embedding_params, CAST(COUNT(weight) AS BIGINT) AS other_params
FROM feature_params
"""
