"""The minimum end-to-end slice: per-ad smoothed log-odds fitted on earlier
impressions, scored on later ones, and evaluated overall and per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.functions.vectors import sigmoid
from clickframe.operators import metrics
from clickframe.operators.splits import split_by_time
from clickframe.session import load_table


def ad_log_odds(train: DataFrame, key: str, label: str) -> DataFrame:
    """w = ln((pos + 1) / (neg + 1)) per key over training rows."""
    return train.groupBy(key).agg(
        F.log((F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)) + F.lit(1.0))
              / (F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)) + F.lit(1.0))).alias("w"))


def click_rate_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the earliest 80% of impressions by time, test on the last 10%.

    Returns one row: n_test, logloss, auc and gauc (per userid, null userid
    as its own group).
    """
    ads = (load_table(spark, folder, "ad_impressions")
           .select("sample_id", "event_time", "adgroup_id", "userid",
                   F.coalesce(F.col("click"), F.lit(0.0)).alias("y")))
    parts = split_by_time(ads, [F.col("event_time"), F.col("sample_id")], 0.8, 0.1)
    weights = ad_log_odds(parts.where(F.col("split") == "train"), "adgroup_id", "y")
    test = (parts.where(F.col("split") == "test")
            .join(weights, "adgroup_id", "left")
            .withColumn("p", sigmoid(F.coalesce(F.col("w"), F.lit(0.0)))))
    ll = metrics.logloss(test, []).select(F.col("n").alias("n_test"), "logloss")
    au = metrics.auc(test, [])
    ga = metrics.group_auc(test, [], "userid").select("gauc")
    return metrics.one_row(ll, au, ga).select("n_test", "logloss", "auc", "gauc")


CLICK_RATE_SLICE_SQL = """
WITH a AS (
  SELECT sample_id, userid, adgroup_id, COALESCE(click, 0.0) AS y,
         ROW_NUMBER() OVER (ORDER BY event_time ASC NULLS FIRST, sample_id) AS pos,
         COUNT(*) OVER () AS n
  FROM ad_impressions),
s AS (SELECT *, CASE WHEN pos <= FLOOR(0.8 * n) THEN 'train'
                     WHEN pos <= FLOOR(0.9 * n) THEN 'valid' ELSE 'test' END AS split FROM a),
w AS (SELECT adgroup_id, LN((SUM(CASE WHEN y = 1.0 THEN 1 ELSE 0 END) + 1.0)
                           / (SUM(CASE WHEN y = 1.0 THEN 0 ELSE 1 END) + 1.0)) AS w
      FROM s WHERE split = 'train' GROUP BY adgroup_id),
t AS (SELECT s.userid, s.y, 1.0 / (1.0 + EXP(-COALESCE(w.w, 0.0))) AS p
      FROM s LEFT JOIN w USING (adgroup_id) WHERE split = 'test'),
d AS (SELECT p, SUM(CASE WHEN y > 0.5 THEN 1 ELSE 0 END) AS pc, SUM(CASE WHEN y > 0.5 THEN 0 ELSE 1 END) AS nc
      FROM t GROUP BY p),
dc AS (SELECT *, COALESCE(SUM(nc) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM d),
au AS (SELECT CASE WHEN SUM(pc) > 0 AND SUM(nc) > 0
                   THEN SUM(pc * (below + 0.5 * nc)) / (SUM(pc) * SUM(nc)) END AS auc FROM dc),
gd AS (SELECT userid, p, SUM(CASE WHEN y > 0.5 THEN 1 ELSE 0 END) AS pc, SUM(CASE WHEN y > 0.5 THEN 0 ELSE 1 END) AS nc
       FROM t GROUP BY userid, p),
gdc AS (SELECT *, COALESCE(SUM(nc) OVER (PARTITION BY userid ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM gd),
g AS (SELECT userid, SUM(pc) AS pp, SUM(nc) AS nn, SUM(pc * (below + 0.5 * nc)) AS num FROM gdc GROUP BY userid),
ga AS (SELECT SUM(num / (pp * nn) * (pp + nn)) / SUM(pp + nn) AS gauc FROM g WHERE pp > 0 AND nn > 0)
SELECT CAST((SELECT COUNT(*) FROM t) AS BIGINT) AS n_test,
       (SELECT AVG(-(y * LN(LEAST(GREATEST(p, 1e-7), 1 - 1e-7))
                 + (1 - y) * LN(1 - LEAST(GREATEST(p, 1e-7), 1 - 1e-7)))) FROM t) AS logloss,
       (SELECT auc FROM au) AS auc,
       (SELECT gauc FROM ga) AS gauc
"""
