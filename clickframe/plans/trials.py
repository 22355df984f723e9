"""Queries over the tuning trial log ``trial_log``: leaderboard and early stopping replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickframe.operators.ordering import rank_within
from clickframe.session import load_table, stable_dir

LOG_KEY = ["expid", "metric", "split", "step"]


def trial_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with repeated lines counted once."""
    return load_table(spark, folder, "trial_log").dropDuplicates(LOG_KEY)


def leaderboard(log: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Rank trials by a weighted sum of their last validation metrics (AUC - logloss by default)."""
    weights = weights or {"AUC": 1.0, "logloss": -1.0}
    per_trial = Window.partitionBy("expid", "split")
    last = log.withColumn("_last", F.max("step").over(per_trial)).where(F.col("step") == F.col("_last"))
    at_last = last.where(F.col("split") == "valid").select("expid", "metric", "value")
    t_at = last.where(F.col("split") == "test").select("expid", "metric", "value")
    v = at_last.groupBy("expid").agg(F.first(F.when(F.col("metric") == "AUC", F.col("value")), True).alias("valid_auc"),
                                     F.first(F.when(F.col("metric") == "logloss", F.col("value")), True).alias("valid_logloss"))
    t = t_at.groupBy("expid").agg(F.first(F.when(F.col("metric") == "AUC", F.col("value")), True).alias("test_auc"),
                                  F.first(F.when(F.col("metric") == "logloss", F.col("value")), True).alias("test_logloss"))
    ids = log.select("expid").distinct()
    out = ids.join(v, "expid", "left").join(t, "expid", "left")
    score = F.lit(weights.get("AUC", 0.0)) * F.col("valid_auc") + F.lit(weights.get("logloss", 0.0)) * F.col("valid_logloss")
    score = F.when(F.isnan(F.col("valid_auc")) | F.isnan(F.col("valid_logloss")), F.lit(None)).otherwise(score)
    out = out.withColumn("score", score)
    ranked = rank_within(out, [], [F.col("score").desc_nulls_last(), F.col("expid").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def trial_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard over the log; the result is appended to a leaderboard table."""
    board = leaderboard(trial_log(spark, folder)).select(
        "expid", "valid_auc", "valid_logloss", "test_auc", "test_logloss", "score", "rank")
    board.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(stable_dir(spark, "leaderboard"))
    return board


TRIAL_LEADERBOARD_SQL = """
WITH l AS (SELECT DISTINCT ON (expid, metric, split, step) * FROM trial_log),
vl AS (SELECT expid, MAX(step) AS s FROM l WHERE split = 'valid' GROUP BY expid),
tl AS (SELECT expid, MAX(step) AS s FROM l WHERE split = 'test' GROUP BY expid),
v AS (SELECT l.expid, MAX(CASE WHEN metric = 'AUC' THEN value END) AS valid_auc, MAX(CASE WHEN metric = 'logloss' THEN value END) AS valid_logloss
      FROM l JOIN vl ON l.expid = vl.expid AND l.step = vl.s AND l.split = 'valid' GROUP BY l.expid),
t AS (SELECT l.expid, MAX(CASE WHEN metric = 'AUC' THEN value END) AS test_auc, MAX(CASE WHEN metric = 'logloss' THEN value END) AS test_logloss
      FROM l JOIN tl ON l.expid = tl.expid AND l.step = tl.s AND l.split = 'test' GROUP BY l.expid),
a AS (SELECT i.expid, v.valid_auc, v.valid_logloss, t.test_auc, t.test_logloss,
             CASE WHEN ISNAN(v.valid_auc) OR ISNAN(v.valid_logloss) THEN NULL ELSE v.valid_auc - v.valid_logloss END AS score
      FROM (SELECT DISTINCT expid FROM l) i LEFT JOIN v USING (expid) LEFT JOIN t USING (expid))
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY score DESC NULLS LAST, expid) AS INTEGER) AS rank FROM a
"""


def best_steps(log: DataFrame, patience: int = 2, min_delta: float = 1e-6, factor: float = 0.1,
               min_lr: float = 1e-6) -> DataFrame:
    """Replay each trial's validation log: best step, stop step and final learning rate.

    Each evaluation short of best + min_delta multiplies the rate by ``factor``
    (floor ``min_lr``); ``patience`` misses in a row stop the trial. A NaN
    value is never an improvement; a trial without validation rows has nulls. Runs as a fold over each trial's sorted log.
    """
    valid = log.where(F.col("split") == "valid")
    per_step = valid.groupBy("expid", "step").agg(
        (F.first(F.when(F.col("metric") == "AUC", F.col("value")), True)
         - F.first(F.when(F.col("metric") == "logloss", F.col("value")), True)).alias("v"),
        F.first("lr", True).alias("lr"))
    seq = per_step.groupBy("expid").agg(F.array_sort(F.collect_list(F.struct("step", "v", "lr"))).alias("_s"))
    init = F.struct(F.lit(float("-inf")).alias("best"), F.lit(None).cast("long").alias("best_step"),
                    F.lit(0).alias("miss"), F.element_at("_s", 1)["lr"].alias("lr"), F.lit(False).alias("stopped"),
                    F.lit(None).cast("long").alias("stop_step"))

    def step(acc, x):
        improved = x["v"].isNotNull() & ~F.isnan(x["v"]) & (x["v"] > acc["best"] + F.lit(min_delta))
        miss = F.when(improved, F.lit(0)).otherwise(acc["miss"] + 1)
        new_lr = F.when(improved, acc["lr"]).otherwise(F.greatest(acc["lr"] * F.lit(factor), F.lit(min_lr)))
        nxt = F.struct(F.when(improved, x["v"]).otherwise(acc["best"]).alias("best"),
                       F.when(improved, x["step"]).otherwise(acc["best_step"]).alias("best_step"),
                       miss.alias("miss"), new_lr.alias("lr"), (miss >= F.lit(patience)).alias("stopped"),
                       F.when(miss >= F.lit(patience), x["step"]).otherwise(x["step"]).alias("stop_step"))
        return F.when(acc["stopped"], acc).otherwise(nxt)

    res = seq.select("expid", F.aggregate("_s", init, step).alias("r"))
    res = log.select("expid").distinct().join(res, "expid", "left")
    return res.select("expid", F.col("r.best_step").cast("long").alias("best_step"),
                      F.when(F.col("r.best") == float("-inf"), F.lit(None)).otherwise(F.col("r.best")).alias("best_value"),
                      F.col("r.stop_step").cast("long").alias("stop_step"), F.col("r.lr").alias("final_lr"))


def early_stop(spark: SparkSession, folder: str) -> DataFrame:
    return best_steps(trial_log(spark, folder))
