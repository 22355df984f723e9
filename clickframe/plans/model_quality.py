"""Where and how reliably models predict well: calibration, corrected scores, quality by segment and paired comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators import metrics as M
from clickframe.operators.calibration import apply_monotone, deciles, fit_monotone
from clickframe.operators.joins import join_on
from clickframe.operators.ordering import rank_within
from clickframe.plans.evaluation import KEYS, USABLE, predictions
from clickframe.session import fresh_dir, load_table


def metric_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and observed rates per score decile, for every model and task."""
    rows = predictions(spark, folder).withColumn("hit", (F.col("y") == 1).cast("int"))
    return deciles(rows, KEYS, "p", "hit")


METRIC_CALIBRATION_SQL = f"""
WITH r AS (SELECT *, RANK() OVER (PARTITION BY model_id, task ORDER BY y_pred) - 1 AS b, COUNT(*) OVER (PARTITION BY model_id, task) AS n
           FROM {USABLE})
SELECT model_id, task, CAST(1 + (10 * b) // n AS INTEGER) AS decile, COUNT(*) AS n, AVG(y_pred) AS predicted,
       AVG(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) AS observed
FROM r GROUP BY ALL
"""


def recalibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of later impressions after a monotone correction fitted on the earlier half, which is written as a table."""
    rows = predictions(spark, folder).select(*KEYS, "sample_id", (F.col("y") == 1).cast("int").alias("hit"), "p")
    sizes = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    placed = join_on(rank_within(rows, KEYS, [F.col("sample_id")], "place"), sizes, KEYS)
    early = F.col("place") <= F.expr("n div 2")
    out = fresh_dir(spark, "score_corrections")
    fit_monotone(placed.where(early), KEYS, "p", "hit").write.parquet(out)
    later = placed.where(~early).select("sample_id", *KEYS, F.col("p").alias("y_pred"))
    return apply_monotone(later, spark.read.parquet(out), KEYS, "y_pred", "sample_id", "calibrated")


RECALIBRATE_SCORES_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_id, task ORDER BY sample_id) AS i, COUNT(*) OVER (PARTITION BY model_id, task) AS n
           FROM {USABLE}),
d AS (SELECT model_id, task, y_pred AS x, COUNT(*) AS c, SUM(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) AS s FROM r WHERE i <= n // 2 GROUP BY ALL),
k AS (SELECT *, ROW_NUMBER() OVER w AS j, SUM(c) OVER w AS ct, SUM(s) OVER w AS st FROM d WINDOW w AS (PARTITION BY model_id, task ORDER BY x)),
m AS (SELECT i.model_id, i.task, i.x, i.j, a.j AS aj, MIN((b.st - a.st + a.s) / (b.ct - a.ct + a.c)) AS v
      FROM k i JOIN k a ON a.model_id = i.model_id AND a.task = i.task AND a.j <= i.j
      JOIN k b ON b.model_id = i.model_id AND b.task = i.task AND b.j >= i.j GROUP BY ALL),
f AS (SELECT model_id, task, x, MAX(v) AS v FROM m GROUP BY ALL),
g AS (SELECT *, LEAD(x) OVER w AS nx, LEAD(v) OVER w AS nv, ROW_NUMBER() OVER w AS j FROM f WINDOW w AS (PARTITION BY model_id, task ORDER BY x)),
t AS (SELECT r.*, (SELECT MAX(g.x) FROM g WHERE g.model_id = r.model_id AND g.task = r.task AND (g.x <= r.y_pred OR g.j = 1)) AS gx
      FROM r WHERE i > n // 2)
SELECT t.sample_id, t.model_id, t.task, t.y_pred,
       CASE WHEN t.y_pred > g.x AND g.nx IS NOT NULL THEN g.v + (t.y_pred - g.x) / (g.nx - g.x) * (g.nv - g.v) ELSE g.v END AS calibrated
FROM t LEFT JOIN g ON g.model_id = t.model_id AND g.task = t.task AND g.x = t.gx
"""


def evaluate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Every model's quality per placement, user group and known or new ad.

    Each score stands once in each of five segments, so that one pass over the scores serves them all.
    """
    scores = load_table(spark, folder, "model_scores").select("sample_id").distinct()
    shown = load_table(spark, folder, "ad_impressions").select(
        "sample_id", "pid", "gender", "age_level", "shopping_level", "adgroup_id").dropDuplicates(["sample_id"])
    earlier = shown.join(scores, "sample_id", "left_anti").select("adgroup_id").distinct().withColumn("known", F.lit("known"))
    clean = lambda c: F.lower(F.trim(c))
    values = {"pid": clean("pid"), "gender": clean("gender"), "age_level": F.col("age_level").cast("string"),
              "shopping_level": F.col("shopping_level").cast("string"), "ad": F.coalesce("known", F.lit("new"))}
    segments = F.array(*(F.struct(F.lit(name).alias("segment"), F.coalesce(value, F.lit("")).alias("value"))
                         for name, value in values.items()))
    shown = shown.join(scores, "sample_id", "left_semi").join(earlier, "adgroup_id", "left").select("sample_id", segments.alias("s"))
    keys = [*KEYS, "segment", "value"]
    rows = predictions(spark, folder).join(shown, "sample_id").select(*KEYS, "y", "p", F.explode("s").alias("s")).select(*KEYS, "y", "p", "s.*")
    sums = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("predicted"),
                                   F.avg((F.col("y") == 1).cast("int")).alias("observed"), F.avg(M.row_logloss("y", "p")).alias("logloss"))
    return join_on(sums, M.auc(rows, keys), keys)


_LOSS = "-({y} * LN(LEAST(GREATEST({p}, 1e-7), 1 - 1e-7)) + (1 - {y}) * LN(1 - LEAST(GREATEST({p}, 1e-7), 1 - 1e-7)))"
_AUC = """(SUM({r}) FILTER (WHERE {y} > 0.5) - COUNT(*) FILTER (WHERE {y} > 0.5) * (COUNT(*) FILTER (WHERE {y} > 0.5) + 1) / 2)
       / NULLIF(COUNT(*) FILTER (WHERE {y} > 0.5) * COUNT(*) FILTER (WHERE {y} <= 0.5), 0)"""
# A score's mean rank among equal ones, from 1.
_RANK = "RANK() OVER ({w} ORDER BY {p}) + (COUNT(*) OVER ({w}, {p}) - 1) / 2"

EVALUATE_BY_SEGMENT_SQL = f"""
WITH a AS (SELECT DISTINCT ON (sample_id) * FROM ad_impressions),
k AS (SELECT DISTINCT adgroup_id FROM a WHERE sample_id NOT IN (SELECT sample_id FROM model_scores)),
s AS (SELECT m.*, UNNEST([{{'segment': 'pid', 'value': LOWER(TRIM(a.pid, ' '))}}, {{'segment': 'gender', 'value': LOWER(TRIM(a.gender, ' '))}},
             {{'segment': 'age_level', 'value': CAST(a.age_level AS VARCHAR)}}, {{'segment': 'shopping_level', 'value': CAST(a.shopping_level AS VARCHAR)}},
             {{'segment': 'ad', 'value': CASE WHEN a.adgroup_id IN (SELECT adgroup_id FROM k) THEN 'known' ELSE 'new' END}}]) AS g
      FROM {USABLE} m JOIN a USING (sample_id)),
v AS (SELECT model_id, task, g.segment AS segment, COALESCE(g.value, '') AS value, y_true AS y, y_pred AS p FROM s),
r AS (SELECT *, {_RANK.format(w="PARTITION BY model_id, task, segment, value", p="p")} AS rk FROM v)
SELECT model_id, task, segment, value, COUNT(*) AS n, AVG(p) AS predicted, AVG(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS observed,
       AVG({_LOSS.format(y="y", p="p")}) AS logloss, {_AUC.format(r="rk", y="y")} AS auc
FROM r GROUP BY model_id, task, segment, value
"""


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one model really predicts better than another, from the samples that both have scored.

    A user's samples aren't independent, so that the standard error is taken over sums per user.
    """
    rows = predictions(spark, folder).withColumn("loss", M.row_logloss("y", "p"))
    a, b = (rows.select("task", "sample_id", *(F.col(c).alias(f"{c}_{side}") for c in ("model_id", "y", "p", "loss", "group")))
            for side in "ab")
    keys = ["task", "model_a", "model_b"]
    pairs = (a.join(b, ["task", "sample_id"]).where("model_id_a < model_id_b")
             .withColumnsRenamed({"model_id_a": "model_a", "model_id_b": "model_b"}).withColumn("d", F.col("loss_b") - F.col("loss_a")))
    users = pairs.groupBy(*keys, "group_a").agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("s"))
    means = users.groupBy(*keys).agg((F.sum("s") / F.sum("n")).alias("difference"))
    spread = join_on(users, F.broadcast(means), keys).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.first("difference").alias("difference"),
        (F.sqrt(F.sum((F.col("s") - F.col("n") * F.col("difference")) ** 2)) / F.sum("n")).alias("std_error"))
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"y_{side}").alias("y"), F.col(f"p_{side}").alias("p"))
                                for side in "ab")))
    aucs = M.auc(pairs.select(*keys, sides.alias("x")).select(*keys, "x.*"), [*keys, "side"])
    aucs = aucs.groupBy(*keys).agg(*(F.max(F.when(F.col("side") == side, F.col("auc"))).alias(f"auc_{side}") for side in "ab"))
    z = F.when(F.col("std_error") >= 1e-12, F.col("difference") / F.col("std_error"))
    return join_on(spread, aucs, keys).select(*keys, "n", "auc_a", "auc_b", "difference", "std_error", z.alias("z"))


COMPARE_MODELS_SQL = f"""
WITH u AS {USABLE},
j AS (SELECT a.task, a.model_id AS model_a, b.model_id AS model_b, a.group_index AS g, a.y_true AS ya, b.y_true AS yb, a.y_pred AS pa, b.y_pred AS pb,
             {_LOSS.format(y="b.y_true", p="b.y_pred")} - {_LOSS.format(y="a.y_true", p="a.y_pred")} AS d
      FROM u a JOIN u b ON a.task = b.task AND a.sample_id = b.sample_id AND a.model_id < b.model_id),
r AS (SELECT *, AVG(d) OVER (PARTITION BY task, model_a, model_b) AS m,
             {_RANK.format(w="PARTITION BY task, model_a, model_b", p="pa")} AS ra, {_RANK.format(w="PARTITION BY task, model_a, model_b", p="pb")} AS rb FROM j),
c AS (SELECT task, model_a, model_b, COUNT(*) AS n, {_AUC.format(r="ra", y="ya")} AS auc_a, {_AUC.format(r="rb", y="yb")} AS auc_b, AVG(d) AS difference
      FROM r GROUP BY ALL),
s AS (SELECT task, model_a, model_b, SUM(d - m) AS s FROM r GROUP BY task, model_a, model_b, g),
e AS (SELECT task, model_a, model_b, SQRT(SUM(s * s)) AS e FROM s GROUP BY ALL)
SELECT task, model_a, model_b, n, auc_a, auc_b, difference, e / n AS std_error, CASE WHEN e / n >= 1e-12 THEN difference / (e / n) END AS z
FROM c JOIN e USING (task, model_a, model_b)
"""
