"""Counts over the ad display log: what was known of a user and an ad at display time, click rates by hour, the share of
unknown ids by day, and how well single fields and pairs of fields predict clicks."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators.metrics import row_logloss
from clickframe.operators.ordering import running_totals
from clickframe.plans.ads import AD_CATEGORICAL, ENCODED_ADS_CTE, SPLIT_CTE, ad_splits, ads, build_ads
from clickframe.plans.build import with_split
from clickframe.plans.encoder import fill_missing


def once(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """One row of each group of copies."""
    return df.dropDuplicates([key])


def prior_click_features(spark: SparkSession, folder: str) -> DataFrame:
    """Past impressions and clicks of each impression's user, ad and user in the category, as known when it was shown.

    An impression becomes known when it is logged, which can be days after it was shown. Both clocks run through one
    ordered table: a display reads the totals of what was logged strictly before it. A very active user is split.
    """
    rows = once(ads(spark, folder).select("sample_id", "event_time", "logged_at", "userid", "adgroup_id", "cate_id", "click"))
    shown, logged = F.unix_micros("event_time"), F.unix_micros("logged_at")
    clicked = F.coalesce((F.col("click") == 1).cast("long"), F.lit(0))
    user = F.trim("userid")
    keys = {"user": (user, F.lit("")), "ad": (F.col("adgroup_id"), F.lit("")), "user_cate": (user, F.col("cate_id"))}
    # An impression that was logged before it was shown is no part of its own past.
    own = (logged < shown).cast("long")
    moments = F.array(
        F.struct(shown.alias("time"), F.lit(0).alias("is_log"), F.lit(0).cast("long").alias("n"),
                 F.lit(0).cast("long").alias("clicks"), own.alias("own"), (own * clicked).alias("own_clicks")),
        F.struct(logged.alias("time"), F.lit(1).alias("is_log"), F.lit(1).cast("long").alias("n"),
                 clicked.alias("clicks"), F.lit(0).cast("long").alias("own"), F.lit(0).cast("long").alias("own_clicks")))
    places = F.array(*(F.struct(F.lit(name).alias("kind"), a.alias("key"), b.alias("second")) for name, (a, b) in keys.items()))
    long = (rows.select("sample_id", F.explode(moments).alias("m"), places.alias("places")).where("m.time is not null")
            .select("sample_id", "m.*", F.explode("places").alias("p")).select("*", "p.*").drop("p")
            .where("key is not null and second is not null"))
    totals = running_totals(long, ["kind", "key", "second"], [F.col("time"), F.col("is_log"), F.col("sample_id")],
                            {"past": F.col("n"), "past_clicks": F.col("clicks")}).where("is_log = 0")
    wide = totals.groupBy("sample_id").agg(*(
        F.max(F.when(F.col("kind") == name, F.col(a) - F.col(b))).alias(f"{name}_{c}")
        for name in keys for c, a, b in (("shown", "past", "own"), ("clicked", "past_clicks", "own_clicks"))))
    counts = [f"{name}_{c}" for name in keys for c in ("shown", "clicked")]
    known = F.when(F.col("event_time").isNotNull(), F.lit(0).cast("long"))
    return rows.select("sample_id", "event_time").join(wide, "sample_id", "left").select(
        "sample_id", *(F.coalesce(c, known).alias(c) for c in counts))


PRIOR_CLICK_FEATURES_SQL = """
WITH a AS (SELECT DISTINCT ON (sample_id) sample_id, event_time AS t, logged_at AS l, TRIM(userid, ' ') AS u, adgroup_id AS g,
                  cate_id AS c, CASE WHEN click = 1 THEN 1 ELSE 0 END AS y FROM ad_impressions)
SELECT a.sample_id,
       CASE WHEN a.t IS NOT NULL THEN COUNT(*) FILTER (WHERE b.u = a.u) END AS user_shown,
       CASE WHEN a.t IS NOT NULL THEN CAST(COALESCE(SUM(b.y) FILTER (WHERE b.u = a.u), 0) AS BIGINT) END AS user_clicked,
       CASE WHEN a.t IS NOT NULL THEN COUNT(*) FILTER (WHERE b.g = a.g) END AS ad_shown,
       CASE WHEN a.t IS NOT NULL THEN CAST(COALESCE(SUM(b.y) FILTER (WHERE b.g = a.g), 0) AS BIGINT) END AS ad_clicked,
       CASE WHEN a.t IS NOT NULL THEN COUNT(*) FILTER (WHERE b.u = a.u AND b.c = a.c) END AS user_cate_shown,
       CASE WHEN a.t IS NOT NULL THEN CAST(COALESCE(SUM(b.y) FILTER (WHERE b.u = a.u AND b.c = a.c), 0) AS BIGINT) END AS user_cate_clicked
FROM a LEFT JOIN a b ON b.l < a.t AND b.sample_id <> a.sample_id AND (b.u = a.u OR b.g = a.g) GROUP BY a.sample_id, a.t
"""


def ad_ctr_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click rate by UTC hour of the day and placement."""
    hour = F.floor(F.pmod(F.unix_seconds("event_time"), F.lit(86400)) / 3600)
    rows = once(ads(spark, folder).select("sample_id", "event_time", "pid", "click"))
    counts = rows.groupBy(hour.alias("event_hour"), F.lower(F.trim("pid")).alias("pid")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("click") == 1).alias("clicks"))
    return counts.withColumn("click_rate", F.col("clicks") / F.col("impressions"))


AD_CTR_BY_HOUR_SQL = """
WITH a AS (SELECT DISTINCT ON (sample_id) * FROM ad_impressions)
SELECT CAST(EXTRACT(hour FROM (event_time AT TIME ZONE 'UTC')) AS BIGINT) AS event_hour, LOWER(TRIM(pid, ' ')) AS pid,
       COUNT(*) AS impressions, COUNT(*) FILTER (WHERE click = 1) AS clicks, COUNT(*) FILTER (WHERE click = 1) / COUNT(*) AS click_rate
FROM a GROUP BY 1, 2
"""


def user_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of out-of-vocabulary ids by UTC day and feature of the encoded ad log, to catch a stale vocabulary."""
    model, parts = build_ads(spark, folder)
    oov = {f.name: model.vocab.oov[model.vocab_name(f)] for f in model.spec.active() if f.name != "price"}
    days = once(ads(spark, folder).select("sample_id", "event_time")).select("sample_id", F.date_from_unix_date(
        F.floor(F.unix_seconds("event_time") / 86400).cast("int")).alias("day"))

    def counts(name: str) -> Column:
        ids = F.filter(name, lambda x: x != 0) if name.endswith("_sequence") else F.array(name)
        return F.struct(F.size(ids).alias("n"), F.size(F.filter(ids, lambda x: x == oov[name])).alias("o")).alias(name)

    # An impression's counts stay in one row until its day is known; only sums by day are shuffled for each feature.
    dated = with_split(parts).select("sample_id", *map(counts, oov)).join(days, "sample_id")
    sums = dated.groupBy("day").agg(*(F.sum(f"{name}.{c}").alias(f"{name}_{c}") for name in oov for c in "no"))
    out = sums.select("day", F.explode(F.array(*(F.struct(
        F.lit(name).alias("feature"), F.col(f"{name}_n").alias("n_ids"), F.col(f"{name}_o").alias("n_oov")) for name in oov))).alias("f")).select("day", "f.*")
    return out.withColumn("oov_share", F.when(F.col("n_ids") > 0, F.col("n_oov") / F.col("n_ids")))


_DRIFT_FEATURES = [*AD_CATEGORICAL, "click_sequence", "cate_sequence"]
_DRIFT_PARTS = " UNION ALL ".join(
    f"SELECT d.day, '{c}' AS feature, UNNEST({f'LIST_FILTER(e.{c}, lambda x: x <> 0)' if c.endswith('_sequence') else f'[e.{c}]'}) AS id "
    "FROM enc e JOIN d USING (sample_id)" for c in _DRIFT_FEATURES)

USER_FEATURE_DRIFT_SQL = ENCODED_ADS_CTE + f""",
d AS (SELECT DISTINCT ON (sample_id) sample_id, CAST((event_time AT TIME ZONE 'UTC') AS DATE) AS day FROM ad_impressions),
ids AS ({_DRIFT_PARTS}),
g AS (SELECT day, feature, COUNT(*) AS n, COUNT(*) FILTER (WHERE id = oo.oov) AS o FROM ids
      JOIN oo ON oo.field = CASE feature WHEN 'click_sequence' THEN 'adgroup_id' WHEN 'cate_sequence' THEN 'cate_id' ELSE feature END
      GROUP BY day, feature),
a AS (SELECT DISTINCT d.day, f.feature FROM d, (SELECT UNNEST({_DRIFT_FEATURES}) AS feature) f)
SELECT a.day, a.feature, COALESCE(g.n, 0) AS n_ids, COALESCE(g.o, 0) AS n_oov, g.o / g.n AS oov_share
FROM a LEFT JOIN g ON g.day IS NOT DISTINCT FROM a.day AND g.feature = a.feature
"""


def measure_feature_crosses(spark: SparkSession, folder: str, prior: float = 20.0) -> DataFrame:
    """How well each categorical field and each pair of fields alone predicts the clicks of later rows.

    A value predicts its smoothed click rate among train rows; ``gain`` is what that saves against the overall rate.
    """
    rows = ad_splits(spark, folder).where("split != 'test'").select("split", "click", *AD_CATEGORICAL)
    rows = fill_missing(rows).select("split", (F.col("click") == 1).cast("long").alias("y"), "click",
                                     *(F.col(c).cast("string").alias(c) for c in AD_CATEGORICAL))
    pairs = [(c, "") for c in AD_CATEGORICAL] + list(combinations(AD_CATEGORICAL, 2))
    cross = F.explode(F.array(*(F.struct(F.lit(a).alias("field_a"), F.lit(b).alias("field_b"), F.col(a).alias("va"),
                                         (F.col(b) if b else F.lit("")).alias("vb")) for a, b in pairs)))
    train = F.col("split") == "train"
    rate = rows.where(train).agg(F.avg("y").alias("rate"))
    # A loss depends on prediction and label only, so that a value's later rows can be counted with its train rows.
    values = rows.select("split", "y", "click", cross.alias("x")).select("split", "y", "click", "x.*").groupBy(
        "field_a", "field_b", "va", "vb").agg(
            F.count(F.when(train, 1)).alias("seen"), F.sum(F.when(train, F.col("y"))).alias("clicks"),
            F.count(F.when(~train, 1)).alias("later"), F.sum(F.when(~train, F.col("click"))).alias("positive"))
    known = values.crossJoin(F.broadcast(rate)).withColumn(
        "p", (F.coalesce("clicks", F.lit(0)) + prior * F.col("rate")) / (F.col("seen") + prior))

    def loss(p: str) -> Column:
        positive = F.coalesce("positive", F.lit(0.0))
        return positive * row_logloss(F.lit(1.0), p) + (F.col("later") - positive) * row_logloss(F.lit(0.0), p)

    out = known.groupBy("field_a", "field_b").agg(F.count_if(F.col("seen") > 0).alias("n_values"), F.try_divide(F.sum(loss("p")), F.sum("later")).alias("logloss"),
                                                  F.try_divide(F.sum(loss("rate")), F.sum("later")).alias("base"))
    return out.select("field_a", "field_b", "n_values", "logloss", (F.col("base") - F.col("logloss")).alias("gain"))


_FILLED = ", ".join(f"COALESCE(CAST({c} AS VARCHAR), '{'0' if c.endswith('_level') else ''}') AS {c}" for c in AD_CATEGORICAL)
_CROSSES = " UNION ALL ".join(
    f"SELECT '{a}' AS field_a, '{b}' AS field_b, {a} AS va, {b or chr(39) * 2} AS vb, train, y FROM f"
    for a, b in [(c, "") for c in AD_CATEGORICAL] + list(combinations(AD_CATEGORICAL, 2)))

MEASURE_FEATURE_CROSSES_SQL = "WITH " + SPLIT_CTE + f""",
f AS (SELECT split = 'train' AS train, COALESCE(click, 0.0) AS y, {_FILLED} FROM sp WHERE split <> 'test'),
rt AS (SELECT AVG(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS r FROM f WHERE train),
x AS ({_CROSSES}),
v AS (SELECT field_a, field_b, va, vb, COUNT(*) FILTER (WHERE train) AS n, COUNT(*) FILTER (WHERE train AND y = 1) AS c,
             COUNT(*) FILTER (WHERE NOT train) AS m, COALESCE(SUM(y) FILTER (WHERE NOT train), 0) AS p FROM x GROUP BY ALL),
q AS (SELECT *, (c + 20 * r) / (n + 20) AS s FROM v, rt),
l AS (SELECT field_a, field_b, COUNT(*) FILTER (WHERE n > 0) AS n_values, SUM(m) AS m, SUM(-p * LN(s) - (m - p) * LN(1 - s)) AS a,
             SUM(-p * LN(r) - (m - p) * LN(1 - r)) AS b FROM q GROUP BY ALL)
SELECT field_a, field_b, n_values, CASE WHEN m > 0 THEN a / m END AS logloss, CASE WHEN m > 0 THEN b / m - a / m END AS gain FROM l
"""
