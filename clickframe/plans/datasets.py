"""Further encoded datasets: compact ones without large vocabularies, ones for models that start from pretrained vectors,
and one that grows day by day."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.functions import vectors as V
from clickframe.functions.clean import split_tokens
from clickframe.operators.encode import SequenceColumn, encode_sequences
from clickframe.operators.history import asof_window, attach_prefix
from clickframe.operators.ordering import rank_within
from clickframe.operators.splits import split_by_time
from clickframe.operators.vocab import VOCAB_SCHEMA, Vocabulary, add_pretrained, fit_vocab
from clickframe.plans.ads import AD_CATEGORICAL, ENCODED_ADS_CTE, ENCODE_META_SQL, ad_splits, ads
from clickframe.plans.build import build_dataset, with_split
from clickframe.plans.encoder import _write_text, fill_missing, read_manifest
from clickframe.plans.longhist import DIM, MAX_LEN, samples, users, vectors
from clickframe.plans.spec import CATEGORICAL, META, DatasetSpec, Feature
from clickframe.session import fresh_dir, input_digest, load_table, stable_dir

HASHED = ["adgroup_id", "campaign_id", "cate_id", "brand"]
SMALL = ["pid", "gender", "age_level", "shopping_level"]


def build_compact_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The ad log with hashed ids, price buckets and a user key that every user of every split has."""
    features = [Feature("userid", META, "user", grow=True),
                *(Feature(c, CATEGORICAL, "item", bucket="hash", buckets=1000) for c in HASHED),
                Feature("price", CATEGORICAL, "item", bucket="quantile", buckets=10), *(Feature(c, CATEGORICAL, "user") for c in SMALL)]
    spec = DatasetSpec("ads_compact_v1", "sample_id", tuple(features), ("click", "conversion"))
    rows = ad_splits(spark, folder)
    parts = {s: rows.where(F.col("split") == s).drop("split") for s in ("train", "valid", "test")}
    out = stable_dir(spark, f"ads_build/{spec.dataset_id}-{input_digest(spark, folder, 'ad_impressions')}")
    df = with_split(build_dataset(spark, spec, parts, out)[1])
    return df.select("sample_id", "split", "userid", *(F.col(c).cast("int").alias(c) for c in [*HASHED, "price"]), *SMALL, "click", "conversion")


_HASHES = ", ".join(f"CAST(CAST(('0x' || SUBSTR(MD5(COALESCE(f.{c}, '')), 1, 16)) AS UBIGINT) % 1000 AS INTEGER) AS {c}" for c in HASHED)

BUILD_COMPACT_DATASET_SQL = f"""
WITH u AS (SELECT DISTINCT sample_id, user_code FROM ({ENCODE_META_SQL})),
e AS (SELECT DISTINCT sample_id, {", ".join(SMALL)} FROM ({ENCODED_ADS_CTE} SELECT * FROM enc)),
f AS (SELECT *, COALESCE(price, 0.0) AS x, ROW_NUMBER() OVER (ORDER BY sample_id) AS pos, COUNT(*) OVER () AS n FROM ad_impressions),
q AS (SELECT QUANTILE_CONT(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS b FROM f WHERE NOT ISNAN(x) AND pos <= n - 2 * FLOOR(0.1 * n))
SELECT f.sample_id, CASE WHEN pos > n - FLOOR(0.1 * n) THEN 'test' WHEN pos > n - 2 * FLOOR(0.1 * n) THEN 'valid' ELSE 'train' END AS split,
       u.user_code AS userid, {_HASHES}, CASE WHEN NOT ISNAN(x) THEN CAST(LEN(LIST_FILTER(q.b, lambda b: b <= x)) AS INTEGER) END AS price,
       {", ".join("e." + c for c in SMALL)}, COALESCE(f.click, 0.0) AS click, COALESCE(f.conversion, 0.0) AS conversion
FROM f CROSS JOIN q JOIN u USING (sample_id) JOIN e USING (sample_id)
"""


def build_pretrained_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Long-history samples in ids that pretrained vectors share, and the table of these vectors with a row for every id.

    Items of train samples come first, then the unknown id, then items that only have a vector.
    """
    rows = split_by_time(samples(spark, folder), [F.col("ts"), F.col("sample_id")])
    known = vectors(spark, folder).select(F.col("key").cast("string").alias("token"), "value")
    train = rows.where("split = 'train'")
    counts = train.groupBy(F.col("item_index").cast("string").alias("token")).agg(F.count(F.lit(1)).alias("n"))
    vocab, size = add_pretrained(fit_vocab(counts.select(F.lit("item").alias("field"), "token", "n")), "item", known)

    items = load_table(spark, folder, "item_info").select("item_index", "tag_ids")
    tags = items.join(train.select("item_index").distinct(), "item_index")
    seen = tags.select(F.explode("tag_ids").alias("tag")).where("tag is not null").distinct().withColumn("seen", F.lit(True))
    longest, top = (tags.agg(F.coalesce(F.max(F.size("tag_ids")), F.lit(0))).first()[0], seen.agg(F.coalesce(F.max("tag"), F.lit(0))).first()[0])
    tag = F.when(F.col("seen"), F.col("tag")).when(F.col("tag").isNotNull(), F.lit(top + 1)).otherwise(F.lit(0)).cast("long")
    tags = items.select("item_index", F.posexplode("tag_ids").alias("pos", "tag")).join(seen, "tag", "left").groupBy("item_index").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", tag.alias("tag")))), lambda x: x["tag"]).alias("tags"))
    rows = attach_prefix(rows, users(spark, folder)).join(tags, "item_index", "left")
    padded = F.concat(F.coalesce("tags", F.array().cast("array<bigint>")), F.array_repeat(F.lit(0).cast("long"), longest))
    rows = rows.select("sample_id", "split", F.col("item_index").cast("string").alias("item"), F.slice(padded, 1, longest).alias("tags"), "label",
                       F.transform(asof_window(F.col("_p"), MAX_LEN)[0], lambda x: F.when(x != 0, x.cast("string")).otherwise("")).alias("history"))
    encoded = encode_sequences(rows, vocab, "sample_id", [SequenceColumn("history", "item", MAX_LEN)], {"item": "item"})

    out = fresh_dir(spark, "pretrained_dataset")
    encoded.select("sample_id", "split", "item", "history", "tags", "label").write.partitionBy("split").parquet(f"{out}/data")
    ids = spark.range(size).join(vocab.of("item").select("id", "token"), "id", "left").join(known, "token", "left")
    ids.select("id", V.or_zeros("value", DIM).alias("vector")).write.parquet(f"{out}/vectors")
    vocab.table.write.parquet(f"{out}/vocab")
    _write_text(spark, f"{out}/feature_map", json.dumps({"item": {"vocab_size": size, "oov_idx": vocab.oov["item"]}, "history": {
        "shared_with": "item", "width": MAX_LEN}, "tags": {"vocab_size": top + 2, "oov_idx": top + 1, "width": longest}}))
    _write_text(spark, f"{out}/manifest", json.dumps({"dataset_id": "pretrained_v1", "complete": True, "path": out}))
    return spark.read.parquet(f"{out}/data").select("sample_id", "split", "item", "history", "tags", "label")


BUILD_PRETRAINED_DATASET_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY ts, sample_id) AS i, COUNT(*) OVER () AS n FROM long_samples),
s AS (SELECT *, CASE WHEN i <= FLOOR(0.8 * n) THEN 'train' WHEN i <= FLOOR(0.9 * n) THEN 'valid' ELSE 'test' END AS split FROM r),
v AS (SELECT CAST(item_index AS VARCHAR) AS token, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, CAST(item_index AS VARCHAR)) AS id
      FROM s WHERE split = 'train' GROUP BY item_index),
t AS (SELECT REGEXP_REPLACE(key, '^\\s+|\\s+$', '', 'g') AS k, value FROM pretrained_vectors),
k AS (SELECT CAST(CAST(k AS BIGINT) AS VARCHAR) AS token FROM t WHERE REGEXP_MATCHES(k, '^-?[0-9]+$') GROUP BY k
      HAVING COUNT(*) = 1 AND BOOL_AND(value IS NOT NULL AND LEN(value) = 16)),
o AS (SELECT COUNT(*) + 1 AS oov FROM v),
a AS (SELECT token, id FROM v UNION ALL
      SELECT token, oov + ROW_NUMBER() OVER (ORDER BY token) FROM k, o WHERE token NOT IN (SELECT token FROM v)),
tg AS (SELECT UNNEST(tag_ids) AS tag, LEN(tag_ids) AS l FROM item_info WHERE item_index IN (SELECT item_index FROM s WHERE split = 'train')),
w AS (SELECT COALESCE(MAX(l), 0) AS l, COALESCE(MAX(tag), 0) + 1 AS oov, COALESCE(LIST(DISTINCT tag), []) AS known FROM tg),
p AS (SELECT s.*, COALESCE(u.full_item_seq[1:GREATEST(LEAST(s.seq_len, LEN(u.full_item_seq)), 0)], []) AS p FROM s LEFT JOIN user_sequences u USING (user_index)),
h AS (SELECT sample_id, UNNEST(p[GREATEST(LEN(p) - 49, 1):]) AS item, GENERATE_SUBSCRIPTS(p[GREATEST(LEN(p) - 49, 1):], 1) AS pos FROM p),
g AS (SELECT sample_id, LIST(CAST(CASE WHEN COALESCE(h.item, 0) = 0 THEN 0 ELSE COALESCE(a.id, o.oov) END AS BIGINT) ORDER BY pos) AS ids
      FROM h CROSS JOIN o LEFT JOIN a ON a.token = CAST(h.item AS VARCHAR) GROUP BY sample_id)
SELECT p.sample_id, p.split, COALESCE(a.id, o.oov) AS item,
       LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - COALESCE(LEN(g.ids), 0)), lambda x: CAST(0 AS BIGINT)), COALESCE(g.ids, [])) AS history,
       LIST_TRANSFORM(RANGE(1, w.l + 1), lambda j: CAST(CASE WHEN i.tag_ids[j] IS NULL THEN 0 WHEN LIST_CONTAINS(w.known, i.tag_ids[j])
                                                           THEN i.tag_ids[j] ELSE w.oov END AS BIGINT)) AS tags, p.label
FROM p CROSS JOIN o CROSS JOIN w LEFT JOIN a ON a.token = CAST(p.item_index AS VARCHAR) LEFT JOIN g USING (sample_id)
LEFT JOIN item_info i ON i.item_index = p.item_index
"""


def add_days(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """Add the days of ``log`` that the dataset under ``out`` lacks, encoded by its grown vocabularies; return the dataset.

    A token keeps the id that its first day gives it, so that stored days stay valid. A missing value has the id after the
    last one of its day. All new days are added in one pass: a token's first day, its count there and the token itself
    order the new ids just as adding day after day does. What a failed call left behind is written over by the next.
    """
    done = read_manifest(spark, out) or {"batches": 0}
    batch = done["batches"]

    def stored(name: str, schema: str) -> DataFrame:
        parts = [f"{out}/{name}/batch={i}" for i in range(batch)]
        return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int")).alias("day")
    ids_schema = "day date, field string, oov long"
    log = fill_missing(log.select("sample_id", day, *AD_CATEGORICAL, "click_sequence", "click"))
    log = log.join(F.broadcast(stored("oov", ids_schema).select("day").distinct()), "day", "left_anti")
    days = [row[0] for row in log.select("day").distinct().orderBy("day").collect()]
    if days:
        own = [F.struct(F.lit(c).alias("field"), F.lit(0).alias("late"), F.array(F.col(c).cast("string")).alias("tokens")) for c in AD_CATEGORICAL]
        clicked = F.struct(F.lit("adgroup_id").alias("field"), F.lit(1).alias("late"), split_tokens(F.col("click_sequence"), "^").alias("tokens"))
        tokens = (log.select("day", F.explode(F.array(*own, clicked)).alias("f")).select("day", "f.field", "f.late", F.explode("f.tokens").alias("token"))
                  .where("token != ''").groupBy("field", "token", "day", "late").agg((-F.count(F.lit(1))).alias("n")))
        vocab = stored("vocab", VOCAB_SCHEMA.simpleString()[7:-1].replace(":", " "))
        first = (tokens.groupBy("field", "token").agg(F.min(F.struct("day", "late", "n")).alias("first")).select("field", "token", "first.*")
                 .join(vocab.select(F.col("vocab").alias("field"), "token"), ["field", "token"], "left_anti"))
        last = dict(vocab.groupBy("vocab").agg(F.max("id")).collect())
        base = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for c in AD_CATEGORICAL for x in (c, last.get(c, 0)))), F.col("field")), F.lit(0))
        first = rank_within(first, ["field"], [F.col(c) for c in ("day", "late", "n", "token")], "place").withColumn("id", F.col("place") + base)
        new = first.select(F.col("field").alias("vocab"), "token", F.col("id").cast("long"), (-F.col("n")).alias("freq"), "day")
        new.write.mode("overwrite").parquet(f"{out}/vocab/batch={batch}")
        tops = {(r.vocab, r.day): r.top for r in spark.read.parquet(f"{out}/vocab/batch={batch}").groupBy("vocab", "day").agg(F.max("id").alias("top")).collect()}
        oov = []
        for d in days:
            last |= {c: tops.get((c, d), last.get(c, 0)) for c in AD_CATEGORICAL}
            oov += [(d, c, last[c] + 1) for c in AD_CATEGORICAL]
        spark.createDataFrame(oov, ids_schema).write.mode("overwrite").parquet(f"{out}/oov/batch={batch}")

        batch += 1
        known = Vocabulary(stored("vocab", VOCAB_SCHEMA.simpleString()[7:-1].replace(":", " ")), dict.fromkeys(AD_CATEGORICAL, -1))
        encoded = encode_sequences(log, known, "sample_id", [SequenceColumn("click_sequence", "adgroup_id", 50)], {c: c for c in AD_CATEGORICAL})
        missing = spark.createDataFrame(oov, ids_schema).groupBy("day").pivot("field", AD_CATEGORICAL).agg(F.first("oov")).toDF(
            "day", *(f"_{c}" for c in AD_CATEGORICAL))
        encoded = encoded.join(F.broadcast(missing), "day").select(
            "sample_id", "day", *(F.when(F.col(c) < 0, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in AD_CATEGORICAL), "click_sequence", "click")
        encoded.write.mode("overwrite").partitionBy("day").parquet(f"{out}/rows/batch={batch - 1}")
        _write_text(spark, f"{out}/manifest", json.dumps({"batches": batch}))
    rows = spark.read.option("basePath", f"{out}/rows").parquet(*(f"{out}/rows/batch={i}" for i in range(batch)))
    return rows.select("sample_id", F.col("day").cast("date").alias("day"), *AD_CATEGORICAL, "click_sequence", "click")


def grow_dataset_daily(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ad log encoded day by day of its arrival; with ``out`` a later run adds only days that are new there."""
    return add_days(spark, ads(spark, folder), out or fresh_dir(spark, "daily_dataset"))


_TOKENS = " UNION ALL ".join(f"SELECT day, '{c}' AS field, 0 AS late, {c} AS token FROM f" for c in AD_CATEGORICAL)
_FILLED = ", ".join(f"COALESCE(CAST({c} AS VARCHAR), '{'0' if c.endswith('_level') else ''}') AS {c}" for c in AD_CATEGORICAL)

GROW_DATASET_DAILY_SQL = f"""
WITH f AS (SELECT ROW_NUMBER() OVER () AS r, sample_id, CAST((logged_at AT TIME ZONE 'UTC') AS DATE) AS day, {_FILLED},
                  STRING_SPLIT(COALESCE(click_sequence, ''), '^') AS s, COALESCE(click, 0.0) AS click FROM ad_impressions),
t AS ({_TOKENS} UNION ALL SELECT day, 'adgroup_id', 1, UNNEST(s) FROM f),
c AS (SELECT field, token, day, late, COUNT(*) AS n FROM t WHERE token <> '' GROUP BY ALL),
m AS (SELECT * FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY field, token ORDER BY day, late) = 1),
v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY field ORDER BY day, late, n DESC, token) AS id FROM m),
o AS (SELECT d.day, x.field, 1 + (SELECT COUNT(*) FROM v WHERE v.field = x.field AND v.day <= d.day) AS oov
      FROM (SELECT DISTINCT day FROM f) d, (SELECT UNNEST({AD_CATEGORICAL}) AS field) x),
e AS (SELECT r, UNNEST(s[GREATEST(LEN(s) - 49, 1):]) AS token, GENERATE_SUBSCRIPTS(s[GREATEST(LEN(s) - 49, 1):], 1) AS pos FROM f),
g AS (SELECT r, LIST(CAST(COALESCE(v.id, 0) AS BIGINT) ORDER BY pos) AS ids FROM e LEFT JOIN v ON v.field = 'adgroup_id' AND v.token = e.token GROUP BY r)
SELECT f.sample_id, f.day, {", ".join(f"COALESCE(v_{c}.id, o_{c}.oov) AS {c}" for c in [*AD_CATEGORICAL])},
       LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(g.ids)), lambda x: CAST(0 AS BIGINT)), g.ids) AS click_sequence, f.click
FROM f JOIN g USING (r) {" ".join(f"LEFT JOIN v v_{c} ON v_{c}.field = '{c}' AND v_{c}.token = f.{c} JOIN o o_{c} ON o_{c}.field = '{c}' AND o_{c}.day = f.day" for c in AD_CATEGORICAL)}
"""
