"""Queries over the ad display log ``ad_impressions`` and the supplied
linear/factor parameters ``feature_params``."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.functions import vectors as V
from clickframe.operators import metrics, scoring
from clickframe.operators.encode import SequenceColumn, encode_categorical, encode_sequences, hash_bucket
from clickframe.operators.scale import apply_affine, approx_quantiles, bucketize, exact_quantiles, fit_minmax, fit_standard
from clickframe.operators.splits import split_random, split_sequential
from clickframe.operators.vocab import Vocabulary, extend_vocab, fit_vocab, longest_values, merge_shared, token_counts
from clickframe.plans.build import build_dataset, with_split
from clickframe.plans.encoder import Encoder, EncoderModel, fill_missing
from clickframe.plans.spec import CATEGORICAL, NUMERIC, SEQUENCE, DatasetSpec, Feature, select_features
from clickframe.session import fresh_dir, input_digest, load_table, stable_dir

AD_COLUMNS = ["sample_id", "userid", "adgroup_id", "campaign_id", "cate_id", "brand", "pid", "age_level", "gender",
              "shopping_level", "price", "click_sequence", "cate_sequence", "click", "conversion"]
AD_CATEGORICAL = ["userid", "adgroup_id", "campaign_id", "cate_id", "brand", "pid", "gender", "age_level",
                  "shopping_level"]
# Parameter fields of the supplied linear and factorization models, in field order 1..7.
PARAM_FIELDS = ["adgroup_id", "cate_id", "brand", "pid", "gender", "age_level", "shopping_level"]
FACTOR_DIM = 8


def ads(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "ad_impressions")


def ad_spec(dataset_id: str = "ads_v1", min_freq: int = 1) -> DatasetSpec:
    """The ad dataset: nine categoricals, standardized price and two histories
    that share the adgroup and category vocabularies."""
    src = {"userid": "user", "gender": "user", "age_level": "user", "shopping_level": "user", "pid": "context"}
    feats = [Feature(c, CATEGORICAL, src.get(c, "item"), min_freq=min_freq) for c in AD_CATEGORICAL]
    feats.append(Feature("price", NUMERIC, "item", normalizer="standard"))
    feats.append(Feature("click_sequence", SEQUENCE, "user", min_freq=min_freq, max_len=50, padding="pre",
                         share_embedding="adgroup_id"))
    feats.append(Feature("cate_sequence", SEQUENCE, "user", min_freq=min_freq, max_len=50, padding="pre",
                         share_embedding="cate_id"))
    return DatasetSpec(dataset_id, "sample_id", tuple(feats), ("click", "conversion"))


def ad_splits(spark: SparkSession, folder: str) -> DataFrame:
    """All rows with a split column: the last 10% by sample_id test, the 10% before valid."""
    return split_sequential(ads(spark, folder).select(*AD_COLUMNS), [F.col("sample_id")], 0.1, 0.1)


def _parts(df: DataFrame) -> dict[str, DataFrame]:
    return {s: df.where(F.col("split") == s).drop("split") for s in ("train", "valid", "test")}


def build_ads(spark: SparkSession, folder: str, dataset_id: str = "ads_v1", min_freq: int = 1):
    """Build (or reuse) the encoded ad dataset; returns (encoder, parts)."""
    spec = ad_spec(dataset_id, min_freq)
    out = stable_dir(spark, f"ads_build/{dataset_id}-mf{min_freq}-{input_digest(spark, folder, "ad_impressions")}")
    return build_dataset(spark, spec, _parts(ad_splits(spark, folder)), out)


def fit_ad_encoder(spark: SparkSession, folder: str) -> EncoderModel:
    train = ad_splits(spark, folder).where(F.col("split") == "train").drop("split")
    return Encoder(ad_spec()).fit(train)


# ---------------------------------------------------------------- cleaning


def fill_missing_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls to '' / 0 / 0.0 per type, labels included; NaN untouched."""
    return fill_missing(ads(spark, folder).select(*AD_COLUMNS))


FILL_MISSING_SQL = """
SELECT sample_id, COALESCE(userid, '') AS userid, COALESCE(adgroup_id, '') AS adgroup_id,
       COALESCE(campaign_id, '') AS campaign_id, COALESCE(cate_id, '') AS cate_id, COALESCE(brand, '') AS brand,
       COALESCE(pid, '') AS pid, COALESCE(age_level, 0) AS age_level, COALESCE(gender, '') AS gender,
       COALESCE(shopping_level, 0) AS shopping_level, COALESCE(price, 0.0) AS price,
       COALESCE(click_sequence, '') AS click_sequence, COALESCE(cate_sequence, '') AS cate_sequence,
       COALESCE(click, 0.0) AS click, COALESCE(conversion, 0.0) AS conversion
FROM ad_impressions
"""


def select_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Active features of source 'user' plus labels (campaign_id is declared inactive)."""
    feats = (Feature("userid", CATEGORICAL, "user"), Feature("age_level", CATEGORICAL, "user"),
             Feature("gender", CATEGORICAL, "user"), Feature("shopping_level", CATEGORICAL, "user"),
             Feature("adgroup_id", CATEGORICAL, "item"), Feature("campaign_id", CATEGORICAL, "item", active=False),
             Feature("cate_id", CATEGORICAL, "item"), Feature("brand", CATEGORICAL, "item"),
             Feature("price", NUMERIC, "item"), Feature("click_sequence", SEQUENCE, "item"),
             Feature("pid", CATEGORICAL, "context"))
    spec = DatasetSpec("ads_v1", "sample_id", feats, ("click", "conversion"))
    chosen = select_features(spec, source="user")
    return ads(spark, folder).select(spec.key, *[f.name for f in chosen], *spec.labels)


SELECT_FEATURES_SQL = "SELECT sample_id, userid, age_level, gender, shopping_level, click, conversion FROM ad_impressions"


def derive_columns(df: DataFrame, derivations) -> DataFrame:
    """Apply ``(name, fn(df) -> Column, dtype)`` derivations in order, casting each."""
    for name, fn, dtype in derivations:
        df = df.withColumn(name, fn(df).cast(dtype))
    return df


def derive_ad_columns(spark: SparkSession, folder: str) -> DataFrame:
    """cate_copy copies cate_id; event_hour is the UTC hour (from epoch seconds, so the
    session time zone does not matter); age_text is age_level as text."""
    df = derive_columns(ads(spark, folder), [
        ("cate_copy", lambda d: F.col("cate_id"), "string"),
        ("event_hour", lambda d: F.floor(F.pmod(F.unix_seconds("event_time"), F.lit(86400)) / 3600), "bigint"),
        ("age_text", lambda d: F.col("age_level"), "string")])
    return df.select("sample_id", "cate_copy", "event_hour", "age_text")


DERIVE_COLUMN_SQL = """
SELECT sample_id, cate_id AS cate_copy, CAST(EXTRACT(hour FROM (event_time AT TIME ZONE 'UTC')) AS BIGINT) AS event_hour,
       CAST(age_level AS VARCHAR) AS age_text FROM ad_impressions
"""


def bucket_hash_users(spark: SparkSession, folder: str) -> DataFrame:
    """userid (null as '') into 10 MD5 buckets, no vocabulary."""
    return ads(spark, folder).select("sample_id", hash_bucket(F.coalesce(F.col("userid"), F.lit("")), 10).alias("user_bucket"))


BUCKET_HASH_SQL = """
SELECT sample_id, CAST(CAST(('0x' || SUBSTR(MD5(COALESCE(userid, '')), 1, 16)) AS UBIGINT) % 10 AS INTEGER) AS user_bucket
FROM ad_impressions
"""

DECILES = [i / 10 for i in range(1, 10)]


def bucket_quantile_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price into 10 equal-count buckets by exact interior quantiles."""
    df = ads(spark, folder)
    bounds = exact_quantiles(df, "price", DECILES)
    return df.select("sample_id", bucketize("price", bounds).alias("price_bucket"))


BUCKET_QUANTILE_SQL = """
WITH q AS (SELECT QUANTILE_CONT(price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS b
           FROM ad_impressions WHERE price IS NOT NULL AND NOT ISNAN(price))
SELECT sample_id, CASE WHEN price IS NULL OR ISNAN(price) THEN NULL
                       ELSE CAST(LEN(LIST_FILTER(q.b, lambda x: x <= price)) AS INTEGER) END AS price_bucket
FROM ad_impressions, q
"""


def bucket_quantile_price_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Price buckets from approximate quantiles (bounded memory at any size)."""
    df = ads(spark, folder)
    bounds = approx_quantiles(df, "price", DECILES, accuracy=10000)
    arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds and bounds[0] is not None else F.lit(None).cast("array<double>")
    return df.select("sample_id", bucketize("price", [b for b in bounds if b is not None]).alias("price_bucket"),
                     arr.alias("boundaries"))


def scale_standard_price(spark: SparkSession, folder: str) -> DataFrame:
    df = ads(spark, folder)
    m, s = fit_standard(df, ["price"])["price"]
    return df.select("sample_id", apply_affine("price", m, s).alias("price_scaled"))


SCALE_STANDARD_SQL = """
WITH v AS (SELECT COALESCE(price, 0.0) AS x FROM ad_impressions),
s AS (SELECT AVG(x) AS m, STDDEV_POP(x) AS sd FROM v WHERE NOT ISNAN(x))
SELECT sample_id, (COALESCE(price, 0.0) - s.m) / CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 1 ELSE s.sd END AS price_scaled
FROM ad_impressions, s
"""


def scale_minmax_price(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max fitted on September 2026 before the 25th (UTC), applied to every row."""
    df = ads(spark, folder)
    fit_rows = df.where((F.col("event_time") >= F.lit("2026-09-01T00:00:00Z").cast("timestamp"))
                        & (F.col("event_time") < F.lit("2026-09-25T00:00:00Z").cast("timestamp")))
    lo, rng = fit_minmax(fit_rows, ["price"])["price"]
    return df.select("sample_id", apply_affine("price", lo, rng).alias("price_scaled"))


SCALE_MINMAX_SQL = """
WITH v AS (SELECT COALESCE(price, 0.0) AS x FROM ad_impressions
           WHERE event_time >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-09-25 00:00:00+00'),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v WHERE NOT ISNAN(x))
SELECT sample_id, (COALESCE(price, 0.0) - s.lo) / CASE WHEN s.hi - s.lo = 0 THEN 1 ELSE s.hi - s.lo END AS price_scaled
FROM ad_impressions, s
"""

# ---------------------------------------------------------------- splits


def split_sequential_ads(spark: SparkSession, folder: str) -> DataFrame:
    return ad_splits(spark, folder).select("sample_id", "split")


SPLIT_SEQUENTIAL_SQL = """
WITH r AS (SELECT sample_id, ROW_NUMBER() OVER (ORDER BY sample_id) AS pos, COUNT(*) OVER () AS n FROM ad_impressions)
SELECT sample_id, CASE WHEN pos > n - FLOOR(0.1 * n) THEN 'test'
                       WHEN pos > n - 2 * FLOOR(0.1 * n) THEN 'valid' ELSE 'train' END AS split FROM r
"""


def split_random_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sizes over the MD5 order of '2026:<sample_id>'."""
    return split_random(ads(spark, folder).select("sample_id"), "sample_id", 2026).select("sample_id", "split")


SPLIT_RANDOM_SQL = """
WITH r AS (SELECT sample_id, ROW_NUMBER() OVER (ORDER BY MD5('2026:' || CAST(sample_id AS VARCHAR)), sample_id) AS pos,
                  COUNT(*) OVER () AS n FROM ad_impressions)
SELECT sample_id, CASE WHEN pos > n - FLOOR(0.1 * n) THEN 'test'
                       WHEN pos > n - 2 * FLOOR(0.1 * n) THEN 'valid' ELSE 'train' END AS split FROM r
"""

# ---------------------------------------------------------------- vocabularies and encoding


def _adgroup_vocab(df: DataFrame, min_freq: int) -> Vocabulary:
    return fit_vocab(token_counts(df, ["adgroup_id"]).select("field", "token", "n"), min_freq)


def encode_adgroups(spark: SparkSession, folder: str) -> DataFrame:
    """adgroup_id to ids of a min_freq 2 vocabulary over all rows; rare, '' and null give OOV."""
    df = ads(spark, folder)
    vocab = _adgroup_vocab(df, 2)
    out = encode_categorical(df.select("sample_id", "adgroup_id"), vocab, {"adgroup_id": "adgroup_id"},
                             outputs={"adgroup_id": "adgroup_code"})
    return out.select("sample_id", "adgroup_code")


VOCAB_CTE = """
tc AS (SELECT COALESCE(adgroup_id, '') AS token, COUNT(*) AS n FROM ad_impressions GROUP BY 1),
v AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM tc WHERE n >= {min_freq} AND token <> ''),
o AS (SELECT COUNT(*) + 1 AS oov FROM v)
"""

ENCODE_CATEGORICAL_SQL = "WITH " + VOCAB_CTE.format(min_freq=2) + """
SELECT a.sample_id, CAST(COALESCE(v.id, o.oov) AS BIGINT) AS adgroup_code
FROM ad_impressions a CROSS JOIN o LEFT JOIN v ON v.token = a.adgroup_id
"""


def encode_click_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """click_sequence to 50 ids, pre (tail, left pad) and post (head, right pad)."""
    df = ads(spark, folder)
    vocab = _adgroup_vocab(df, 1)
    out = encode_sequences(df.select("sample_id", "click_sequence"), vocab, "sample_id", [
        SequenceColumn("click_sequence", "adgroup_id", 50, "pre", output="seq_pre"),
        SequenceColumn("click_sequence", "adgroup_id", 50, "post", output="seq_post")])
    return out.select("sample_id", "seq_pre", "seq_post")


ENCODE_SEQUENCE_SQL = "WITH " + VOCAB_CTE.format(min_freq=1) + """,
s AS (SELECT DISTINCT sample_id, CASE WHEN click_sequence IS NULL OR click_sequence = '' THEN []
                                      ELSE STRING_SPLIT(click_sequence, '^') END AS t FROM ad_impressions),
e AS (SELECT sample_id, UNNEST(t) AS tok, GENERATE_SUBSCRIPTS(t, 1) AS pos, LEN(t) AS n FROM s),
m AS (SELECT e.sample_id, e.pos, e.n, CASE WHEN e.tok = '' THEN 0 ELSE COALESCE(v.id, o.oov) END AS id
      FROM e CROSS JOIN o LEFT JOIN v ON v.token = e.tok),
g AS (SELECT sample_id, LIST(CAST(id AS BIGINT) ORDER BY pos) FILTER (WHERE pos > n - 50) AS pre,
             LIST(CAST(id AS BIGINT) ORDER BY pos) FILTER (WHERE pos <= 50) AS post FROM m GROUP BY sample_id)
SELECT a.sample_id,
       LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(COALESCE(g.pre, []))), lambda x: CAST(0 AS BIGINT)), COALESCE(g.pre, [])) AS seq_pre,
       LIST_CONCAT(COALESCE(g.post, []), LIST_TRANSFORM(RANGE(50 - LEN(COALESCE(g.post, []))), lambda x: CAST(0 AS BIGINT))) AS seq_post
FROM ad_impressions a LEFT JOIN g USING (sample_id)
"""

SPLIT_CTE = """r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY sample_id) AS pos, COUNT(*) OVER () AS n FROM ad_impressions),
sp AS (SELECT *, CASE WHEN pos > n - FLOOR(0.1 * n) THEN 'test' WHEN pos > n - 2 * FLOOR(0.1 * n) THEN 'valid'
                      ELSE 'train' END AS split FROM r)"""

ENCODE_META_SQL = "WITH " + SPLIT_CTE + """,
c AS (SELECT split, userid AS token, COUNT(*) AS n FROM sp WHERE userid IS NOT NULL GROUP BY split, userid),
v1 AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM c WHERE split = 'train'),
v2 AS (SELECT token, (SELECT COUNT(*) FROM v1) + ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id
       FROM c WHERE split = 'valid' AND token NOT IN (SELECT token FROM v1)),
v12 AS (SELECT * FROM v1 UNION ALL SELECT * FROM v2),
v3 AS (SELECT token, (SELECT COUNT(*) FROM v12) + ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id
       FROM c WHERE split = 'test' AND token NOT IN (SELECT token FROM v12)),
v AS (SELECT * FROM v12 UNION ALL SELECT * FROM v3)
SELECT sp.sample_id, CAST(COALESCE(v.id, (SELECT COUNT(*) + 1 FROM v)) AS BIGINT) AS user_code
FROM sp LEFT JOIN v ON v.token = sp.userid
"""

VOCAB_EXTEND_SQL = "WITH " + SPLIT_CTE + """,
tc AS (SELECT COALESCE(cate_id, '') AS token, COUNT(*) AS n FROM sp WHERE split = 'train' GROUP BY 1),
v AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM tc WHERE token <> ''),
nw AS (SELECT DISTINCT cate_id AS token FROM sp WHERE split <> 'train' AND cate_id IS NOT NULL AND cate_id <> ''
       AND cate_id NOT IN (SELECT token FROM v)),
a AS (SELECT token, (SELECT COUNT(*) FROM v) + ROW_NUMBER() OVER (ORDER BY token) AS id FROM nw),
al AS (SELECT token, id, FALSE AS is_new FROM v UNION ALL SELECT token, id, TRUE FROM a)
SELECT token, CAST(id AS BIGINT) AS id, is_new, CAST((SELECT MAX(id) + 1 FROM al) AS BIGINT) AS oov_id FROM al
"""

VOCAB_SHARE_SQL = """
WITH oc AS (SELECT COALESCE(adgroup_id, '') AS token, COUNT(*) AS n FROM ad_impressions GROUP BY 1),
ov AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM oc WHERE n >= 2 AND token <> ''),
st AS (SELECT UNNEST(CASE WHEN click_sequence IS NULL THEN [''] ELSE STRING_SPLIT(click_sequence, '^') END) AS token
       FROM ad_impressions),
sc AS (SELECT token, COUNT(*) AS n FROM st GROUP BY token),
sv AS (SELECT token, n FROM sc WHERE n >= 2 AND token <> '' AND token NOT IN (SELECT token FROM ov)),
sa AS (SELECT token, (SELECT COUNT(*) FROM ov) + ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM sv),
al AS (SELECT token, id, 'adgroup_id' AS source_field FROM ov UNION ALL SELECT token, id, 'click_sequence' FROM sa)
SELECT token, CAST(id AS BIGINT) AS id, source_field, CAST((SELECT MAX(id) + 1 FROM al) AS BIGINT) AS oov_id FROM al
"""


def encode_user_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Dense userid ids over every split: train vocabulary, then valid's and test's new keys."""
    df = ad_splits(spark, folder)
    counts = (df.where(F.col("userid").isNotNull()).groupBy("split", F.col("userid").alias("token"))
              .agg(F.count(F.lit(1)).alias("n")).cache())
    train = counts.where(F.col("split") == "train").select(F.lit("userid").alias("field"), "token", "n")
    vocab = fit_vocab(train, 1, na_value="\u0000")
    for s in ("valid", "test"):
        new = counts.where(F.col("split") == s).select("token", F.col("n").alias("freq"))
        vocab, _ = extend_vocab(vocab, "userid", new, [F.col("freq").desc(), F.col("token").asc()],
                                keep_empty=True)
    out = encode_categorical(df.select("sample_id", "userid"), vocab, {"userid": "userid"},
                             outputs={"userid": "user_code"})
    return out.select("sample_id", "user_code")


def vocab_build_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased brand vocabulary, min_freq 2, '' dropped."""
    df = ads(spark, folder).select(F.lower(F.col("brand")).alias("brand"))
    vocab = fit_vocab(token_counts(df, ["brand"]).select("field", "token", "n"), 2)
    oov = vocab.oov["brand"]
    return vocab.of("brand").select("token", "id", "freq", F.lit(oov).cast("long").alias("oov_id"),
                                    F.lit(oov + 1).cast("long").alias("vocab_size"))


VOCAB_BUILD_SQL = """
WITH tc AS (SELECT LOWER(COALESCE(brand, '')) AS token, COUNT(*) AS n FROM ad_impressions GROUP BY 1),
v AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id, n AS freq FROM tc WHERE n >= 2 AND token <> '')
SELECT token, CAST(id AS BIGINT) AS id, CAST(freq AS BIGINT) AS freq, CAST((SELECT COUNT(*) + 1 FROM v) AS BIGINT) AS oov_id,
       CAST((SELECT COUNT(*) + 2 FROM v) AS BIGINT) AS vocab_size FROM v
"""


def vocab_share_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """adgroup_id vocabulary extended by click_sequence tokens, min_freq 2 each."""
    df = ads(spark, folder)
    counts = token_counts(df, ["adgroup_id"], {"click_sequence": "^"}).select("field", "token", "n")
    vocab = fit_vocab(counts, 2)
    owner_tokens = vocab.of("adgroup_id").select("token").withColumn("_own", F.lit(True))
    merged = merge_shared(vocab, "adgroup_id", ["click_sequence"])
    oov = merged.oov["adgroup_id"]
    return (merged.of("adgroup_id").join(owner_tokens, "token", "left")
            .select("token", "id", F.when(F.col("_own"), "adgroup_id").otherwise("click_sequence").alias("source_field"),
                    F.lit(oov).cast("long").alias("oov_id")))


def vocab_extend_categories(spark: SparkSession, folder: str) -> DataFrame:
    """cate_id train vocabulary plus new valid/test tokens in token order."""
    df = ad_splits(spark, folder)
    train = df.where(F.col("split") == "train")
    vocab = fit_vocab(token_counts(train, ["cate_id"]).select("field", "token", "n"), 1)
    new = df.where(F.col("split") != "train").select(F.col("cate_id").alias("token")).distinct()
    ext, added = extend_vocab(vocab, "cate_id", new, [F.col("token").asc()])
    oov = ext.oov["cate_id"]
    added_tokens = added.select("token").withColumn("_new", F.lit(True))
    return (ext.of("cate_id").join(added_tokens, "token", "left")
            .select("token", "id", F.coalesce(F.col("_new"), F.lit(False)).alias("is_new"),
                    F.lit(oov).cast("long").alias("oov_id")))


def token_counts_ads(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["adgroup_id"], {"click_sequence": "^", "cate_sequence": "^"}
    lengths = F.broadcast(longest_values(ads(spark, folder), *columns))  # one row per field
    return token_counts(ads(spark, folder), *columns).join(lengths, "field").select("field", "token", "n", "max_len")


TOKEN_COUNTS_SQL = """
WITH t AS (
  SELECT 'adgroup_id' AS field, COALESCE(adgroup_id, '') AS token, 1 AS len FROM ad_impressions
  UNION ALL
  SELECT 'click_sequence', UNNEST(CASE WHEN click_sequence IS NULL THEN [''] ELSE STRING_SPLIT(click_sequence, '^') END),
         CASE WHEN click_sequence IS NULL THEN 1 ELSE LEN(STRING_SPLIT(click_sequence, '^')) END FROM ad_impressions
  UNION ALL
  SELECT 'cate_sequence', UNNEST(CASE WHEN cate_sequence IS NULL THEN [''] ELSE STRING_SPLIT(cate_sequence, '^') END),
         CASE WHEN cate_sequence IS NULL THEN 1 ELSE LEN(STRING_SPLIT(cate_sequence, '^')) END FROM ad_impressions)
SELECT field, token, CAST(COUNT(*) AS BIGINT) AS n, CAST(MAX(MAX(len)) OVER (PARTITION BY field) AS INTEGER) AS max_len
FROM t GROUP BY field, token
"""


def entity_lookup(df: DataFrame, key: str, value, seq: str, order: str, preview: int = 20) -> DataFrame:
    """Match count for one id and, for its first row by ``order``, token count and preview."""
    m = df.where(F.col(key) == F.lit(value))
    first = F.min(F.struct(F.col(order).alias("o"), F.col(seq).alias("s")))
    agg = m.agg(F.count(F.lit(1)).alias("n_matches"), first.alias("_f"))
    toks = F.split(F.col("_f.s"), "\\^", -1)
    n_tok = F.when(F.col("_f").isNull(), F.lit(None)).when(F.col("_f.s").isNull() | (F.col("_f.s") == ""), F.lit(0)) \
        .otherwise(F.size(toks))
    prev = F.when(F.col("_f").isNull(), F.lit(None)).when(F.col("_f.s").isNull() | (F.col("_f.s") == ""),
                                                           F.array().cast("array<string>")).otherwise(F.slice(toks, 1, preview))
    return agg.select(F.col("n_matches").cast("long"), F.col("_f.o").alias(f"first_{order}"),
                      n_tok.cast("int").alias("n_tokens"), prev.alias("preview"))


def entity_lookup_heavy_user(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of userid '999000001' (exact match) and a preview of the first one."""
    return entity_lookup(ads(spark, folder), "userid", "999000001", "click_sequence", "sample_id")


ENTITY_LOOKUP_SQL = """
WITH m AS (SELECT * FROM ad_impressions WHERE userid = '999000001'),
f AS (SELECT sample_id, click_sequence FROM m ORDER BY sample_id LIMIT 1)
SELECT CAST((SELECT COUNT(*) FROM m) AS BIGINT) AS n_matches, f.sample_id AS first_sample_id,
       CAST(CASE WHEN f.click_sequence IS NULL OR f.click_sequence = '' THEN 0 ELSE LEN(STRING_SPLIT(f.click_sequence, '^')) END AS INTEGER) AS n_tokens,
       CASE WHEN f.click_sequence IS NULL OR f.click_sequence = '' THEN [] ELSE STRING_SPLIT(f.click_sequence, '^')[1:20] END AS preview
FROM (SELECT 1) d LEFT JOIN f ON TRUE
"""

# ---------------------------------------------------------------- dataset build


AD_OUTPUT = ["sample_id", "split", "userid", "adgroup_id", "campaign_id", "cate_id", "brand", "pid", "gender",
             "age_level", "shopping_level", "price", "click_sequence", "cate_sequence", "click", "conversion"]
ENCODED_VIEW = ["sample_id", "userid", "adgroup_id", "cate_id", "brand", "pid", "price", "click_sequence", "click"]


def _encoded_ads_sql(with_split: bool, columns: list[str]) -> str:
    """Reference SQL of the ad encoding: train-only vocabularies, shared sequence
    vocabularies, standardized price and left-padded sequences."""
    cat_fill = {c: (f"CAST(COALESCE({c}, 0) AS VARCHAR)" if c in ("age_level", "shopping_level") else f"COALESCE({c}, '')")
                for c in AD_CATEGORICAL}
    fill = ", ".join(f"{e} AS {c}" for c, e in cat_fill.items())
    toks = " UNION ALL ".join(f"SELECT '{c}' AS field, {c} AS token FROM tr" for c in AD_CATEGORICAL)
    joins = " ".join(f"LEFT JOIN v AS v_{c} ON v_{c}.field = '{c}' AND v_{c}.token = f.{c}" for c in AD_CATEGORICAL)
    cats = ", ".join(f"CAST(COALESCE(v_{c}.id, (SELECT oov FROM oo WHERE field = '{c}')) AS BIGINT) AS {c}"
                     for c in AD_CATEGORICAL)
    return "WITH " + SPLIT_CTE + f""",
f AS (SELECT sample_id, split, {fill}, COALESCE(price, 0.0) AS price, COALESCE(click_sequence, '') AS click_sequence,
             COALESCE(cate_sequence, '') AS cate_sequence, COALESCE(click, 0.0) AS click,
             COALESCE(conversion, 0.0) AS conversion FROM sp),
tr AS (SELECT * FROM f WHERE split = 'train'),
tok AS ({toks}
        UNION ALL SELECT 'click_sequence', UNNEST(STRING_SPLIT(click_sequence, '^')) FROM tr
        UNION ALL SELECT 'cate_sequence', UNNEST(STRING_SPLIT(cate_sequence, '^')) FROM tr),
cnt AS (SELECT field, token, COUNT(*) AS n FROM tok WHERE token <> '' GROUP BY ALL),
v0 AS (SELECT field, token, ROW_NUMBER() OVER (PARTITION BY field ORDER BY n DESC, token) AS id FROM cnt),
sh AS (SELECT * FROM (VALUES ('click_sequence', 'adgroup_id'), ('cate_sequence', 'cate_id')) t(field, owner)),
nw AS (SELECT sh.owner, s.token, s.id FROM sh JOIN v0 s ON s.field = sh.field
       LEFT JOIN v0 ow ON ow.field = sh.owner AND ow.token = s.token WHERE ow.token IS NULL),
sz AS (SELECT field, COUNT(*) AS n FROM v0 GROUP BY field),
na AS (SELECT nw.owner AS field, nw.token, sz.n + ROW_NUMBER() OVER (PARTITION BY nw.owner ORDER BY nw.id) AS id
       FROM nw JOIN sz ON sz.field = nw.owner),
v AS (SELECT * FROM v0 WHERE field NOT IN ('click_sequence', 'cate_sequence') UNION ALL SELECT * FROM na),
oo AS (SELECT field, MAX(id) + 1 AS oov FROM v GROUP BY field),
sc AS (SELECT AVG(price) AS m, CASE WHEN STDDEV_POP(price) = 0 OR STDDEV_POP(price) IS NULL THEN 1
                                    ELSE STDDEV_POP(price) END AS sd FROM tr WHERE NOT ISNAN(price)),
sq AS (SELECT DISTINCT sample_id, 'adgroup_id' AS owner, 1 AS k, click_sequence AS s FROM f
       UNION ALL SELECT DISTINCT sample_id, 'cate_id', 2, cate_sequence FROM f),
sl AS (SELECT sample_id, owner, k, CASE WHEN s = '' THEN [] ELSE STRING_SPLIT(s, '^') END AS t FROM sq),
st AS (SELECT sample_id, owner, k, UNNEST(t[GREATEST(LEN(t) - 49, 1):]) AS token,
              GENERATE_SUBSCRIPTS(t[GREATEST(LEN(t) - 49, 1):], 1) AS pos FROM sl),
se AS (SELECT st.sample_id, st.k, st.pos,
              CASE WHEN st.token = '' THEN 0 ELSE COALESCE(v.id, (SELECT oov FROM oo WHERE oo.field = st.owner)) END AS id
       FROM st LEFT JOIN v ON v.field = st.owner AND v.token = st.token),
sg AS (SELECT sample_id, k, LIST(CAST(id AS BIGINT) ORDER BY pos) AS ids FROM se GROUP BY sample_id, k),
sp2 AS (SELECT sample_id, k, LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(ids)), lambda q: CAST(0 AS BIGINT)), ids) AS ids FROM sg),
z AS (SELECT LIST_TRANSFORM(RANGE(50), lambda q: CAST(0 AS BIGINT)) AS z),
enc AS (SELECT f.sample_id, f.split, {cats}, (f.price - sc.m) / sc.sd AS price,
               COALESCE(s1.ids, z.z) AS click_sequence, COALESCE(s2.ids, z.z) AS cate_sequence, f.click, f.conversion
        FROM f CROSS JOIN sc CROSS JOIN z {joins}
        LEFT JOIN sp2 s1 ON s1.sample_id = f.sample_id AND s1.k = 1 LEFT JOIN sp2 s2 ON s2.sample_id = f.sample_id AND s2.k = 2)
SELECT {", ".join(columns)} FROM enc
"""


def build_ad_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Split by sample order, fit on train, write encoded splits; reuse a finished build."""
    _, parts = build_ads(spark, folder)
    return with_split(parts).select(*AD_OUTPUT)


def encode_ad_table(spark: SparkSession, folder: str) -> DataFrame:
    """The train-fitted encoder applied to every row of the ad log."""
    model = fit_ad_encoder(spark, folder)
    return model.transform(ads(spark, folder)).select(*ENCODED_VIEW)


def encoder_roundtrip(spark: SparkSession, folder: str, dataset_id: str = "ads_v1") -> DataFrame:
    """Save the fitted encoder, load it back under ``dataset_id`` and encode every row."""
    model = fit_ad_encoder(spark, folder)
    path = fresh_dir(spark, "encoder")
    model.save(path)
    loaded = EncoderModel.load(spark, path, dataset_id)
    return loaded.transform(ads(spark, folder)).select(*ENCODED_VIEW)


BUILD_AD_DATASET_SQL = _encoded_ads_sql(True, AD_OUTPUT)

# The encoded rows as ``enc`` and the id of unknown tokens by field as ``oo``.
ENCODED_ADS_CTE = _encoded_ads_sql(False, ["sample_id"]).rsplit("SELECT sample_id FROM enc", 1)[0]

_CATALOG_ROWS = ", ".join(
    f"('{c}', {i}, '{t}', {w}, {sh})" for i, (c, t, w, sh) in enumerate(
        [(c, "categorical", 1, "NULL") for c in AD_CATEGORICAL] + [("price", "numeric", 1, "NULL"),
         ("click_sequence", "sequence", 50, "'adgroup_id'"), ("cate_sequence", "sequence", 50, "'cate_id'")]))

FEATURE_CATALOG_SQL = ENCODED_ADS_CTE + f"""
SELECT feature, feature_type, vocab_size, oov_id, width, shared_with,
       CAST(COALESCE(SUM(CASE WHEN shared_with IS NULL THEN vocab_size ELSE 0 END)
                     OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset,
       CAST(COUNT(*) OVER () AS INTEGER) AS num_fields,
       CAST(SUM(CASE WHEN shared_with IS NULL THEN vocab_size ELSE 0 END) OVER () AS BIGINT) AS total_features
FROM (SELECT c.feature, c.ord, c.feature_type, CAST(c.width AS INTEGER) AS width, c.shared_with,
             CAST(CASE WHEN c.feature_type = 'numeric' THEN 1 ELSE oo.oov + 1 END AS BIGINT) AS vocab_size,
             CAST(CASE WHEN c.feature_type = 'numeric' THEN NULL ELSE oo.oov END AS BIGINT) AS oov_id
      FROM (VALUES {_CATALOG_ROWS}) c(feature, ord, feature_type, width, shared_with)
      LEFT JOIN oo ON oo.field = COALESCE(c.shared_with, c.feature))
"""
ENCODE_TABLE_SQL = _encoded_ads_sql(False, ENCODED_VIEW)


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = build_ads(spark, folder)
    return model.catalog(spark)


# ---------------------------------------------------------------- supplied-parameter scoring


def _scored_base(spark: SparkSession, folder: str, with_sequence: bool = False,
                 rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    params = load_table(spark, folder, "feature_params")
    cols = ["sample_id", *PARAM_FIELDS] + (["click_sequence"] if with_sequence else [])
    if rows is not None:
        cols += [c for c in ("userid", "click") if c not in cols]
    src = rows if rows is not None else ads(spark, folder)
    df = scoring.attach_params(src.select(*cols), params, PARAM_FIELDS, FACTOR_DIM)
    return df, params


def score_lr(spark: SparkSession, folder: str) -> DataFrame:
    """Bias 0 + one weight per field token + the adgroup weights of every click_sequence token."""
    df, params = _scored_base(spark, folder, with_sequence=True)
    seqw = scoring.sequence_weight_sum(df, "sample_id", "click_sequence", params, "adgroup_id")
    out = df.join(seqw, "sample_id", "left")
    logit = scoring.linear_part(len(PARAM_FIELDS)) + F.coalesce(F.col("_seqw"), F.lit(0.0))
    return out.select("sample_id", logit.alias("logit")).withColumn("pred", V.sigmoid("logit"))


_FIELD_TOKENS = " UNION ALL ".join(
    f"SELECT sample_id, '{f}' AS field, CAST({f} AS VARCHAR) AS token FROM (SELECT DISTINCT sample_id, {f} FROM ad_impressions)"
    for f in PARAM_FIELDS)

SCORE_LR_SQL = f"""
WITH ft AS ({_FIELD_TOKENS}),
lin AS (SELECT ft.sample_id, SUM(COALESCE(p.weight, 0.0)) AS w FROM ft LEFT JOIN feature_params p
        ON p.field = ft.field AND p.token = ft.token GROUP BY ft.sample_id),
seq AS (SELECT sample_id, UNNEST(STRING_SPLIT(click_sequence, '^')) AS token
        FROM (SELECT DISTINCT sample_id, click_sequence FROM ad_impressions) WHERE click_sequence IS NOT NULL),
sw AS (SELECT seq.sample_id, SUM(p.weight) AS w FROM seq JOIN feature_params p ON p.field = 'adgroup_id' AND p.token = seq.token
       WHERE seq.token <> '' GROUP BY seq.sample_id)
SELECT a.sample_id, lin.w + COALESCE(sw.w, 0.0) AS logit, 1.0 / (1.0 + EXP(-(lin.w + COALESCE(sw.w, 0.0)))) AS pred
FROM ad_impressions a JOIN lin USING (sample_id) LEFT JOIN sw USING (sample_id)
"""


_FIELD_VECTORS = """fi AS (SELECT * FROM (VALUES ('adgroup_id', 1), ('cate_id', 2), ('brand', 3), ('pid', 4), ('gender', 5),
                                          ('age_level', 6), ('shopping_level', 7)) t(field, fi)),
ft AS ({tokens}),
fv AS (SELECT ft.sample_id, fi.fi, COALESCE(p.weight, 0.0) AS w,
              LIST_TRANSFORM(COALESCE(p.factor, [0, 0, 0, 0, 0, 0, 0, 0]), lambda x: CAST(x AS DOUBLE)) AS e
       FROM ft JOIN fi USING (field) LEFT JOIN feature_params p ON p.field = ft.field AND p.token = ft.token),
lin AS (SELECT sample_id, SUM(w) AS w FROM fv GROUP BY sample_id),
pr AS (SELECT a.sample_id, a.fi AS i, b.fi AS j, a.e AS u, b.e AS v, LIST_INNER_PRODUCT(a.e, b.e) AS uv
       FROM fv a JOIN fv b ON a.sample_id = b.sample_id AND a.fi < b.fi)""".format(tokens=_FIELD_TOKENS)

SCORE_FM_SQL = "WITH " + _FIELD_VECTORS + """,
dims AS (SELECT sample_id, d, SUM(e[d]) AS s, SUM(e[d] * e[d]) AS q FROM fv, RANGE(1, 9) t(d) GROUP BY sample_id, d),
bi AS (SELECT sample_id, LIST(0.5 * (s * s - q) ORDER BY d) AS bi, SUM(0.5 * (s * s - q)) AS pair FROM dims GROUP BY sample_id)
SELECT a.sample_id, bi.bi AS bi_interaction, lin.w + bi.pair AS logit, 1.0 / (1.0 + EXP(-(lin.w + bi.pair))) AS pred
FROM ad_impressions a JOIN lin USING (sample_id) JOIN bi USING (sample_id)
"""

SCORE_FIELD_WEIGHTED_SQL = "WITH " + _FIELD_VECTORS + """,
pw AS (SELECT sample_id, SUM(uv / (i + j)) AS pair FROM pr GROUP BY sample_id)
SELECT a.sample_id, lin.w + pw.pair AS logit, 1.0 / (1.0 + EXP(-(lin.w + pw.pair))) AS pred
FROM ad_impressions a JOIN lin USING (sample_id) JOIN pw USING (sample_id)
"""

SCORE_LORENTZ_SQL = "WITH " + _FIELD_VECTORS + """,
lz AS (SELECT sample_id, SUM(1 + (1 - uv - SQRT(1 + LIST_INNER_PRODUCT(u, u)) - SQRT(1 + LIST_INNER_PRODUCT(v, v)))
                               / (SQRT(1 + LIST_INNER_PRODUCT(u, u)) * SQRT(1 + LIST_INNER_PRODUCT(v, v)))) AS logit
       FROM pr GROUP BY sample_id)
SELECT a.sample_id, lz.logit, 1.0 / (1.0 + EXP(-lz.logit)) AS pred FROM ad_impressions a JOIN lz USING (sample_id)
"""

CROSS_FIELDS_SQL = "WITH " + _FIELD_VECTORS + """
SELECT a.sample_id, CAST(pr.i AS INTEGER) AS field_i, CAST(pr.j AS INTEGER) AS field_j, pr.uv AS inner,
       LIST_TRANSFORM(LIST_ZIP(pr.u, pr.v), lambda z: z[1] * z[2]) AS hadamard
FROM ad_impressions a JOIN pr USING (sample_id)
"""

EMBED_ASSEMBLE_SQL = "WITH " + _FIELD_VECTORS + """,
st AS (SELECT sample_id, LIST(LIST_TRANSFORM(e, lambda x: CAST(x AS FLOAT)) ORDER BY fi) AS stacked FROM fv GROUP BY sample_id)
SELECT a.sample_id, st.stacked, FLATTEN(st.stacked) AS flat FROM ad_impressions a JOIN st USING (sample_id)
"""


def _fm_frame(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    df, _ = _scored_base(spark, folder, rows=rows)
    bi, pair = scoring.fm_terms(len(PARAM_FIELDS), FACTOR_DIM)
    return df.withColumn("bi_interaction", bi).withColumn("logit", scoring.linear_part(len(PARAM_FIELDS)) + pair)


def score_fm(spark: SparkSession, folder: str) -> DataFrame:
    """Linear part plus all pairwise factor products (FM)."""
    return _fm_frame(spark, folder).select("sample_id", "bi_interaction", "logit", V.sigmoid("logit").alias("pred"))


def score_field_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Pair products weighted per field pair by r(i, j) = 1 / (i + j)."""
    df, _ = _scored_base(spark, folder)
    logit = scoring.linear_part(len(PARAM_FIELDS)) + scoring.pair_weighted(len(PARAM_FIELDS), FACTOR_DIM,
                                                                          lambda i, j: 1.0 / (i + j))
    return df.select("sample_id", logit.alias("logit")).withColumn("pred", V.sigmoid("logit"))


def score_high_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of products over all field subsets of orders 2..5, plus the linear part."""
    df, _ = _scored_base(spark, folder)
    o = scoring.high_order_terms(len(PARAM_FIELDS), FACTOR_DIM, 5)
    logit = scoring.linear_part(len(PARAM_FIELDS)) + o[0] + o[1] + o[2] + o[3]
    return df.select("sample_id", o[0].alias("o2"), o[1].alias("o3"), o[2].alias("o4"), o[3].alias("o5"),
                     logit.alias("logit"))


def score_lorentz(spark: SparkSession, folder: str) -> DataFrame:
    df, _ = _scored_base(spark, folder)
    logit = scoring.lorentz_sum(len(PARAM_FIELDS), FACTOR_DIM)
    return df.select("sample_id", logit.alias("logit")).withColumn("pred", V.sigmoid("logit"))


def cross_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sample and field pair i<j: inner product and element-wise product."""
    df, _ = _scored_base(spark, folder)
    return scoring.cross_pair_rows(df, "sample_id", len(PARAM_FIELDS), FACTOR_DIM)


def embed_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Field vectors stacked in field order, and concatenated."""
    df, _ = _scored_base(spark, folder)
    vecs = [F.col(f"_e{i}").cast("array<float>") for i in range(len(PARAM_FIELDS))]
    return df.select("sample_id", F.array(*vecs).alias("stacked"), F.concat(*vecs).alias("flat"))


FM_SCORE_EVALUATE_SQL = "WITH " + SPLIT_CTE + """,
ts AS (SELECT sample_id, userid, COALESCE(click, 0.0) AS y FROM sp WHERE split = 'test'),
fm AS (""" + SCORE_FM_SQL.replace("SELECT a.sample_id, bi.bi", "SELECT DISTINCT a.sample_id, bi.bi").strip() + """),
t AS (SELECT ts.userid, ts.y, ROUND(fm.pred, 12) AS p FROM ts JOIN fm USING (sample_id)),
d AS (SELECT p, SUM(CASE WHEN y > 0.5 THEN 1 ELSE 0 END) AS pc, SUM(CASE WHEN y > 0.5 THEN 0 ELSE 1 END) AS nc FROM t GROUP BY p),
dc AS (SELECT *, COALESCE(SUM(nc) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM d),
gd AS (SELECT userid, p, SUM(CASE WHEN y > 0.5 THEN 1 ELSE 0 END) AS pc, SUM(CASE WHEN y > 0.5 THEN 0 ELSE 1 END) AS nc
       FROM t GROUP BY userid, p),
gdc AS (SELECT *, COALESCE(SUM(nc) OVER (PARTITION BY userid ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM gd),
g AS (SELECT userid, SUM(pc) AS pp, SUM(nc) AS nn, SUM(pc * (below + 0.5 * nc)) AS num FROM gdc GROUP BY userid)
SELECT CAST((SELECT COUNT(*) FROM t) AS BIGINT) AS n_test,
       (SELECT AVG(-(y * LN(LEAST(GREATEST(p, 1e-7), 1 - 1e-7)) + (1 - y) * LN(1 - LEAST(GREATEST(p, 1e-7), 1 - 1e-7)))) FROM t) AS logloss,
       (SELECT CASE WHEN SUM(pc) > 0 AND SUM(nc) > 0 THEN SUM(pc * (below + 0.5 * nc)) / (SUM(pc) * SUM(nc)) END FROM dc) AS auc,
       (SELECT SUM(num / (pp * nn) * (pp + nn)) / SUM(pp + nn) FROM g WHERE pp > 0 AND nn > 0) AS gauc
"""


def _subset_sql(k: int) -> str:
    alias = [f"a{i}" for i in range(k)]
    frm = ", ".join(f"fv {a}" for a in alias)
    cond = " AND ".join([f"{alias[i]}.sample_id = a0.sample_id" for i in range(1, k)]
                        + [f"{alias[i]}.fi < {alias[i + 1]}.fi" for i in range(k - 1)])
    prod = " * ".join(f"{a}.e[d]" for a in alias)
    return f"o{k} AS (SELECT a0.sample_id, SUM({prod}) AS o FROM {frm}, RANGE(1, 9) t(d) WHERE {cond} GROUP BY a0.sample_id)"


SCORE_HIGH_ORDER_SQL = "WITH " + _FIELD_VECTORS + ", " + ", ".join(_subset_sql(k) for k in range(2, 6)) + """
SELECT a.sample_id, o2.o AS o2, o3.o AS o3, o4.o AS o4, o5.o AS o5, lin.w + o2.o + o3.o + o4.o + o5.o AS logit
FROM ad_impressions a JOIN lin USING (sample_id) JOIN o2 USING (sample_id) JOIN o3 USING (sample_id)
JOIN o4 USING (sample_id) JOIN o5 USING (sample_id)
"""


def fm_score_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """FM predictions on the ad test split, written out, and their logloss, AUC and gAUC."""
    test = ad_splits(spark, folder).where(F.col("split") == "test")
    fm = _fm_frame(spark, folder, rows=test)
    scored = fm.select("sample_id", "userid", F.coalesce(F.col("click"), F.lit(0.0)).alias("click"),
                       V.sigmoid("logit").alias("pred"))
    path = fresh_dir(spark, "fm_predictions")
    scored.write.parquet(path)
    pred = spark.read.parquet(path)
    ll = metrics.logloss(pred, [], "click", "pred").select(F.col("n").alias("n_test"), "logloss")
    au = metrics.auc(pred, [], "click", "pred")
    ga = metrics.group_auc(pred, [], "userid", "click", "pred").select("gauc")
    return metrics.one_row(ll, au, ga).select("n_test", "logloss", "auc", "gauc")
