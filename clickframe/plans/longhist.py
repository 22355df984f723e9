"""Queries over long-history samples: ``long_samples`` joined point-in-time to
``user_sequences``, with item attributes from ``item_info`` and item vectors
from ``pretrained_vectors``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.functions import vectors as V
from clickframe.functions.arrays import fit_pre, tail
from clickframe.operators import embeddings as E
from clickframe.operators import retrieval as R
from clickframe.operators.history import (asof_window, attach_prefix, build_history, drop_padding, recent_window,
                                          time_mask)
from clickframe.operators.splits import shuffle_batches as _shuffle_batches
from clickframe.operators.splits import split_by_time as _split_by_time
from clickframe.operators.vocab import add_pretrained, fit_vocab, identity_vocab
from clickframe.plans.build import build_dataset, with_split
from clickframe.plans.spec import CATEGORICAL, META, DatasetSpec, Feature
from clickframe.session import fresh_dir, input_digest, load_table, stable_dir
from clickframe.sources.readers import read_embeddings
from clickframe.sources.writers import file_row_counts, write_blocks

DIM = 16
MAX_LEN = 50
KEY = "sample_id"
# Stand-in hash planes for signatures: 32 planes over the 16 vector dimensions.
PLANES = R.sine_planes(32, DIM)


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "long_samples")


def users(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "user_sequences")


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_embeddings(load_table(spark, folder, "pretrained_vectors"), "bigint", DIM).vectors


def with_prefix(spark: SparkSession, folder: str, cols=("sample_id", "user_index", "item_index", "seq_len")) -> DataFrame:
    """Samples with ``_p``: the first min(seq_len, n) items of the user's history."""
    return attach_prefix(samples(spark, folder).select(*cols), users(spark, folder).select("user_index", "full_item_seq"))


def with_hist(spark: SparkSession, folder: str) -> DataFrame:
    pre, mask, post = asof_window(F.col("_p"), MAX_LEN)
    return with_prefix(spark, folder).withColumn("hist_pre", pre).withColumn("mask_pre", mask).withColumn("hist_post", post)


# ---------------------------------------------------------------- histories


def history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user click histories (written) and, per sample, clicks strictly before it."""
    df = samples(spark, folder).select("sample_id", "user_index", "item_index", "ts", "label")
    per_row, hist = build_history(df, "user_index", "item_index", ["ts", "sample_id"], F.col("label") == 1.0)
    hist.write.parquet(fresh_dir(spark, "user_histories"))
    return per_row.select("sample_id", "user_index", "seq_len")


HISTORY_BUILD_SQL = """
SELECT sample_id, user_index, CAST(COALESCE(SUM(CASE WHEN label = 1.0 THEN 1 ELSE 0 END) OVER (
         PARTITION BY user_index ORDER BY ts, sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS seq_len
FROM long_samples
"""


def history_asof(spark: SparkSession, folder: str) -> DataFrame:
    return with_hist(spark, folder).select("sample_id", "hist_pre", F.col("mask_pre").cast("array<int>"), "hist_post")


_PREFIX_SQL = """p AS (
  SELECT s.*, COALESCE(u.full_item_seq[1:GREATEST(LEAST(s.seq_len, LEN(u.full_item_seq)), 0)], []) AS p
  FROM long_samples s LEFT JOIN user_sequences u USING (user_index))"""

HISTORY_ASOF_SQL = "WITH " + _PREFIX_SQL + """,
h AS (SELECT sample_id, p, p[GREATEST(LEN(p) - 49, 1):] AS t, p[1:50] AS hd FROM p)
SELECT sample_id, LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(t)), lambda x: CAST(0 AS BIGINT)), t) AS hist_pre,
       LIST_TRANSFORM(LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(t)), lambda x: CAST(0 AS BIGINT)), t),
                      lambda x: CAST(CASE WHEN x > 0 THEN 1 ELSE 0 END AS INTEGER)) AS mask_pre,
       LIST_CONCAT(hd, LIST_TRANSFORM(RANGE(50 - LEN(hd)), lambda x: CAST(0 AS BIGINT))) AS hist_post
FROM h
"""


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "item_info").select("item_index", "cate_id", "brand_id", "shop_id", "price_level")


def history_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes for the 50 history slots and the target item (slot 50)."""
    h = with_hist(spark, folder).select("sample_id", F.concat("hist_pre", F.array(F.col("item_index"))).alias("_all"))
    ex = h.select("sample_id", F.posexplode("_all").alias("pos", "item"))
    items = _items(spark, folder)
    j = ex.join(items, (ex["item"] == items["item_index"]) & (ex["item"] != 0), "left")
    return j.select("sample_id", F.col("pos").cast("int"), "item",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("cate_id", "brand_id", "shop_id")],
                    F.col("price_level").cast("long"))


def history_recent(spark: SparkSession, folder: str) -> DataFrame:
    r, d = recent_window(F.col("_items"), 16)
    items = with_prefix(spark, folder).select("sample_id", drop_padding(F.col("_p")).alias("_items"))
    return items.select("sample_id", r.alias("recent"), d.alias("distance"))


HISTORY_RECENT_SQL = "WITH " + _PREFIX_SQL + """,
q AS (SELECT sample_id, LIST_FILTER(p, lambda x: x <> 0) AS p FROM p),
r AS (SELECT sample_id, p[GREATEST(LEN(p) - 15, 1):] AS recent FROM q)
SELECT sample_id, recent, LIST_TRANSFORM(RANGE(LEN(recent)), lambda i: CAST(LEN(recent) - 1 - i AS INTEGER)) AS distance FROM r
"""


def history_time_mask(spark: SparkSession, folder: str, seed: int = 7, max_window_ms: int = 7 * 24 * 3600 * 1000) -> DataFrame:
    """Training augmentation: per sample a seeded window in [0, max_window_ms);
    history actions younger than it (sample ts minus action time) become padding."""
    s = samples(spark, folder).select("sample_id", "user_index", "seq_len", "ts")
    u = users(spark, folder).select("user_index", "full_item_seq", "full_time_seq")
    j = s.join(u, "user_index", "left")
    full = F.coalesce(F.col("full_item_seq"), F.array().cast("array<bigint>"))
    n = F.greatest(F.least(F.col("seq_len"), F.size(full)), F.lit(0)).cast("int")
    ids = tail(F.slice(full, 1, n), MAX_LEN)
    times = F.coalesce(F.col("full_time_seq"), F.array().cast("array<bigint>"))
    start = F.greatest(n - F.lit(MAX_LEN) + 1, F.lit(1))
    ages = F.transform(F.sequence(start, F.greatest(n, start)),
                       lambda i: F.when(i <= n, F.col("ts") - F.get(times, i - 1)))
    window = F.pmod(F.xxhash64(F.lit(seed), F.col("sample_id")), F.lit(max_window_ms))
    j = j.select("sample_id", ids.alias("_ids"), F.slice(ages, 1, F.size(ids)).alias("_ages"), window.alias("window_ms"))
    masked = time_mask(F.col("_ids"), F.col("_ages"), F.col("window_ms"))
    pad = lambda a: F.concat(F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(MAX_LEN) - F.size(a), F.lit(0))), a)
    return j.select("sample_id", "window_ms", pad(masked).alias("hist_masked"))


def _field(name: str):
    return lambda x: x[name]


def long_history_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Padded past items, mask, and per-slot item attributes with the target last."""
    h = with_hist(spark, folder).select("sample_id", "item_index", "hist_pre", "mask_pre")
    enr = history_enrich(spark, folder)
    g = enr.groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct("pos", "cate_id", "brand_id", "shop_id"))).alias("_e"))
    lab = samples(spark, folder).select("sample_id", "label")
    out = h.join(g, "sample_id").join(lab, "sample_id")
    return out.select("sample_id", F.col("hist_pre").alias("hist_items"), F.col("mask_pre").cast("array<int>").alias("hist_mask"),
                      *[F.transform("_e", _field(c)).alias(f"hist_{c}") for c in ("cate_id", "brand_id", "shop_id")],
                      "label")


# ---------------------------------------------------------------- embeddings and pooling


def _hist_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Samples with target vector ``t`` and H = (pos, id, vec) over non-zero hist_pre ids."""
    lookup = E.vector_lookup(vectors(spark, folder))
    base = with_hist(spark, folder).select("sample_id", "item_index", "hist_pre", "_p")
    base = E.attach_vector(base, lookup, "item_index", "t", DIM)
    return E.history_vectors(base, lookup, KEY, "hist_pre", DIM, "H")


def embed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Target vector and the 50 hist_pre vectors in slot order (zeros for padding)."""
    lookup = E.vector_lookup(vectors(spark, folder))
    base = with_hist(spark, folder).select("sample_id", "item_index", "hist_pre")
    base = E.attach_vector(base, lookup, "item_index", "t", DIM)
    h = E.history_vectors(base, lookup, KEY, "hist_pre", DIM, "H", keep_zeros=True)
    # hist_pre always holds MAX_LEN ids, padding included, so H already has one entry per slot in order.
    return h.select("sample_id", F.col("t").cast("array<float>").alias("target_vec"),
                    F.transform("H", lambda x: x["vec"]).alias("hist_vecs"))


def pool_sum(spark: SparkSession, folder: str) -> DataFrame:
    h = _hist_vectors(spark, folder)
    s = E.vec_sum(F.col("H"), DIM)
    return h.select("sample_id", s.alias("sum_vec"), F.zip_with(F.col("t"), s, lambda a, b: a.cast("double") * b).alias("target_sum"))


def pool_mean(spark: SparkSession, folder: str) -> DataFrame:
    h = _hist_vectors(spark, folder)
    s = E.vec_sum(F.col("H"), DIM)
    c = F.size(F.col("H")).cast("double")
    return h.select("sample_id", F.transform(s, lambda x: x / (c + F.lit(1e-12))).alias("mean_vec"))


def pool_kmax(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    h = _hist_vectors(spark, folder)
    per_dim = F.array(*[F.struct(F.lit(d).alias("dim"), E.kmax_per_dim(F.col("H"), k, d).alias("kmax")) for d in range(DIM)])
    return h.select("sample_id", F.explode(per_dim).alias("_d")).select("sample_id", F.col("_d.dim").cast("int").alias("dim"),
                                                                        F.col("_d.kmax").alias("kmax"))


def pool_positional(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Newest item's vector, and the newest k vectors (oldest first) concatenated, zero-filled on the left."""
    h = _hist_vectors(spark, folder)
    n = F.size("H")
    last = F.when(n > 0, F.element_at("H", -1)["vec"]).otherwise(V.zeros(DIM, "float"))
    lastk = tail(F.transform("H", lambda x: x["vec"]), k)
    filled = F.concat(F.array_repeat(V.zeros(DIM, "float"), F.greatest(F.lit(k) - F.size(lastk), F.lit(0))), lastk)
    return h.select("sample_id", last.alias("last_vec"), F.flatten(filled).alias("last_k"))


def attend_target(spark: SparkSession, folder: str) -> DataFrame:
    """Softmax over scaled dot scores of each sample's history."""
    return E.attend(_hist_vectors(spark, folder), "t", "H", DIM, E.attention_scale(DIM)).select(KEY, "attended", "score_sum")


def attend_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and kept slot: [t, h, t - h, t * h] for a learned attention to score."""
    h = _hist_vectors(spark, folder)
    ex = h.select("sample_id", "t", F.explode("H").alias("_x")).select("sample_id", "t", "_x.pos", "_x.id", "_x.vec")
    feats = F.concat(F.col("t").cast("array<float>"), F.col("vec"), V.sub("t", "vec", DIM).cast("array<float>"),
                     V.mul("t", "vec", DIM).cast("array<float>"))
    return ex.select("sample_id", F.col("pos").cast("int"), F.col("id").alias("item"), feats.alias("features"))


# ---------------------------------------------------------------- long-history search


def _long(spark: SparkSession, folder: str, signatures: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the searches read: samples, user histories and the item vectors, with their signatures if asked for."""
    vec = vectors(spark, folder)
    lookup = vec.withColumn("signature", R.signature("value", PLANES) if signatures else F.lit(0).cast("long"))
    return samples(spark, folder).select(KEY, "user_index", "item_index", "seq_len"), users(spark, folder), lookup


def lsh_table(vec: DataFrame) -> DataFrame:
    return vec.select("key", R.signature("value", PLANES).alias("signature"))


def lsh_signature(spark: SparkSession, folder: str) -> DataFrame:
    return lsh_table(vectors(spark, folder))


def retrieve_dot(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k history items with the largest dot product with the target, and the score-weighted sum of all."""
    return R.retrieve_dot(*_long(spark, folder), KEY, DIM, k)


def retrieve_hamming(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k history items whose bit signatures are nearest to the target's."""
    return R.retrieve_hamming(*_long(spark, folder, signatures=True), KEY, DIM, k)


def pool_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean over two 4-bit hashes of the summed vectors in the target's bucket."""
    return R.pool_collisions(*_long(spark, folder, signatures=True), KEY, DIM, 2, 4)


def attend_topk(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Attention of four heads, each over its k best history items."""
    return R.attend_topk(*_long(spark, folder), KEY, 4, 4, k)


def retrieve_multi(spark: SparkSession, folder: str, k: int = 50, recent: int = 16) -> DataFrame:
    """Hamming searches by target, recent-mean and overall-mean signatures; results oldest first."""
    return R.retrieve_multi(*_long(spark, folder, signatures=True), KEY, DIM, PLANES, k, recent)


def long_sequence_features(spark: SparkSession, folder: str, k: int = 50, recent: int = 16) -> DataFrame:
    """Recent window, dot-retrieved items, mean-pooled and attended history in one row per sample.

    The two pooled vectors use the last ``MAX_LEN`` slots of the history.
    """
    return R.sequence_features(*_long(spark, folder), KEY, DIM, MAX_LEN, k, recent)


def score_two_tower(spark: SparkSession, folder: str) -> DataFrame:
    """Dot product of a user vector (mean over the user's whole history) and the item vector."""
    lookup = E.vector_lookup(vectors(spark, folder))
    u = users(spark, folder).select("user_index", drop_padding(F.col("full_item_seq")).alias("_h"))
    ex = E.attach_vector(u.select("user_index", F.explode("_h").alias("id")), lookup, "id", "vec", DIM)
    uv = ex.groupBy("user_index").agg(*[F.avg(V.elem("vec", d)).alias(f"_u{d}") for d in range(DIM)])
    uv = uv.select("user_index", F.array(*[F.col(f"_u{d}") for d in range(DIM)]).alias("u"))
    s = E.attach_vector(samples(spark, folder).select(KEY, "user_index", "item_index"), lookup, "item_index", "t", DIM)
    s = s.join(uv, "user_index", "left").withColumn("u", F.coalesce("u", V.zeros(DIM)))
    return s.select(KEY, V.dot("u", "t", DIM).alias("score"))


# ---------------------------------------------------------------- vectors and vocabularies


def scan_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted vectors; rejected rows and per-reason counts are written beside them."""
    emb = read_embeddings(load_table(spark, folder, "pretrained_vectors"), "bigint", DIM)
    out = fresh_dir(spark, "embeddings_quarantine")
    emb.rejected.write.parquet(f"{out}/rows")
    emb.reason_counts().write.parquet(f"{out}/reasons")
    return emb.vectors


SCAN_EMBEDDINGS_SQL = """
WITH t AS (SELECT REGEXP_REPLACE(key, '^\\s+|\\s+$', '', 'g') AS k, value FROM pretrained_vectors),
c AS (SELECT k, COUNT(*) AS n FROM t GROUP BY k)
SELECT CAST(t.k AS BIGINT) AS key, t.value FROM t JOIN c USING (k)
WHERE REGEXP_MATCHES(t.k, '^-?[0-9]+$') AND t.value IS NOT NULL AND LEN(t.value) = 16 AND c.n = 1
"""


_VEC_SQL = """t0 AS (SELECT REGEXP_REPLACE(key, '^\\s+|\\s+$', '', 'g') AS k, value FROM pretrained_vectors),
c0 AS (SELECT k, COUNT(*) AS n FROM t0 GROUP BY k),
vec AS (SELECT CAST(t0.k AS BIGINT) AS key, LIST_TRANSFORM(t0.value, lambda x: CAST(x AS DOUBLE)) AS value
        FROM t0 JOIN c0 USING (k)
        WHERE REGEXP_MATCHES(t0.k, '^-?[0-9]+$') AND t0.value IS NOT NULL AND LEN(t0.value) = 16 AND c0.n = 1),
z AS (SELECT LIST_TRANSFORM(RANGE(16), lambda x: CAST(0.0 AS DOUBLE)) AS zeros)"""

_HIST_SQL = "WITH " + _PREFIX_SQL + ", " + _VEC_SQL + """,
hp AS (SELECT sample_id, item_index, user_index, p[GREATEST(LEN(p) - 49, 1):] AS h FROM p),
x AS (SELECT sample_id, UNNEST(h) AS id, GENERATE_SUBSCRIPTS(h, 1) AS pos FROM hp),
xv AS (SELECT x.sample_id, x.pos, x.id, COALESCE(vec.value, z.zeros) AS v FROM x CROSS JOIN z
       LEFT JOIN vec ON vec.key = x.id WHERE x.id <> 0),
dims AS (SELECT sample_id, d, SUM(v[d]) AS s FROM xv, RANGE(1, 17) t(d) GROUP BY ALL),
sv AS (SELECT sample_id, LIST(s ORDER BY d) AS s, (SELECT COUNT(*) FROM xv WHERE xv.sample_id = dims.sample_id) AS c
       FROM dims GROUP BY sample_id),
tv AS (SELECT hp.sample_id, COALESCE(vec.value, z.zeros) AS t FROM hp CROSS JOIN z
       LEFT JOIN vec ON vec.key = hp.item_index AND hp.item_index <> 0)"""

POOL_SUM_SQL = _HIST_SQL + """
SELECT tv.sample_id, COALESCE(sv.s, z.zeros) AS sum_vec,
       LIST_TRANSFORM(LIST_ZIP(tv.t, COALESCE(sv.s, z.zeros)), lambda q: q[1] * q[2]) AS target_sum
FROM tv CROSS JOIN z LEFT JOIN sv USING (sample_id)
"""

POOL_MEAN_SQL = _HIST_SQL + """
SELECT tv.sample_id, CASE WHEN sv.s IS NULL THEN z.zeros ELSE LIST_TRANSFORM(sv.s, lambda q: q / (sv.c + 1e-12)) END AS mean_vec
FROM tv CROSS JOIN z LEFT JOIN sv USING (sample_id)
"""

EMBED_LOOKUP_SQL = _HIST_SQL + """,
h50 AS (SELECT sample_id, LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(h)), lambda q: CAST(0 AS BIGINT)), h) AS h FROM hp),
y AS (SELECT sample_id, UNNEST(h) AS id, GENERATE_SUBSCRIPTS(h, 1) AS pos FROM h50),
yv AS (SELECT y.sample_id, LIST(LIST_TRANSFORM(COALESCE(CASE WHEN y.id <> 0 THEN vec.value END, z.zeros), lambda q: CAST(q AS FLOAT))
                               ORDER BY y.pos) AS hist_vecs
       FROM y CROSS JOIN z LEFT JOIN vec ON vec.key = y.id GROUP BY y.sample_id)
SELECT tv.sample_id, LIST_TRANSFORM(tv.t, lambda q: CAST(q AS FLOAT)) AS target_vec, yv.hist_vecs FROM tv JOIN yv USING (sample_id)
"""

_ENRICH_SQL = "WITH " + _PREFIX_SQL + """,
hp AS (SELECT sample_id, item_index, label, p[GREATEST(LEN(p) - 49, 1):] AS h FROM p),
h51 AS (SELECT sample_id, label, LIST_CONCAT(LIST_TRANSFORM(RANGE(50 - LEN(h)), lambda q: CAST(0 AS BIGINT)), h, [item_index]) AS a
        FROM hp),
y AS (SELECT sample_id, label, a, UNNEST(a) AS item, GENERATE_SUBSCRIPTS(a, 1) - 1 AS pos FROM h51),
e AS (SELECT y.sample_id, y.label, y.a, CAST(y.pos AS INTEGER) AS pos, y.item,
             CAST(COALESCE(CASE WHEN y.item <> 0 THEN i.cate_id END, 0) AS BIGINT) AS cate_id,
             CAST(COALESCE(CASE WHEN y.item <> 0 THEN i.brand_id END, 0) AS BIGINT) AS brand_id,
             CAST(COALESCE(CASE WHEN y.item <> 0 THEN i.shop_id END, 0) AS BIGINT) AS shop_id,
             CAST(CASE WHEN y.item <> 0 THEN i.price_level END AS BIGINT) AS price_level
      FROM y LEFT JOIN item_info i ON i.item_index = y.item)"""

HISTORY_ENRICH_SQL = _ENRICH_SQL + """
SELECT sample_id, pos, item, cate_id, brand_id, shop_id, price_level FROM e
"""

LONG_HISTORY_INPUTS_SQL = _ENRICH_SQL + """
SELECT sample_id, a[1:50] AS hist_items,
       LIST_TRANSFORM(a[1:50], lambda q: CAST(CASE WHEN q > 0 THEN 1 ELSE 0 END AS INTEGER)) AS hist_mask,
       LIST(cate_id ORDER BY pos) AS hist_cate_id, LIST(brand_id ORDER BY pos) AS hist_brand_id,
       LIST(shop_id ORDER BY pos) AS hist_shop_id, label
FROM e GROUP BY sample_id, a, label
"""

EMBED_ALIGN_SQL = "WITH " + _VEC_SQL + """,
tc AS (SELECT CAST(item_index AS VARCHAR) AS token, COUNT(*) AS n FROM long_samples GROUP BY 1),
v AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM tc),
ids AS (SELECT UNNEST(RANGE(0, (SELECT COUNT(*) + 2 FROM v))) AS id)
SELECT CAST(ids.id AS BIGINT) AS id, LIST_TRANSFORM(COALESCE(vec.value, z.zeros), lambda q: CAST(q AS FLOAT)) AS vec
FROM ids CROSS JOIN z LEFT JOIN v ON v.id = ids.id LEFT JOIN vec ON CAST(vec.key AS VARCHAR) = v.token
"""

SCORE_TWO_TOWER_SQL = "WITH " + _VEC_SQL + """,
ui AS (SELECT user_index, UNNEST(full_item_seq) AS id FROM user_sequences),
uv AS (SELECT ui.user_index, d, AVG(COALESCE(vec.value, z.zeros)[d]) AS m FROM ui CROSS JOIN z
       LEFT JOIN vec ON vec.key = ui.id, RANGE(1, 17) t(d) WHERE ui.id <> 0 GROUP BY ALL),
u AS (SELECT user_index, LIST(m ORDER BY d) AS u FROM uv GROUP BY user_index)
SELECT s.sample_id, LIST_INNER_PRODUCT(COALESCE(u.u, z.zeros), COALESCE(CASE WHEN s.item_index <> 0 THEN vec.value END, z.zeros)) AS score
FROM long_samples s CROSS JOIN z LEFT JOIN u USING (user_index) LEFT JOIN vec ON vec.key = s.item_index
"""


_SIG_SQL = """pl AS (SELECT i, LIST_TRANSFORM(RANGE(16), lambda d: SIN(1 + 16 * i + d)) AS w FROM RANGE(32) t(i)),
sg AS (SELECT vec.key, SUM(CASE WHEN NOT ISNAN(LIST_INNER_PRODUCT(vec.value, pl.w)) AND LIST_INNER_PRODUCT(vec.value, pl.w) > 0
                               THEN CAST(POW(2, pl.i) AS BIGINT) ELSE 0 END) AS signature FROM vec, pl GROUP BY vec.key)"""

LSH_SIGNATURE_SQL = "WITH " + _VEC_SQL + ", " + _SIG_SQL + """
SELECT key, CAST(signature AS BIGINT) AS signature FROM sg
"""

_LONG_SQL = "WITH " + _PREFIX_SQL + ", " + _VEC_SQL + ", " + _SIG_SQL + """,
pp AS (SELECT sample_id, item_index, LIST_FILTER(p, lambda q: q <> 0) AS pl FROM p),
x AS (SELECT sample_id, UNNEST(pl) AS id, GENERATE_SUBSCRIPTS(pl, 1) AS pos FROM pp),
xv AS (SELECT x.sample_id, x.pos, x.id, COALESCE(vec.value, z.zeros) AS v, COALESCE(sg.signature, 0) AS sig
       FROM x CROSS JOIN z LEFT JOIN vec ON vec.key = x.id LEFT JOIN sg ON sg.key = x.id),
tv AS (SELECT pp.sample_id, COALESCE(CASE WHEN pp.item_index <> 0 THEN vec.value END, z.zeros) AS t,
              COALESCE(CASE WHEN pp.item_index <> 0 THEN sg.signature END, 0) AS tsig
       FROM pp CROSS JOIN z LEFT JOIN vec ON vec.key = pp.item_index LEFT JOIN sg ON sg.key = pp.item_index)"""

RETRIEVE_DOT_SQL = _LONG_SQL + """,
sc AS (SELECT xv.*, LIST_INNER_PRODUCT(tv.t, xv.v) AS s FROM xv JOIN tv USING (sample_id)),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY s DESC, pos DESC) AS r FROM sc),
tk AS (SELECT sample_id, LIST(id ORDER BY r) AS items, LIST(s ORDER BY r) AS scores FROM rk WHERE r <= 50 GROUP BY sample_id),
wd AS (SELECT sample_id, d, SUM(s * v[d]) AS w FROM sc, RANGE(1, 17) t(d) GROUP BY ALL),
ws AS (SELECT sample_id, LIST(w ORDER BY d) AS weighted FROM wd GROUP BY sample_id)
SELECT tv.sample_id, COALESCE(tk.items, []) AS topk_items, COALESCE(tk.scores, []) AS topk_scores,
       COALESCE(ws.weighted, z.zeros) AS weighted
FROM tv CROSS JOIN z LEFT JOIN tk USING (sample_id) LEFT JOIN ws USING (sample_id)
"""

RETRIEVE_HAMMING_SQL = _LONG_SQL + """,
dd AS (SELECT xv.*, CAST(BIT_COUNT(XOR(xv.sig, tv.tsig)) AS INTEGER) AS dist FROM xv JOIN tv USING (sample_id)),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY dist, pos DESC) AS r FROM dd),
tk AS (SELECT sample_id, LIST(id ORDER BY r) AS items, LIST(dist ORDER BY r) AS dists FROM rk WHERE r <= 50 GROUP BY sample_id)
SELECT tv.sample_id, COALESCE(tk.items, []) AS topk_items, COALESCE(tk.dists, []) AS topk_distances
FROM tv LEFT JOIN tk USING (sample_id)
"""

POOL_COLLISIONS_SQL = _LONG_SQL + """,
hs AS (SELECT UNNEST([0, 1]) AS j),
m AS (SELECT xv.sample_id, xv.v FROM xv JOIN tv USING (sample_id), hs
      WHERE ((xv.sig >> (4 * hs.j)) & 15) = ((tv.tsig >> (4 * hs.j)) & 15)),
md AS (SELECT sample_id, d, SUM(v[d]) / 2 AS s FROM m, RANGE(1, 17) t(d) GROUP BY ALL),
ms AS (SELECT sample_id, LIST(s ORDER BY d) AS pooled FROM md GROUP BY sample_id)
SELECT tv.sample_id, COALESCE(ms.pooled, z.zeros) AS pooled FROM tv CROSS JOIN z LEFT JOIN ms USING (sample_id)
"""


ATTEND_TARGET_SQL = _HIST_SQL + """,
sc AS (SELECT xv.sample_id, xv.v, LIST_INNER_PRODUCT(tv.t, xv.v) / 4.0 AS s FROM xv JOIN tv USING (sample_id)),
mx AS (SELECT sample_id, MAX(s) AS m, SUM(s) AS ssum FROM sc GROUP BY sample_id),
ex AS (SELECT sc.sample_id, sc.v, EXP(sc.s - mx.m) AS e FROM sc JOIN mx USING (sample_id)),
ad AS (SELECT sample_id, d, SUM(e * v[d]) / SUM(e) AS a FROM ex, RANGE(1, 17) t(d) GROUP BY ALL),
av AS (SELECT sample_id, LIST(a ORDER BY d) AS attended FROM ad GROUP BY sample_id)
SELECT tv.sample_id, COALESCE(av.attended, z.zeros) AS attended, COALESCE(mx.ssum, 0.0) AS score_sum
FROM tv CROSS JOIN z LEFT JOIN av USING (sample_id) LEFT JOIN mx USING (sample_id)
"""

POOL_POSITIONAL_SQL = _HIST_SQL + """,
ordd AS (SELECT sample_id, LIST(LIST_TRANSFORM(v, lambda q: CAST(q AS FLOAT)) ORDER BY pos) AS vs FROM xv GROUP BY sample_id),
fz AS (SELECT LIST_TRANSFORM(RANGE(16), lambda q: CAST(0.0 AS FLOAT)) AS fz)
SELECT tv.sample_id,
       CASE WHEN o.vs IS NULL THEN fz.fz ELSE o.vs[-1] END AS last_vec,
       FLATTEN(LIST_CONCAT(LIST_TRANSFORM(RANGE(4 - LEAST(COALESCE(LEN(o.vs), 0), 4)), lambda q: fz.fz),
                           COALESCE(o.vs[GREATEST(LEN(o.vs) - 3, 1):], []))) AS last_k
FROM tv CROSS JOIN fz LEFT JOIN ordd o USING (sample_id)
"""

BUILD_LONG_DATASET_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY ts, sample_id) AS pos, COUNT(*) OVER () AS n FROM long_samples),
s AS (SELECT *, CASE WHEN pos <= FLOOR(0.8 * n) THEN 'train' WHEN pos <= FLOOR(0.9 * n) THEN 'valid' ELSE 'test' END AS split FROM r),
pc AS (SELECT COALESCE(CAST(pid AS VARCHAR), '') AS token, COUNT(*) AS n FROM s WHERE split = 'train' GROUP BY 1),
pv AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM pc WHERE token <> ''),
hc AS (SELECT CAST(hour AS VARCHAR) AS token, COUNT(*) AS n FROM s WHERE split = 'train' GROUP BY 1),
hv AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM hc WHERE token <> ''),
io AS (SELECT MAX(item_index) + 1 AS oov FROM s WHERE split = 'train')
SELECT s.sample_id, s.split, s.user_index,
       CAST(CASE WHEN s.item_index < io.oov THEN s.item_index ELSE io.oov END AS BIGINT) AS item_index,
       CAST(COALESCE(pv.id, (SELECT COUNT(*) + 1 FROM pv)) AS BIGINT) AS pid,
       CAST(COALESCE(hv.id, (SELECT COUNT(*) + 1 FROM hv)) AS BIGINT) AS hour, s.seq_len, s.label
FROM s CROSS JOIN io LEFT JOIN pv ON pv.token = COALESCE(CAST(s.pid AS VARCHAR), '') LEFT JOIN hv ON hv.token = CAST(s.hour AS VARCHAR)
"""


ATTEND_PAIR_FEATURES_SQL = _HIST_SQL + """
SELECT xv.sample_id, CAST(xv.pos + (50 - LEN(hp.h)) - 1 AS INTEGER) AS pos, xv.id AS item,
       LIST_TRANSFORM(FLATTEN([tv.t, xv.v, LIST_TRANSFORM(LIST_ZIP(tv.t, xv.v), lambda q: q[1] - q[2]),
                               LIST_TRANSFORM(LIST_ZIP(tv.t, xv.v), lambda q: q[1] * q[2])]), lambda q: CAST(q AS FLOAT)) AS features
FROM xv JOIN tv USING (sample_id) JOIN hp USING (sample_id)
"""

POOL_KMAX_SQL = _HIST_SQL + """,
dv AS (SELECT xv.sample_id, d - 1 AS dim, xv.pos, xv.v[d] AS val FROM xv, RANGE(1, 17) t(d)),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id, dim ORDER BY val DESC, pos DESC) AS r FROM dv),
kk AS (SELECT sample_id, dim, LIST(val ORDER BY pos) AS k FROM rk WHERE r <= 3 GROUP BY sample_id, dim),
alld AS (SELECT tv.sample_id, d AS dim FROM tv, RANGE(0, 16) t(d))
SELECT alld.sample_id, CAST(alld.dim AS INTEGER) AS dim,
       LIST_CONCAT(COALESCE(kk.k, []), LIST_TRANSFORM(RANGE(3 - LEN(COALESCE(kk.k, []))), lambda q: CAST(0.0 AS DOUBLE))) AS kmax
FROM alld LEFT JOIN kk USING (sample_id, dim)
"""

ATTEND_TOPK_SQL = _LONG_SQL + """,
hd AS (SELECT xv.sample_id, xv.pos, g, xv.v[4 * g + 1:4 * g + 4] AS h,
              LIST_INNER_PRODUCT(tv.t[4 * g + 1:4 * g + 4], xv.v[4 * g + 1:4 * g + 4]) / 2.0 AS s
       FROM xv JOIN tv USING (sample_id), RANGE(0, 4) t(g)),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id, g ORDER BY s DESC, pos DESC) AS r FROM hd),
kp AS (SELECT *, EXP(s - MAX(s) OVER (PARTITION BY sample_id, g)) AS e FROM rk WHERE r <= 50),
od AS (SELECT sample_id, g, c, SUM(e * h[c]) / SUM(e) AS o FROM kp, RANGE(1, 5) t(c) GROUP BY ALL),
oa AS (SELECT sample_id, LIST(o ORDER BY g, c) AS attended FROM od GROUP BY sample_id)
SELECT tv.sample_id, COALESCE(oa.attended, z.zeros) AS attended FROM tv CROSS JOIN z LEFT JOIN oa USING (sample_id)
"""

RETRIEVE_MULTI_SQL = _LONG_SQL + """,
n AS (SELECT sample_id, COUNT(*) AS n FROM xv GROUP BY sample_id),
md AS (SELECT xv.sample_id, d, AVG(xv.v[d]) AS o, AVG(CASE WHEN xv.pos > n.n - 16 THEN xv.v[d] END) AS r
       FROM xv JOIN n USING (sample_id), RANGE(1, 17) t(d) GROUP BY ALL),
mv AS (SELECT sample_id, LIST(o ORDER BY d) AS o, LIST(r ORDER BY d) AS r FROM md GROUP BY sample_id),
qv AS (SELECT tv.sample_id, 'target' AS query, tv.t AS q FROM tv
       UNION ALL SELECT tv.sample_id, 'recent', COALESCE(mv.r, z.zeros) FROM tv CROSS JOIN z LEFT JOIN mv USING (sample_id)
       UNION ALL SELECT tv.sample_id, 'overall', COALESCE(mv.o, z.zeros) FROM tv CROSS JOIN z LEFT JOIN mv USING (sample_id)),
qs AS (SELECT qv.sample_id, qv.query, SUM(CASE WHEN NOT ISNAN(LIST_INNER_PRODUCT(qv.q, pl.w)) AND LIST_INNER_PRODUCT(qv.q, pl.w) > 0
                                              THEN CAST(POW(2, pl.i) AS BIGINT) ELSE 0 END) AS qsig FROM qv, pl GROUP BY ALL),
dd AS (SELECT xv.sample_id, qs.query, xv.pos, xv.id, BIT_COUNT(XOR(xv.sig, CAST(qs.qsig AS BIGINT))) AS dist
       FROM xv JOIN qs USING (sample_id)),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id, query ORDER BY dist, pos DESC) AS r FROM dd),
kk AS (SELECT rk.sample_id, rk.query, LIST(rk.id ORDER BY rk.pos) AS items,
              LIST(CAST(n.n - rk.pos AS INTEGER) ORDER BY rk.pos) AS recency
       FROM rk JOIN n USING (sample_id) WHERE r <= 50 GROUP BY rk.sample_id, rk.query)
SELECT qs.sample_id, qs.query, COALESCE(kk.items, []) AS items, COALESCE(kk.recency, []) AS recency
FROM qs LEFT JOIN kk USING (sample_id, query)
"""


LONG_SEQUENCE_FEATURES_SQL = f"""
SELECT r.sample_id, r.recent, r.distance, d.topk_items, m.mean_vec, a.attended
FROM ({HISTORY_RECENT_SQL}) r JOIN ({RETRIEVE_DOT_SQL}) d USING (sample_id)
JOIN ({POOL_MEAN_SQL}) m USING (sample_id) JOIN ({ATTEND_TARGET_SQL}) a USING (sample_id)
"""


def _item_vocab(spark: SparkSession, folder: str):
    counts = samples(spark, folder).groupBy(F.col("item_index").cast("string").alias("token")).agg(F.count(F.lit(1)).alias("n"))
    return fit_vocab(counts.select(F.lit("item_index").alias("field"), "token", "n"), 1)


def vocab_pretrained(spark: SparkSession, folder: str) -> DataFrame:
    base = _item_vocab(spark, folder)
    keys = load_table(spark, folder, "pretrained_vectors").select(F.col("key").alias("token"))
    v, size = add_pretrained(base, "item_index", keys)
    oov = base.oov["item_index"]
    return v.of("item_index").select("token", "id", (F.col("id") > F.lit(oov)).alias("is_pretrained_only"),
                                     F.lit(oov).cast("long").alias("oov_id"), F.lit(size).cast("long").alias("vocab_size"))


VOCAB_PRETRAINED_SQL = """
WITH tc AS (SELECT CAST(item_index AS VARCHAR) AS token, COUNT(*) AS n FROM long_samples GROUP BY 1),
v AS (SELECT token, ROW_NUMBER() OVER (ORDER BY n DESC, token) AS id FROM tc),
o AS (SELECT COUNT(*) + 1 AS oov FROM v),
k AS (SELECT DISTINCT key AS token FROM pretrained_vectors WHERE key NOT IN (SELECT token FROM v)),
a AS (SELECT token, (SELECT oov FROM o) + ROW_NUMBER() OVER (ORDER BY token) AS id FROM k),
allv AS (SELECT token, id, FALSE AS p FROM v UNION ALL SELECT token, id, TRUE FROM a)
SELECT token, CAST(id AS BIGINT) AS id, p AS is_pretrained_only, CAST((SELECT oov FROM o) AS BIGINT) AS oov_id,
       CAST((SELECT MAX(id) + 1 FROM allv) AS BIGINT) AS vocab_size FROM allv
"""


def embed_align(spark: SparkSession, folder: str) -> DataFrame:
    """Pretrained vectors re-keyed by vocabulary id 0..V+1; frozen mode gives zeros where absent."""
    base = _item_vocab(spark, folder)
    oov = base.oov["item_index"]
    vec = vectors(spark, folder).select(F.col("key").cast("string").alias("token"), "value")
    ids = spark.range(0, oov + 1).select(F.col("id").cast("long"))
    tok = base.of("item_index").select("token", "id")
    j = ids.join(tok, "id", "left").join(vec, "token", "left")
    return j.select("id", V.or_zeros("value", DIM).alias("vec"))


def all_item_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Pretrained vectors by vocabulary id, those of items without samples included, and the OOV id below the latter."""
    vec = vectors(spark, folder).select(F.col("key").cast("string").alias("token"), F.col("value").alias("vec"))
    vocab, _ = add_pretrained(_item_vocab(spark, folder), "item_index", vec)
    return vocab.of("item_index").join(vec, "token").select("id", "vec"), vocab.oov["item_index"]


def sample_features(spark: SparkSession, folder: str, recent: int = 16) -> DataFrame:
    """Numeric model inputs per sample: the target's attributes, history length and the newest items (0 for none)."""
    df = with_prefix(spark, folder, ("sample_id", "user_index", "item_index", "seq_len", "pid", "hour"))
    items = fit_pre(drop_padding(F.col("_p")), recent, F.lit(0).cast("long"))
    df = df.select("*", *(items[i].alias(f"recent_{i}") for i in range(recent))).drop("_p", "user_index")
    out = df.join(_items(spark, folder), "item_index", "left")
    return out.select("sample_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in out.columns if c != "sample_id"))


def vocab_identity(spark: SparkSession, folder: str) -> DataFrame:
    v = identity_vocab(samples(spark, folder), "item_index")
    oov = v.oov["item_index"]
    return v.table.select(F.col("id").alias("token"), "id", F.lit(oov).cast("long").alias("oov_id"))


VOCAB_IDENTITY_SQL = """SELECT DISTINCT item_index AS token, item_index AS id,
CAST((SELECT MAX(item_index) + 1 FROM long_samples) AS BIGINT) AS oov_id FROM long_samples"""

# ---------------------------------------------------------------- splits, batches and the long dataset


def long_splits(spark: SparkSession, folder: str) -> DataFrame:
    return _split_by_time(samples(spark, folder), [F.col("ts"), F.col("sample_id")], 0.8, 0.1)


def split_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return long_splits(spark, folder).select("sample_id", "split")


SPLIT_BY_TIME_SQL = """
WITH r AS (SELECT sample_id, ROW_NUMBER() OVER (ORDER BY ts, sample_id) AS pos, COUNT(*) OVER () AS n FROM long_samples)
SELECT sample_id, CASE WHEN pos <= FLOOR(0.8 * n) THEN 'train' WHEN pos <= FLOOR(0.9 * n) THEN 'valid' ELSE 'test' END AS split FROM r
"""


def shuffle_batches(spark: SparkSession, folder: str, batch_size: int = 1024, seed: int = 7) -> DataFrame:
    """Batches of 1024 per split and epoch (0 and 1); train shards are written per epoch."""
    df = long_splits(spark, folder).select("sample_id", "ts", "split")
    out = _shuffle_batches(df, "sample_id", ["ts"], batch_size, seed, [0, 1])
    out = out.select("sample_id", "split", "epoch", "batch_id", "pos_in_batch")
    out.where(F.col("split") == "train").write.partitionBy("epoch").parquet(fresh_dir(spark, "train_shards"))
    return out


def long_spec(dataset_id: str = "long_v1") -> DatasetSpec:
    return DatasetSpec(dataset_id, "sample_id", (
        Feature("user_index", META, "user"), Feature("item_index", CATEGORICAL, "item", remap=False),
        Feature("pid", CATEGORICAL, "context", fill_na=""), Feature("hour", CATEGORICAL, "context")),
        ("label",), ("seq_len",))


def build_long_dataset(spark: SparkSession, folder: str) -> DataFrame:
    df = long_splits(spark, folder)
    parts = {s: df.where(F.col("split") == s).drop("split") for s in ("train", "valid", "test")}
    out = stable_dir(spark, f"long_build/long_v1-{input_digest(spark, folder, "long_samples")}")
    _, written = build_dataset(spark, long_spec(), parts, out)
    return with_split(written).select("sample_id", "split", "user_index", "item_index", "pid", "hour", "seq_len", "label")


def write_long_blocks(spark: SparkSession, folder: str, block_size: int = 10_000) -> DataFrame:
    """Write long_samples in files of at most 10,000 rows; one row per file with its count."""
    path = fresh_dir(spark, "blocks")
    write_blocks(samples(spark, folder), path, block_size)
    return file_row_counts(spark, path)
