"""Hand-worked examples of the operator semantics."""


import pytest
from pyspark.sql import functions as F

from clickframe.functions.clean import clean_floats, clean_id_list
from clickframe.functions.dense import dense_stats
from clickframe.operators import metrics as M
from clickframe.operators import scoring
from clickframe.operators.encode import SequenceColumn, encode_categorical, encode_sequences
from clickframe.operators.history import asof_window
from clickframe.operators.scale import apply_affine, fit_standard
from clickframe.operators.splits import split_sequential
from clickframe.operators.vocab import add_pretrained, fit_vocab, merge_shared


@pytest.fixture(scope="module")
def vocab(spark):
    counts = spark.createDataFrame([("f", "a", 3), ("f", "b", 2), ("f", "c", 2), ("f", "d", 1), ("f", "", 4)],
                                   "field string, token string, n long")
    return fit_vocab(counts, 2)


def test_vocab_build(vocab):
    got = {r["token"]: r["id"] for r in vocab.of("f").collect()}
    assert got == {"a": 1, "b": 2, "c": 3}
    assert vocab.oov["f"] == 4 and vocab.size("f") == 5


def test_vocab_cap_applies_before_na(spark):
    counts = spark.createDataFrame([("f", "a", 3), ("f", "", 4), ("f", "b", 2)], "field string, token string, n long")
    v = fit_vocab(counts, 1, max_features=2)
    assert {r["token"]: r["id"] for r in v.of("f").collect()} == {"a": 1}


def test_encode_categorical(spark, vocab):
    df = spark.createDataFrame([(1, "a"), (2, "d"), (3, ""), (4, None)], "k long, f string")
    got = dict(encode_categorical(df, vocab, {"f": "f"}).select("k", "f").collect())
    assert got == {1: 1, 2: 4, 3: 4, 4: 4}


def test_encode_sequence_pre_and_post(spark, vocab):
    df = spark.createDataFrame([(1, "a^^d^b"), (2, "b"), (3, None)], "k long, s string")
    out = encode_sequences(df, vocab, "k", [SequenceColumn("s", "f", 3, "pre", output="pre"),
                                            SequenceColumn("s", "f", 3, "post", output="post")])
    got = {r["k"]: (r["pre"], r["post"]) for r in out.collect()}
    assert got[1] == ([0, 4, 2], [1, 0, 4])
    assert got[2] == ([0, 0, 2], [2, 0, 0])
    assert got[3] == ([0, 0, 0], [0, 0, 0])


def test_vocab_share(spark, vocab):
    other = spark.createDataFrame([("o", "b", 2), ("o", "x", 2), ("o", "y", 2)], "field string, token string, n long")
    both = fit_vocab(spark.createDataFrame([("f", "a", 3), ("f", "b", 2), ("f", "c", 2), ("f", "d", 1)],
                                           "field string, token string, n long").unionByName(other), 2)
    merged = merge_shared(both, "f", ["o"])
    got = {r["token"]: r["id"] for r in merged.of("f").collect()}
    assert got["x"] == 4 and got["y"] == 5 and merged.oov["f"] == 6 and merged.oov["o"] == 6


def test_vocab_pretrained(spark, vocab):
    keys = spark.createDataFrame([("a",), ("z",)], "token string")
    v, size = add_pretrained(vocab, "f", keys)
    got = {r["token"]: r["id"] for r in v.of("f").collect()}
    assert got["z"] == 5 and v.oov["f"] == 4 and size == 6


def test_split_sequential_sizes(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "k")
    got = dict(split_sequential(df, [F.col("k")], 0.25, 0.25).collect())
    assert [got[i] for i in range(1, 11)] == ["train"] * 6 + ["valid"] * 2 + ["test"] * 2


def test_clean_lists(spark):
    df = spark.createDataFrame([([7, None, 3], [1.0, float("nan")])], "ids array<bigint>, v array<float>")
    r = df.select(clean_id_list("ids", 2).alias("a"), clean_floats("v", pad_dim=3).alias("b")).collect()[0]
    assert r["a"] == "0^3" and r["b"] == [1.0, 0.0, 0.0]


def test_scale_standard(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    m, s = fit_standard(df, ["x"])["x"]
    got = [r[0] for r in df.select(apply_affine("x", m, s)).orderBy(F.col("x")).collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_history_asof(spark):
    df = spark.createDataFrame([([5, 6, 7, 8], 2)], "h array<bigint>, n int")
    pre, mask, _ = asof_window(F.slice("h", 1, F.col("n")), 3)
    r = df.select(pre.alias("p"), mask.alias("m")).collect()[0]
    assert r["p"] == [0, 5, 6] and r["m"] == [0, 1, 1]


def test_dense_stats(spark):
    df = spark.createDataFrame([([float("nan"), -1.0, 3.0],)], "v array<float>")
    m, last, cnt = dense_stats("v")
    r = df.select(m, last, cnt).collect()[0]
    assert list(r) == pytest.approx([0.346574, 1.386294, 1.098612], abs=1e-6)


def test_fm_and_high_order(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 4.0], [5.0, 6.0])], "_e0 array<double>, _e1 array<double>, _e2 array<double>")
    _, pair = scoring.fm_terms(3, 2)
    o = scoring.high_order_terms(3, 2, 3)
    r = df.select(pair, o[0], o[1]).collect()[0]
    assert list(r) == pytest.approx([67.0, 67.0, 63.0])


@pytest.fixture(scope="module")
def metric_fixture(spark):
    rows = [(1, 1, 1.0, 0.9), (2, 1, 0.0, 0.8), (3, 1, 1.0, 0.3), (4, 2, 0.0, 0.5), (5, 2, 1.0, 0.5),
            (6, 2, 0.0, 0.2), (7, 2, 0.0, 0.1), (8, 3, 0.0, 0.4), (9, 3, 0.0, 0.6)]
    return spark.createDataFrame(rows, "sample_id long, g long, y double, p double").withColumn("m", F.lit(1))


def test_metric_fixture(metric_fixture):
    d = metric_fixture
    assert M.logloss(d, ["m"]).collect()[0]["logloss"] == pytest.approx(0.673410, abs=1e-6)
    assert M.auc(d, ["m"]).collect()[0]["auc"] == pytest.approx(0.638889, abs=1e-6)
    g = M.group_auc(d, ["m"], "g").collect()[0]
    assert g["gauc"] == pytest.approx(0.690476, abs=1e-6) and g["avg_auc"] == pytest.approx(0.666667, abs=1e-6)
    assert M.mrr(d, ["m"], "g", "sample_id").collect()[0]["mrr"] == pytest.approx(0.388889, abs=1e-6)
    nd = {r["k"]: r["ndcg"] for r in M.ndcg(d, ["m"], "g", "sample_id", [2]).collect()}
    assert nd[2] == pytest.approx(0.414692, abs=1e-6)


def test_single_class_auc_is_null(spark):
    d = spark.createDataFrame([(1.0, 0.3), (1.0, 0.4)], "y double, p double").withColumn("k", F.lit(1))
    assert M.auc(d, ["k"]).collect()[0]["auc"] is None
    assert M.group_auc(d.withColumn("g", F.lit(1)), ["k"], "g").collect()[0]["gauc"] is None


def test_encoder_load_checks_dataset_id(spark, tmp_path):
    from clickframe.plans.encoder import Encoder, EncoderModel
    from clickframe.plans.spec import CATEGORICAL, DatasetSpec, Feature
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "k long, f string")
    spec = DatasetSpec("ds_one", "k", (Feature("f", CATEGORICAL),))
    model = Encoder(spec).fit(df)
    path = str(tmp_path / "enc")
    model.save(path)
    loaded = EncoderModel.load(spark, path, "ds_one")
    assert sorted(map(tuple, loaded.transform(df).collect())) == sorted(map(tuple, model.transform(df).collect()))
    with pytest.raises(ValueError):
        EncoderModel.load(spark, path, "ds_two")


def test_npz_import_rejects_pickled_arrays(spark, tmp_path):
    import numpy as np
    from clickframe.sources.readers import import_npz
    folder = tmp_path / "npz"
    folder.mkdir()
    np.savez(folder / "good.npz", a=np.array([1, 2, 3]))
    assert sorted(r["a"] for r in import_npz(spark, str(folder), {"a": "bigint"}).collect()) == [1, 2, 3]
    # An object array is stored pickled; this archive is made up for the test.
    np.savez(folder / "objects.npz", a=np.array([{"x": 1}, None], dtype=object))
    with pytest.raises(Exception):
        import_npz(spark, str(folder), {"a": "bigint"}).collect()
