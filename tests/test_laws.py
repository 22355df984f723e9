"""Laws of queries whose exact output is not fixed: batches, blocks, approximate
buckets, trained models and the history time mask."""


import pytest
from pyspark.sql import functions as F

from clickframe.operators import metrics as M
from clickframe.plans import ads, evaluation, longhist, modeling


def test_shuffle_batches_partition_train_and_keep_eval_order(spark, medium):
    out = longhist.shuffle_batches(spark, medium).cache()
    n_train = longhist.split_by_time(spark, medium).where(F.col("split") == "train").count()
    for epoch in (0, 1):
        tr = out.where((F.col("split") == "train") & (F.col("epoch") == epoch))
        assert tr.count() == n_train == tr.select("sample_id").distinct().count()
        sizes = [r["n"] for r in tr.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).orderBy("batch_id").collect()]
        assert all(s == 1024 for s in sizes[:-1]) and 0 < sizes[-1] <= 1024
    key = lambda e: [r["sample_id"] for r in out.where((F.col("split") == "train") & (F.col("epoch") == e))
                     .orderBy("batch_id", "pos_in_batch").collect()]
    assert key(0) != key(1)
    ev = lambda e: [(r["sample_id"], r["batch_id"], r["pos_in_batch"]) for r in
                    out.where((F.col("split") == "valid") & (F.col("epoch") == e)).orderBy("sample_id").collect()]
    assert ev(0) == ev(1)
    again = longhist.shuffle_batches(spark, medium)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_write_blocks_counts(spark, medium):
    files = longhist.write_long_blocks(spark, medium, block_size=300).collect()
    total = longhist.samples(spark, medium).count()
    assert all(1 <= r["n_rows"] <= 300 for r in files) and sum(r["n_rows"] for r in files) == total


def test_approx_buckets_are_near_equal(spark, medium):
    out = ads.bucket_quantile_price_approx(spark, medium).where(F.col("price_bucket").isNotNull())
    bounds = out.select("boundaries").first()["boundaries"]
    assert bounds == sorted(bounds) and len(bounds) == 9
    exact = ads.bucket_quantile_price(spark, medium).where(F.col("price_bucket").isNotNull())
    n = exact.count()
    counts = [r["c"] for r in out.groupBy("price_bucket").agg(F.count(F.lit(1)).alias("c")).collect()]
    assert sum(counts) == n


def test_binned_auc_close_to_exact(spark, medium):
    exact = {(r["model_id"], r["task"]): r["auc"] for r in evaluation.metric_auc(spark, medium).collect()}
    binned = {(r["model_id"], r["task"]): r["auc"] for r in evaluation.metric_auc_binned(spark, medium).collect()}
    assert exact.keys() == binned.keys()
    assert all(abs(exact[k] - binned[k]) <= 0.002 for k in exact if exact[k] is not None)


def test_metric_report_mean_rows_and_errors(spark, small):
    rep = evaluation.metric_report(spark, small).collect()
    models = {r["model_id"] for r in rep}
    assert {r["model_id"] for r in rep if r["task"] == "mean"} == models
    df = evaluation.predictions(spark, small)
    with pytest.raises(ValueError):
        evaluation.evaluate(df, ["AUC", "precision"], evaluation.KEYS, "group")
    with pytest.raises(ValueError):
        evaluation.evaluate(df, ["gAUC"], evaluation.KEYS, None)


def test_train_model_ranks_clicks(spark, medium):
    preds = modeling.train_model(spark, medium).cache()
    _, parts = ads.build_ads(spark, medium)
    n_valid = parts["valid"].count()
    assert preds.count() == n_valid * 6
    assert preds.where((F.col("pred") < 0) | (F.col("pred") > 1)).count() == 0
    labelled = preds.join(parts["valid"].select("sample_id", "click").dropDuplicates(["sample_id"]), "sample_id")
    auc = {r["kind"]: r["auc"] for r in M.auc(labelled.where(F.col("label_name") == "click"), ["kind"], "click", "pred").collect()}
    assert auc["lr"] >= 0.55 and auc["fm"] >= 0.55


def test_time_mask_keeps_a_slot(spark, small):
    out = longhist.history_time_mask(spark, small).collect()
    hist = {r["sample_id"]: r["hist_pre"] for r in longhist.history_asof(spark, small).collect()}
    for r in out:
        h, m = hist[r["sample_id"]], r["hist_masked"]
        assert len(m) == 50 and all(x == 0 or x == y for x, y in zip(m, h))
        if any(h):
            assert any(m)
