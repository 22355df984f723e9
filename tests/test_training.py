"""Trained models: published weights, held-out quality and a fixed width."""

import json
import math
import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from clickframe.operators import descent, metrics
from clickframe.plans import ads, modeling


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


def _auc(spark, folder, scored, split):
    labels = ads.build_ads(spark, folder)[1][split].select("sample_id", "click").dropDuplicates(["sample_id"])
    return metrics.auc(scored.join(labels, "sample_id"), [], "click", "pred").first().auc


def test_published_weights_predict_later_clicks(spark, folder):
    scored = modeling.train_publish_linear(spark, folder).cache()
    test = ads.build_ads(spark, folder)[1]["test"]
    assert scored.count() == test.count() and _auc(spark, folder, scored, "test") >= 0.55
    prices = {r.sample_id: r.price for r in test.collect()}
    slopes, biases = [], set()
    for r in scored.collect():
        assert r.logit == pytest.approx(r.bias + r.id_term + r.price_term, abs=1e-9)
        assert r.pred == pytest.approx(1 / (1 + math.exp(-r.logit)), abs=1e-9)
        biases.add(r.bias)
        if math.isnan(prices[r.sample_id]):
            assert r.price_term == 0
        elif abs(prices[r.sample_id]) > 1e-3:
            slopes.append(r.price_term / prices[r.sample_id])
    assert len(biases) == 1 and max(slopes) == pytest.approx(min(slopes))


def test_all_kinds_score_every_later_row(spark, folder):
    scored = modeling.train_model(spark, folder).cache()
    n = ads.build_ads(spark, folder)[1]["valid"].count()
    counts = {(r.kind, r.label_name): r["count"] for r in scored.groupBy("kind", "label_name").count().collect()}
    assert counts == {(k, c): n for k in ("lr", "fm", "mlp") for c in ("click", "conversion")}
    assert scored.where("pred < 0 or pred > 1 or pred is null").count() == 0
    for kind in ("lr", "fm"):
        assert _auc(spark, folder, scored.where(f"kind = '{kind}' and label_name = 'click'"), "valid") >= 0.55


def test_grid_search_reports_every_combination(spark, small):
    rows = modeling.grid_search(spark, small, {"model": ["lr"], "regularization": [0.0, 0.1], "min_freq": [1]}).collect()
    assert {r.trial_id for r in rows} == {modeling.trial_id(json.loads(r.settings)) for r in rows} and len(rows) == 2
    assert all(r.valid_logloss > 0 and r.test_logloss > 0 and 0 <= (r.valid_auc or 0) <= 1 for r in rows)
    with pytest.raises(ValueError):
        modeling.expand({"depth": [1]})


def test_grid_search_packs_rows_once_for_all_regularizations(spark, small, monkeypatch):
    packed, pack = [], descent.pack_rows
    monkeypatch.setattr(descent, "pack_rows", lambda *a: packed.append(a) or pack(*a))
    rows = modeling.grid_search(spark, small, {"model": ["fm"], "regularization": [0.0, 0.1], "min_freq": [1]}).collect()
    assert len(packed) == 1 and len({r.valid_logloss for r in rows}) == 2


@pytest.mark.parametrize("loss, size", [(descent.factor_loss(9, 2), 28), (descent.network_loss(9, 3), 38)])
def test_training_follows_the_slope_of_the_loss(loss, size):
    draw = np.random.default_rng(1)
    rows = draw.integers(0, 9, (20, 3)), draw.normal(size=(20, 3)), draw.integers(0, 2, 20).astype(float)
    w, step = draw.normal(size=size), 1e-6 * np.eye(size)
    slope = [(loss(w + s, *rows)[0] - loss(w - s, *rows)[0]) / 2e-6 for s in step]
    assert loss(w, *rows)[1] == pytest.approx(slope, abs=1e-5)


def test_training_keeps_only_the_features_that_rows_have(spark):
    rows = [(Vectors.sparse(1024, {5: 1.0, 900: 2.5}), 1.0), (Vectors.sparse(1024, {7: 1.0}), 0.0), (Vectors.sparse(1024, {}), 0.0)]
    blocks = descent.pack_rows(spark.createDataFrame(rows, ["features", "y"]).coalesce(1), "features", "y")
    (at, x, y), = blocks.collect()
    assert at.tolist() == [[5, 900], [7, 0], [0, 0]] and x.tolist() == [[1, 2.5], [1, 0], [0, 0]] and y.tolist() == [1, 0, 0]
