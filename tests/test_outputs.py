"""Builds and result tables across sessions, and results for inputs that lack something; rows are made up."""

import pytest

from clickframe.operators.vocab import extend_vocab, fit_vocab
from clickframe.plans import rawlog
from clickframe.plans.evaluation import evaluate
from clickframe.plans.trials import best_steps
from clickframe.session import input_digest, stable_dir


def test_stable_folder_lies_outside_the_sessions_checkpoints(spark, tmp_path):
    spark.conf.set("spark.clickframe.output.dir", str(tmp_path))
    try:
        assert stable_dir(spark, "build") == f"{tmp_path}/build"
    finally:
        spark.conf.unset("spark.clickframe.output.dir")


def test_new_data_under_the_same_path_changes_the_digest(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    before = input_digest(spark, str(tmp_path), "t")
    assert before == input_digest(spark, str(tmp_path), "t")
    spark.range(3).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert before != input_digest(spark, str(tmp_path), "t")


def test_trials_without_validation_rows_are_reported(spark):
    log = spark.createDataFrame([("a", 1, "valid", "AUC", 0.6, 0.1), ("a", 1, "valid", "logloss", 0.5, 0.1),
                                 ("b", 1, "test", "AUC", 0.7, None)],
                                "expid string, step long, split string, metric string, value double, lr double")
    assert {r.expid: r.best_step for r in best_steps(log).collect()} == {"a": 1, "b": None}


@pytest.mark.parametrize("name", ["AUC(k=3)", "gAUC(x)", "NDCG", "NDCG(k=0)", "auc"])
def test_malformed_metric_names_are_errors(spark, name):
    with pytest.raises(ValueError):
        evaluate(spark.range(1), [name], ["id"], "id")


def test_empty_keys_can_get_ids_of_their_own(spark):
    train = spark.createDataFrame([("k", "x", 2)], "field string, token string, n long")
    new = spark.createDataFrame([("", 1), ("y", 1)], "token string, freq long")
    vocab = fit_vocab(train, 1, na_value="\u0000")
    assert {r.token for r in extend_vocab(vocab, "k", new, keep_empty=True)[1].collect()} == {"", "y"}
    assert {r.token for r in extend_vocab(vocab, "k", new)[1].collect()} == {"y"}


def test_a_log_too_short_for_every_split_is_prepared(spark, small, tmp_path):
    spark.read.parquet(f"{small}/impression_log.parquet").limit(4).write.parquet(f"{tmp_path}/impression_log.parquet")
    assert rawlog.prepare_flat_log(spark, str(tmp_path)).count() == 4
    assert rawlog.split_stats(spark, str(tmp_path)).count() < 3
