"""Physical plan checks: no cartesian products or nested-loop joins, no Python
evaluation, and no window without a partition key over sample tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickframe.plans import ads, evaluation, impressions, longhist, rawlog, slice

QUERIES = [slice.click_rate_slice, ads.encode_click_sequences, ads.score_fm, ads.score_lr, ads.cross_fields,
           ads.fm_score_evaluate, rawlog.clean_id_lists, rawlog.profile_dense, longhist.history_asof,
           longhist.embed_lookup, longhist.attend_target, longhist.retrieve_dot, longhist.retrieve_hamming,
           longhist.retrieve_multi, evaluation.metric_report, evaluation.metric_gauc, longhist.history_build]


def windows_without_key(plan) -> list[str]:
    """Windows of a logical plan that would sort a whole table in one task."""
    found = [plan.simpleString(100)] if plan.nodeName() == "Window" and plan.partitionSpec().isEmpty() else []
    children = plan.children()
    return found + [w for i in range(children.size()) for w in windows_without_key(children.apply(i))]


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, small, fn):
    df = fn(spark, small)
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert not windows_without_key(df._jdf.queryExecution().optimizedPlan())


def test_windows_without_key_are_found(spark):
    rows = spark.range(5)
    whole = rows.withColumn("n", F.row_number().over(Window.orderBy("id")))
    parts = rows.withColumn("n", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert windows_without_key(whole._jdf.queryExecution().optimizedPlan())
    assert not windows_without_key(parts._jdf.queryExecution().optimizedPlan())


def test_pushdown_and_pruning(spark, small):
    text = ads.entity_lookup_heavy_user(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(userid), EqualTo(userid,999000001)]" in text
    assert re.search(r"ReadSchema: struct<sample_id:bigint,userid:string,click_sequence:string>", text)


def test_recent_window_reads_a_history_once(spark, small):
    plan = longhist.history_recent(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(") == 1


def test_drift_keeps_an_impression_in_one_row(spark, small):
    plan = impressions.user_feature_drift(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[sample_id#\d+L, feature#", plan)
