"""Properties: distributed ranks equal row numbers, splits are exact, AUC equals
pair counting, histories never look ahead, results do not depend on partitioning."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickframe.operators import metrics as M
from clickframe.operators.history import build_history
from clickframe.operators.ordering import rank_within, running_total
from clickframe.operators.scale import exact_quantiles
from clickframe.operators.splits import split_by_time


def test_rank_within_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2, 3, None]), rnd.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g long, s long, i long")
    order = [F.col("s").desc(), F.col("i")]
    got = {r["i"]: r["_rank"] for r in rank_within(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    assert got == {r["i"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    glob = {r["i"]: r["_rank"] for r in rank_within(df, [], order).collect()}
    assert glob == {r["i"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_running_total_over_several_ranges(spark, coalesce):
    """Without merged partitions, one group of 900 rows spans several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        rows = [("hot" if i % 10 else f"g{i}", i, i % 4) for i in range(1000)]
        got = running_total(spark.createDataFrame(rows, "g string, i long, n long"), ["g"], [F.col("i")], "n", "t")
        ranges = got.select(F.spark_partition_id()).distinct().count()
        sums, want = {}, {}
        for g, i, n in rows:
            sums[g] = sums.get(g, 0) + n
            want[i] = sums[g]
        assert {r["i"]: r["t"] for r in got.collect()} == want
        assert coalesce == "true" or ranges > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_splits_are_exact_where_rows_share_the_cut_key(spark):
    """Seven in ten rows hold one time, so both cuts fall between rows with the same key; null times come first."""
    rows = [(None if i < 5 else 50 if i < 75 else 50 + i, i % 3) for i in range(100)]
    df = spark.createDataFrame(rows, "ts long, v long").repartition(5)
    out = split_by_time(df, [F.col("ts")], 0.3, 0.2).collect()
    assert {s: sum(r["split"] == s for r in out) for s in ("train", "valid", "test")} == {
        "train": 30, "valid": 20, "test": 50}
    assert {r["split"] for r in out if r["ts"] is None} == {"train"}
    assert {r["split"] for r in out if (r["ts"] or 0) > 50} == {"test"}
    assert split_by_time(df.limit(0), [F.col("ts")]).count() == 0


def test_quantiles_with_a_frequent_value(spark):
    values = [5.0] * 700 + [float(i) for i in range(300)]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), "x", [0.0, 0.1, 0.5, 0.9, 1.0])
    assert got == pytest.approx(list(np.quantile(values, [0.0, 0.1, 0.5, 0.9, 1.0])))


def test_split_by_time_exact_and_disjoint(spark):
    df = spark.range(0, 997).select(F.col("id").alias("sample_id"), (F.col("id") % 13).alias("ts"))
    out = split_by_time(df, [F.col("ts"), F.col("sample_id")], 0.8, 0.1).collect()
    sizes = {k: len(list(g)) for k, g in itertools.groupby(sorted(r["split"] for r in out))}
    assert sizes == {"train": 797, "valid": 100, "test": 100}
    assert len({r["sample_id"] for r in out}) == 997


@pytest.mark.parametrize("scale", [1.0, 0.0005, 40.0])
def test_auc_equals_pair_count(spark, scale):
    rnd = random.Random(5)
    rows = [(float(rnd.random() < 0.4), round(rnd.random(), 1) * scale) for _ in range(300)]
    pos = [s for y, s in rows if y > 0.5]
    neg = [s for y, s in rows if y <= 0.5]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "y double, p double").withColumn("k", F.lit(1))
    assert M.auc(df, ["k"]).collect()[0]["auc"] == pytest.approx(want, abs=1e-12)
    assert M.auc(df.repartition(7), ["k"]).collect()[0]["auc"] == pytest.approx(want, abs=1e-12)


def test_history_counts_only_strictly_earlier_events(spark):
    rows = [(i, 1 + i % 3, 100 + i, (i * 7) % 5, float(i % 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "sample_id long, user long, item long, ts long, label double")
    per_row, hist = build_history(df, "user", "item", ["ts", "sample_id"], F.col("label") == 1.0)
    got = {r["sample_id"]: r["seq_len"] for r in per_row.collect()}
    for sid, u, _, ts, _ in rows:
        want = sum(1 for s2, u2, _, t2, l2 in rows if u2 == u and l2 == 1.0 and (t2, s2) < (ts, sid))
        assert got[sid] == want
    seqs = {r["user"]: r["full_item_seq"] for r in hist.collect()}
    for u in seqs:
        ev = sorted((t, s, it) for s, uu, it, t, l in rows if uu == u and l == 1.0)
        assert seqs[u] == [it for _, _, it in ev]
