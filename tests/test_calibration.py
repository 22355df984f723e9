"""Monotone correction, deciles and binned AUC on scores made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from clickframe.operators import metrics
from clickframe.operators.calibration import apply_monotone, deciles, fit_monotone


def _plain_fit(rows):
    """Fitted value of each distinct score by max-min averages."""
    xs = sorted({x for x, _ in rows})
    sums = {x: (sum(y for a, y in rows if a == x), sum(a == x for a, _ in rows)) for x in xs}
    mean = lambda i, j: sum(sums[x][0] for x in xs[i:j + 1]) / sum(sums[x][1] for x in xs[i:j + 1])
    return {x: max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1)) for i, x in enumerate(xs)}


@pytest.mark.parametrize("digits", [1, 2, 5])
def test_correction_equals_a_plain_fit(spark, digits):
    draw = random.Random(digits)
    rows = [(i, "m", round(draw.random(), digits)) for i in range(150)]
    rows = [(i, m, x, int(draw.random() < 0.2 + 0.6 * x * x)) for i, m, x in rows] + [(900, "one", 0.5, 1)]
    df = spark.createDataFrame(rows, "id long, m string, x double, y int").repartition(5)
    blocks = fit_monotone(df, ["m"], "x", "y")
    asked = spark.createDataFrame([(i, m, x) for i, m, x, _ in rows] + [(1000, "m", -1.0), (1001, "m", 2.0), (1002, "other", 0.1)],
                                  "id long, m string, x double")
    found = {r.id: r.f for r in apply_monotone(asked, blocks, ["m"], "x", "id", "f").collect()}
    want = _plain_fit([(x, y) for _, m, x, y in rows if m == "m"])
    assert all(found[i] == pytest.approx(want[x]) for i, m, x, _ in rows if m == "m") and found[900] == 1.0
    assert found[1000] == pytest.approx(min(want.values())) and found[1001] == pytest.approx(max(want.values())) and found[1002] is None
    assert sum(found[i] for i, m, _, _ in rows if m == "m") == pytest.approx(sum(y for _, m, _, y in rows if m == "m"))


def test_equal_scores_share_a_decile(spark):
    rows = [("m", 0.1, 0)] * 55 + [("m", 0.2, 1)] * 40 + [("m", 0.9, 1)] * 5
    df = spark.createDataFrame(rows, "m string, p double, y int")
    assert sorted(map(tuple, deciles(df, ["m"], "p", "y").collect())) == [
        ("m", 1, 55, pytest.approx(0.1), 0.0), ("m", 6, 40, pytest.approx(0.2), 1.0), ("m", 10, 5, pytest.approx(0.9), 1.0)]


@pytest.mark.parametrize("low,high", [(0.0, 1e-5), (0.5, 0.50001), (0.0, 1.0)])
def test_binned_auc_holds_for_scores_close_together(spark, low, high):
    df = spark.range(20_000).select(F.lit("m").alias("m"), F.rand(1).alias("u"), F.rand(2).alias("v")).select(
        "m", (F.lit(low) + F.col("u") * (high - low)).alias("p"), (F.col("v") < F.col("u") ** 2).cast("double").alias("y"))
    df = df.union(spark.createDataFrame([("m", 100.0, 1.0), ("m", -100.0, 0.0)], "m string, p double, y double"))
    exact, near = (f(df, ["m"]).first().auc for f in (metrics.auc, metrics.binned_auc))
    assert 0.7 < exact and abs(exact - near) < 0.002
