"""Hard negatives against a plain double loop, on small vectors made up for these tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickframe.llm import hard_negatives
from clickframe.llm.hard_negatives import mine_negatives, multiply


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (100, 65, 131), (40, 200, 33), (0, 64, 5)])
@pytest.mark.parametrize("size", [100, 2**30])
def test_products_are_exact(shape, size):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-size, size, shape[:2]), draw.integers(-size, size, shape[1:])
    assert (multiply(a, b) == a @ b).all() and multiply(a, b).dtype == np.int64


def _plain(rows):
    """Every anchor's negatives, counted by hand."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, a in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == own][:5]:
            inside = [(n, i) for n, i, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(inside)]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "_TILE_ROWS", 16)
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(0, 3)), [float(x) for x in draw.normal(0.1, 0.2, 40)]) for i in range(300)]
    rows += [(i, i % 2, rows[0][2]) for i in range(300, 330)]  # ties
    rows += [(400, None, rows[1][2]), (410, 1, None), (420, 1, [None] * 40), (430, 1, [float("nan")] * 40),
             (440, 1, [float("inf")] * 40), (450, 1, []), (460, 7, rows[3][2]), (470, 1, [0.5])]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:20]],
                                  "vec_id long, label int, embedding array<double>, rank string, part int")
    found = mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == _plain(rows) and len(found) > 200
    assert mine_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
