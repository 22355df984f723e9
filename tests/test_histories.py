"""Laws of drawn negatives, recommendations over several blocks and restarts of the log stream."""

import collections
import os

import numpy as np
import pytest
from clickframe.operators.negatives import draw_absent
from clickframe.streaming.ingest import ingest_log


def test_draws_are_equally_likely(spark):
    df = spark.range(4000).selectExpr("id as k", "array(1L, 3L, 3L, 4L) as held").union(spark.createDataFrame([(9000, [0, 1, 2, 3, 4, 5, 6])], "k long, held array<long>"))
    rows = draw_absent(df.repartition(3), "k", "held", 7, 10, 5, "drawn").collect()
    counts = collections.Counter(x for r in rows for x in r.drawn)
    assert set(counts) == {0, 2, 5, 6} and max(abs(n - 10_000) for n in counts.values()) < 500
    assert {r.k for r in rows if not r.drawn} == {9000}


def test_log_stream_restarts_without_lost_or_repeated_rows(spark, data_root, tmp_path):
    log = spark.read.parquet(os.path.join(data_root, "sf0.01", "impression_log.parquet"))
    parts = log.randomSplit([1.0] * 4, 3)
    out = str(tmp_path / "out")
    for part in (parts[2], parts[0], parts[2].union(parts[3]), parts[1]):
        part.repartition(2).write.mode("append").parquet(str(tmp_path / "in"))
        table = ingest_log(spark, str(tmp_path / "in"), out, files_per_trigger=1)
    whole = ingest_log(spark, os.path.join(data_root, "sf0.01", "impression_log.parque[t]"), str(tmp_path / "whole"))
    assert sorted(map(str, table.collect())) == sorted(map(str, whole.collect()))
    assert table.count() == log.select("log_id").distinct().count() < log.count()
