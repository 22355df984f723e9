"""A dataset that grows by days, in several steps and after an interrupted one."""

import os

from pyspark.sql import functions as F

from clickframe.plans.datasets import add_days
from clickframe.plans.encoder import read_manifest


def test_days_added_one_by_one_equal_all_at_once(spark, data_root, tmp_path):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "ad_impressions.parquet"))
    whole = sorted(map(str, add_days(spark, log, str(tmp_path / "whole")).collect()))
    steps, before = str(tmp_path / "steps"), []
    days = log.select(F.to_date("logged_at").alias("d")).distinct().orderBy("d").collect()
    for last in (days[2].d, days[2].d, days[9].d, days[-1].d):
        now = sorted(map(str, add_days(spark, log.where(F.to_date("logged_at") <= F.lit(last)), steps).collect()))
        assert set(before) <= set(now)
        before = now
        # What an interrupted step leaves is written over.
        spark.range(3).write.mode("overwrite").parquet(f"{steps}/rows/batch={read_manifest(spark, steps)['batches']}")
    assert before == whole and len(whole) == log.count()
