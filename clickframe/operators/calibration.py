"""Monotone correction of scores: a least-squares fit that never falls, made by pooling neighbours that are out of order.

Pooling gives the same result in any order. Ranges of scores are therefore pooled on their own, and only the blocks that
they leave are pooled once more per key. Blocks have rising rates, so that N rows leave at most about N^(2/3) of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickframe.operators.joins import join_on
from clickframe.operators.ordering import running_total
from clickframe.session import reliable_checkpoint


def fit_monotone(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """The blocks of the non-decreasing function of ``x`` that is nearest to ``y`` (0 or 1) in squares, per key.

    Returns ``keys``, block (from 1), lo and hi (the block's lowest and highest ``x``), n (rows) and value (their rate).
    """
    keys = list(keys)
    counts = df.groupBy(*keys, F.col(x).cast("double").alias("lo")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("long")).alias("s")).withColumn("hi", F.col("lo"))
    ranged = reliable_checkpoint(counts.repartitionByRange(*keys, "lo").withColumn("range", F.spark_partition_id()))
    out = ", ".join(f"{k} {ranged.schema[k].dataType.simpleString()}" for k in keys) + ", lo double, hi double, n long, s long"

    def pool(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("lo")
        blocks: list[list] = []
        for lo, hi, n, s in zip(*(rows[c].to_pylist() for c in ("lo", "hi", "n", "s")), strict=True):
            while blocks and blocks[-1][3] * n >= s * blocks[-1][2]:
                lo, _, more, hits = blocks.pop()
                n, s = n + more, s + hits
            blocks.append([lo, hi, n, s])
        own = [pa.repeat(rows[k][0], len(blocks)) for k in keys]
        kinds = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
        return pa.table([*own, *(pa.array(c, t) for c, t in zip(zip(*blocks, strict=True), kinds, strict=True))],
                        [*keys, "lo", "hi", "n", "s"])

    blocks = ranged.groupBy(*keys, "range").applyInArrow(pool, out).groupBy(*keys).applyInArrow(pool, out)
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("lo"))
    return blocks.select(*keys, number.cast("long").alias("block"), "lo", "hi", "n", (F.col("s") / F.col("n")).alias("value"))


def apply_monotone(df: DataFrame, blocks: DataFrame, keys: Sequence[str], x: str, row: str, name: str) -> DataFrame:
    """Add ``name`` = the fitted value at ``x``: linear between blocks, constant beyond the first and the last.

    ``row`` tells apart the rows of a key. Rows are numbered along the blocks in one ordered table, so that neither the
    blocks nor a key's rows need to fit one task. Without blocks for its key a row gets null.
    """
    keys = list(keys)
    places = df.select("*", F.col(x).alias("_x"), F.lit(0).alias("_is")).unionByName(
        blocks.select(*keys, F.col("lo").alias("_x"), F.lit(1).alias("_is")), allowMissingColumns=True)
    placed = running_total(places, keys, [F.col("_x"), F.col("_is").desc(), F.col(row)], "_is", "block").where("_is = 0")
    placed = placed.withColumn("block", F.greatest("block", F.lit(1)).cast("long")).drop("_is", "_x")
    follow = Window.partitionBy(*keys).orderBy("block")
    curve = blocks.select(*keys, "block", "hi", "value", F.lead("lo").over(follow).alias("_lo"), F.lead("value").over(follow).alias("_next"))
    way = (F.col(x) - F.col("hi")) / (F.col("_lo") - F.col("hi"))
    value = F.when((F.col(x) > F.col("hi")) & F.col("_lo").isNotNull(), F.col("value") + way * (F.col("_next") - F.col("value"))
                   ).otherwise(F.col("value"))
    return join_on(placed, curve, [*keys, "block"], "left").withColumn(name, value).drop("block", "hi", "value", "_lo", "_next")


def deciles(df: DataFrame, keys: Sequence[str], x: str, y: str, parts: int = 10) -> DataFrame:
    """Rows, mean ``x`` and rate of ``y`` per key and equal-count part of the scores; equal scores share a part."""
    keys = list(keys)
    scores = df.groupBy(*keys, F.col(x).alias("_x")).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(y).cast("long")).alias("_y"))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_all"))
    below = running_total(scores, keys, [F.col("_x")], "_n", "_to").withColumn("_to", F.col("_to") - F.col("_n"))
    part = F.lit(1) + F.expr(f"{parts} * _to div _all")
    return join_on(below, sizes, keys).groupBy(*keys, part.cast("int").alias("decile")).agg(
        F.sum("_n").alias("n"), (F.sum(F.col("_x") * F.col("_n")) / F.sum("_n")).alias("predicted"),
        (F.sum("_y") / F.sum("_n")).alias("observed"))
