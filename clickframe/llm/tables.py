"""Table helpers shared by the operators: bounded samples, split ranks and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickframe.session import reliable_checkpoint

_SLICE_BITS = 10


def bounded_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` rows, each equally likely, chosen by a hash of ``key``; all rows if there are no more."""
    share = min(1.0, size / max(df.count(), 1))
    return df.where(F.shiftrightunsigned(F.xxhash64(F.lit(5), key), 11) < int(share * 2**53))


def ranks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], seed: int, name: str = "rank") -> DataFrame:
    """Add each row's place (from 0) within its ``keys`` in a seeded order.

    ``order`` holds the columns that tell rows apart. Every group is ranked in 1,024 slices of the hash range whose
    counts are added up, so that no task sorts a whole large group.
    """
    marked = (df.withColumn("_draw", F.xxhash64(F.lit(seed), *order))
              .withColumn("_slice", F.shiftrightunsigned("_draw", 64 - _SLICE_BITS)))
    slots = [*keys, "_slice"]
    before = (Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    counts = (marked.groupBy(*slots).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    counts = counts.select(*(F.col(k).alias(f"_of_{k}") for k in slots), "_before")
    own = F.row_number().over(Window.partitionBy(*slots).orderBy("_draw", *order))
    same = [marked[k].eqNullSafe(counts[f"_of_{k}"]) for k in slots]
    condition = same[0]
    for part in same[1:]:
        condition &= part
    return (marked.withColumn("_own", own).join(counts, condition)
            .withColumn(name, F.col("_before") + F.col("_own") - 1)
            .drop("_draw", "_own", "_before", *(f"_of_{k}" for k in slots), "_slice"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (``a``, ``b``): one row per node with ``root``, its component's smallest node.

    Alternates two steps until nothing changes: link larger neighbours to a node's smallest neighbour, then link a
    node and its smaller neighbours to the smallest of them. Each pass is checkpointed in the shared folder.
    """
    links = reliable_checkpoint(edges.where("a != b")
                                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct())
        links = reliable_checkpoint(links)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = now
