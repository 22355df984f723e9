"""Exact-size train/validation/test splits and reproducible shuffled batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.operators.ordering import label_in_order, rank_within

SPLITS = ("train", "valid", "test")


def _size(n: int, size: float) -> int:
    return int(math.floor(n * size)) if size < 1 else int(size)


def split_sequential(df: DataFrame, order: Sequence[Column], valid_size: float = 0.1,
                     test_size: float = 0.1, name: str = "split") -> DataFrame:
    """Test is the tail in rising ``order``, validation the block before it, the rest train.

    A size below 1 is ``floor(N * size)`` of all N rows, otherwise a row count.
    """
    def ends(n: int) -> tuple[int, int]:
        n_test, n_valid = _size(n, test_size), _size(n, valid_size)
        return n - n_test - n_valid, n - n_test
    return label_in_order(df, order, ends, SPLITS, name)


def seeded_order(key, seed: int) -> Column:
    """Sort key of a reproducible permutation: MD5 hex of '<seed>:<key>'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def split_random(df: DataFrame, key: str, seed: int, valid_size: float = 0.1, test_size: float = 0.1,
                 name: str = "split") -> DataFrame:
    """Exact-size split over a seeded permutation of ``key``."""
    return split_sequential(df, [seeded_order(key, seed), F.col(key)], valid_size, test_size, name)


def split_by_time(df: DataFrame, order: Sequence[Column], train: float = 0.8, valid: float = 0.1,
                  name: str = "split") -> DataFrame:
    """Positions up to floor(train N) are train, up to floor((train + valid) N) valid."""
    return label_in_order(df, order, lambda n: (math.floor(train * n), math.floor((train + valid) * n)), SPLITS, name)


def shuffle_batches(df: DataFrame, key: str, eval_order: Sequence[str], batch_size: int, seed: int,
                    epochs: Sequence[int], split: str = "split") -> DataFrame:
    """Batch ids per split and epoch.

    Train rows follow a permutation drawn anew per epoch from a hash of
    (seed, epoch, key); validation and test rows keep ``eval_order`` in every
    epoch. batch_id = (position - 1) div batch_size within split and epoch.
    """
    ep = F.explode(F.array(*[F.lit(e) for e in epochs])).alias("epoch")
    rows = df.select("*", ep)
    is_train = F.col(split) == "train"
    o1 = F.when(is_train, F.xxhash64(F.lit(seed), F.col("epoch"), F.col(key))).otherwise(F.col(eval_order[0]).cast("long"))
    rest = [F.when(~is_train, F.col(c).cast("long")) for c in eval_order[1:]]
    rows = rows.withColumn("_o1", o1)
    for i, r in enumerate(rest):
        rows = rows.withColumn(f"_o{i + 2}", r)
    order = [F.col("_o1").asc()] + [F.col(f"_o{i + 2}").asc() for i in range(len(rest))] + [F.col(key).asc()]
    ranked = rank_within(rows, [split, "epoch"], order, "_r")
    return (ranked.withColumn("batch_id", F.floor((F.col("_r") - 1) / batch_size).cast("long"))
            .withColumn("pos_in_batch", ((F.col("_r") - 1) % batch_size).cast("int"))
            .withColumn("epoch", F.col("epoch").cast("int"))
            .drop("_r", "_o1", *[f"_o{i + 2}" for i in range(len(rest))]))
