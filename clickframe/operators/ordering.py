"""Exact running totals, ranks and cuts of an ordered table of any size.

Rows are range-partitioned on group, order and tie-breaker, so that a heavy group spreads over as many ranges as its
rows need. Every range is summed on its own, and takes over what its first group holds in the ranges before it. The
ranges are fixed by a reliable checkpoint; keep only the columns that are needed in the tables given here.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickframe.operators.joins import join_on
from clickframe.session import reliable_checkpoint


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column], weight: str | None = None,
                  name: str = "_total") -> DataFrame:
    """Add ``name`` = the sum of ``weight`` over the row's ``by`` group up to and including the row, in ``order``.

    Without a weight every row counts as 1, which gives its place in the group, from 1. ``order`` must tell apart the
    rows of a group that differ. Null keys form a group of their own.
    """
    return running_totals(df, by, order, {name: F.col(weight) if weight else F.lit(1)})


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column], amounts: Mapping[str, Column]) -> DataFrame:
    """:func:`running_total` for several amounts at once; adds a column for each."""
    groups = list(by) or ["_all"]
    rows = df if by else df.withColumn("_all", F.lit(0))
    ranged = reliable_checkpoint(
        rows.repartitionByRange(*(F.col(g).asc_nulls_first() for g in groups), *order)
        .withColumn("_range", F.spark_partition_id()))
    slots = [*groups, "_range"]
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums, before = [f"_sum{i}" for i in range(len(amounts))], [f"_before{i}" for i in range(len(amounts))]
    # Only a range's first group can have begun in an earlier range, so at most one row per range is left.
    begun = (ranged.groupBy(*slots).agg(*(F.sum(amount).alias(s) for s, amount in zip(sums, amounts.values(), strict=True)))
             .select(*slots, *(F.sum(s).over(earlier).alias(b) for s, b in zip(sums, before, strict=True)))
             .where(" or ".join(f"{b} != 0" for b in before)))
    within = Window.partitionBy(*slots).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", *(F.sum(amount).over(within).alias(name) for name, amount in amounts.items()))
    out = join_on(summed, F.broadcast(begun), slots, "left")
    for name, b in zip(amounts, before, strict=True):
        out = out.withColumn(name, F.col(name) + F.coalesce(b, F.lit(0)))
    return out.drop(*before, "_range", "_all")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "_rank") -> DataFrame:
    """Add ``name`` = the row's place (from 1) inside its ``by`` group, in ``order``; a heavy group is split."""
    return running_total(df, by, order, name=name)


def values_at(counts: DataFrame, order: Sequence[str], number: str, positions: Sequence[int]) -> dict[int, Row]:
    """The rows of a table of distinct values that hold the given positions (from 1) of the table they count.

    ``number`` says how often a value occurs. Each row found has ``_end``, the last position that its value holds.
    """
    wanted = sorted({p for p in positions if p > 0})
    if not wanted:
        return {}
    placed = running_total(counts, [], [F.col(c).asc_nulls_first() for c in order], number, "_end")
    holds = F.lit(False)
    for p in wanted:
        holds |= (F.col("_end") >= p) & (F.col("_end") - F.col(number) < p)
    rows = placed.where(holds).collect()
    return {p: row for p in wanted for row in rows if row["_end"] - row[number] < p <= row["_end"]}


def label_in_order(df: DataFrame, order: Sequence[Column], ends: Callable[[int], Sequence[int]], labels: Sequence[str],
                   name: str) -> DataFrame:
    """Add ``name`` = the label of the stretch that a row lies in, with rows in rising ``order`` (null first).

    ``ends`` gives the last position of every stretch but the last, from the number of rows. The keys at these
    positions are found from the order columns alone; all rows are then labelled by comparison and never moved. Only
    where an end falls between rows with the same key are these rows numbered, so that the stretches have exact sizes.
    """
    keys = [F.unix_micros(c) if isinstance(t.dataType, T.TimestampType) else c
            for c, t in zip(order, df.select(*order).schema, strict=True)]
    names = [f"_k{i}" for i in range(len(keys))]
    counts = df.select(*(k.alias(n) for k, n in zip(keys, names, strict=True))).groupBy(*names).agg(
        F.count(F.lit(1)).alias("_n"))
    last = list(ends(df.count()))
    at = values_at(counts, names, "_n", last)
    key = F.struct(*(k.alias(n) for k, n in zip(keys, names, strict=True)))

    def value(row: Row) -> Column:
        return F.struct(*(F.lit(row[n]).cast(counts.schema[n].dataType).alias(n) for n in names))

    def label(reached: Sequence[Column]) -> Column:
        found = F.lit(labels[-1])
        for text, inside in reversed(list(zip(labels, reached, strict=False))):
            found = F.when(inside, text).otherwise(found)
        return found

    by_key = label([key <= value(at[p]) if p in at else F.lit(False) for p in last])
    shared = {row["_end"]: row for p, row in at.items() if row["_end"] > p}
    if not shared:
        return df.withColumn(name, by_key)
    tied, before = F.lit(False), F.lit(0)
    for row in shared.values():
        tied |= key == value(row)
        before = F.when(key == value(row), row["_end"] - row["_n"]).otherwise(before)
    copies = df.where(tied).select("*", key.alias("_key"), before.alias("_start"), F.xxhash64(*df.columns).alias("_hash"),
                                   F.monotonically_increasing_id().alias("_row"))
    copies = running_total(copies, ["_key"], [F.col("_hash"), F.col("_row")], name="_copy")
    by_place = label([F.col("_start") + F.col("_copy") <= p for p in last])
    return df.where(~tied).withColumn(name, by_key).unionByName(copies.select(*df.columns, by_place.alias(name)))
