"""Mixing sources to target weights by subset-sum budget fitting.

A source's target is met by taking all its documents a whole number of times and, for the rest of the budget, a subset
that is fitted on the number of documents of each exact length: an even share of every length first, then a bounded
knapsack for what remains. Which documents of a length are taken is drawn by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.tables import ranks
from clickframe.session import reliable_checkpoint

KNAPSACK_WORDS = 1 << 16
MOST_REPEATS = 3


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``most`` times its size, the excess is shared again."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = float(sum(sizes))
    while open_:
        whole = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / whole >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / whole
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their total length comes as near to ``budget`` as found."""
    total = int((lengths * counts).sum())
    take = np.minimum(counts, (counts * (budget / max(total, 1))).astype(np.int64))
    left = int(budget - (lengths * take).sum())
    for i in np.argsort(-lengths):
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - take[i]), left // int(lengths[i]))
        take[i] += more
        left -= more * int(lengths[i])
    # Bounded knapsack: sums up to twice the rest, so that the nearest sum may lie above it.
    room = 2 * left
    reached, last, parts = np.zeros(room + 1, bool), np.full(room + 1, -1), []
    reached[0] = True
    for i in np.argsort(lengths):
        rest, step = int(min(counts[i] - take[i], room // lengths[i])), 1
        while rest > 0 and not reached[left]:
            n = min(step, rest)
            weight = n * int(lengths[i])
            fresh = reached[:-weight] & ~reached[weight:]
            last[weight:][fresh] = len(parts)
            reached[weight:] |= fresh
            parts.append((i, n, weight))
            rest, step = rest - n, step * 2
    sums = np.flatnonzero(reached)
    best = int(sums[np.argmin(np.abs(sums - left))])
    while best:
        i, n, weight = parts[last[best]]
        take[i] += n
        best -= weight
    return take


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Decide how often each document goes into a mix whose sources have target weights.

    Sources in code point order (null last) get ``weights`` in turn. Sizes are words separated by white space. Returns
    one row per input row: doc_id, size, source_size, target, taken (its size times the number of times it is taken).
    Texts without words are never taken. The choice depends on ids, sizes and the seed only.
    """
    rows = reliable_checkpoint(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")))
    sizes = sorted(((r.key, r.size) for r in rows.groupBy("key").agg(F.sum("size").alias("size")).collect()),
                   key=lambda x: (x[0] == "", x[0]))
    targets = share_targets([n for _, n in sizes], [weights[i % len(weights)] for i in range(len(sizes))])
    plan = []
    for (key, size), target in zip(sizes, targets, strict=True):
        whole = min(int(target // size), MOST_REPEATS) if size else 0
        plan.append((key, size, target, whole, round(target - whole * size)))
    plan = rows.sparkSession.createDataFrame(plan, "key string, source_size long, target double, whole long, rest long")

    def fit(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("size")
        picks = fit_budget(table["size"].to_numpy(), table["documents"].to_numpy(), int(table["rest"].iloc[0]))
        return pd.DataFrame({"key": key[0], "size": table["size"], "picks": picks})

    lengths = rows.where("size > 0").groupBy("key", "size").agg(F.count(F.lit(1)).alias("documents"))
    picks = lengths.join(plan.select("key", "rest"), "key").groupBy("key").applyInPandas(
        fit, "key string, size long, picks long")
    drawn = ranks(rows, ["key", "size"], [F.col("doc_id")], seed).join(picks, ["key", "size"], "left").join(plan, "key")
    times = F.when(F.col("size") > 0, F.col("whole") + (F.col("rank") < F.col("picks")).cast("long")).otherwise(0)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))
