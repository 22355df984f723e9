"""Hard negatives of labelled vectors by exact integer products.

Anchors and candidates meet in tiles of whole numbers, which are multiplied by Strassen's recursion: seven products of
half the size in place of eight. Each tile keeps a small heap for every anchor, and heaps merge by keeping their best.
A first pass finds each anchor's nearest rows of its own label, a second the rows of other labels whose products lie in
a window below each of these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
TASK_ANCHORS = 512
TASK_ROWS = 8192
_TILE_ROWS = 2048
_LEAF = 32
_EXACT = 2.0**53

Heap = list[tuple[int, int]]


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices; odd sizes are filled up with zeros."""
    if min(*a.shape, b.shape[1]) <= _LEAF:
        return _multiply_leaf(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(x, [(0, n % 2) for n in x.shape]) for x in (a, b))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    out = np.zeros((2 * i, 2 * j), np.int64)
    c11, c12, c21, c22 = out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:]
    for left, right, plus, minus in (
            (a11 + a22, b11 + b22, (c11, c22), ()), (a21 + a22, b11, (c21,), (c22,)),
            (a11, b12 - b22, (c12, c22), ()), (a22, b21 - b11, (c11, c21), ()),
            (a11 + a12, b22, (c12,), (c11,)), (a21 - a11, b11 + b12, (c22,), ()),
            (a12 - a22, b21 + b22, (c11,), ())):
        product = multiply(left, right)
        for part in plus:
            part += product
        for part in minus:
            part -= product
    return out[:rows, :columns]


def _multiply_leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In floating point where that is exact, as it is much faster."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _merge(heap: Heap, scores: np.ndarray, ids: np.ndarray, size: int) -> Heap:
    """The heap after the rows with these scores; it holds (-score, id) of the highest scores, ties by smaller id."""
    if len(scores) > size:
        near = scores >= np.partition(scores, -size)[-size]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:size]
    return nsmallest(size, [*heap, *zip((-scores[order]).tolist(), ids[order].tolist(), strict=True)])


def _tiles(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The rows' ids, labels and products with every anchor, tile by tile; shorter vectors count as filled up with zeros."""
    if not (rows.num_rows and anchors.num_rows):
        return
    a, b = _whole(anchors["embedding"]), _whole(rows["embedding"])
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, [(0, 0), (0, width - x.shape[1])]) for x in (a, b))
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for i in range(0, len(ids), _TILE_ROWS):
        part = slice(i, i + _TILE_ROWS)
        yield ids[part], labels[part], multiply(a, b[part].T)


def _whole(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = np.floor(SCALE * lists.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    out = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _in_tiles(rows: DataFrame, anchors: DataFrame, parts: int, turns: int, task: Callable[[pa.Table, pa.Table], pa.Table],
              out: str) -> DataFrame:
    """Let every anchor meet every row once, in tasks that take one of ``parts`` of the rows and ``turns`` of the anchors."""
    own: Callable[[int], Column] = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of: Callable[[int], Column] = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("part", own(parts)).withColumn("turn", all_of(turns))
    anchors = anchors.toDF(*anchors.columns).withColumn("turn", own(turns)).withColumn("part", all_of(parts))
    return rows.groupBy("part", "turn").cogroup(anchors.groupBy("part", "turn")).applyInArrow(task, out)


def _ranked(found: DataFrame, keys: list[str], row: str, size: int) -> DataFrame:
    """Merge the tiles' heaps: the best ``size`` rows of each key with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a window.

    ``rows`` has vec_id, label and embedding, whose components are multiplied by 256 and rounded down. A negative's
    product with the anchor lies between ``low`` and ``high`` percent of the positive's. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score; higher products come first, ties by smaller vec_id.

    Rows with a null label, a null vector or a null or non-finite component take no part. Of rows that share a vec_id
    one takes part. An anchor without positives, or without rows in the window, has no rows in the result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    anchors = rows.where(is_anchor)
    sizes = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    parts, turns = (max(1, -(-n // most)) for n, most in zip(sizes, (TASK_ROWS, TASK_ANCHORS), strict=True))

    def find_positives(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        heaps: list[Heap] = [[] for _ in range(asked.num_rows)]
        anchors, own = asked["vec_id"].to_pylist(), asked["label"].to_pylist()
        for ids, labels, products in _tiles(candidates, asked):
            for i, scores in enumerate(products):
                same = (labels == own[i]) & (ids != anchors[i])
                heaps[i] = _merge(heaps[i], scores[same], ids[same], positives)
        return _table([(anchor, row, -score) for anchor, heap in zip(anchors, heaps, strict=True) for score, row in heap],
                      ["anchor_id", "positive_id", "score"])

    def find_negatives(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        own, near = asked["label"].to_pylist(), asked["near"].to_pylist()
        heaps: list[list[Heap]] = [[[] for _ in rows] for rows in near]
        for ids, labels, products in _tiles(candidates, asked):
            for i, scores in enumerate(products):
                others = labels != own[i]
                scores, rows = scores[others], ids[others]
                for k, positive in enumerate(near[i]):
                    inside = (low * positive["score"] <= 100 * scores) & (100 * scores <= high * positive["score"])
                    heaps[i][k] = _merge(heaps[i][k], scores[inside], rows[inside], negatives)
        return _table([(anchor, positive["positive_id"], positive["score"], row, -score)
                       for anchor, rows, windows in zip(asked["vec_id"].to_pylist(), near, heaps, strict=True)
                       for positive, heap in zip(rows, windows, strict=True) for score, row in heap],
                      ["anchor_id", "positive_id", "positive_score", "negative_id", "score"])

    near = _ranked(_in_tiles(rows, anchors, parts, turns, find_positives, "anchor_id long, positive_id long, score long"),
                   ["anchor_id"], "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("near"))
    asked = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _in_tiles(rows, asked, parts, turns, find_negatives,
                      "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)
