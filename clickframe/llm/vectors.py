"""Approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors have a codebook of their own; a vector's cell is its pair of centroids. A query visits the
cells in the order of the summed nearness of their centroids, taken from a heap, until they hold a share of all
vectors, and ranks everything in them by the exact product. The share is set on a sample, by comparison with an
exhaustive search, so that the wanted recall is reached.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickframe.llm.tables import bounded_sample

SAMPLE_ROWS = 10_000
CENTROIDS = 32
BLOCK_ROWS = 20_000


@dataclass
class MultiIndex:
    """Codebooks of both halves, the share of vectors in every cell, and the share that a query visits."""

    halves: list[np.ndarray]
    shares: np.ndarray
    visited: float = 1.0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Centroid numbers of both halves, one row per vector."""
        return np.stack([_nearest(part, book) for part, book in zip(self._split(vectors), self.halves, strict=True)], axis=1)

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.halves[0].shape[1]], vectors[:, self.halves[0].shape[1]:]

    def visit(self, vector: np.ndarray, share: float) -> list[tuple[int, int]]:
        """Cells in falling order of the summed products with their centroids, until they hold ``share``."""
        near = [book @ part[0] for part, book in zip(self._split(vector[None]), self.halves, strict=True)]
        order = [np.argsort(-x) for x in near]
        first, second = (np.sort(-x) for x in near)
        heap, found, held = [(first[0] + second[0], 0, 0)], [], 0.0
        while heap and held < share:
            _, i, j = heappop(heap)
            found.append((int(order[0][i]), int(order[1][j])))
            held += self.shares[found[-1]]
            if j + 1 < len(second):
                heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        return found


def _nearest(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (vectors @ book.T - (book * book).sum(axis=1) / 2).argmax(axis=1)


def _codebook(vectors: np.ndarray, size: int, draw: np.random.Generator) -> np.ndarray:
    vectors = np.unique(vectors, axis=0)
    book = vectors[draw.permutation(len(vectors))[:size]].copy()
    for _ in range(12):
        own = _nearest(vectors, book)
        for k in np.unique(own):
            book[k] = vectors[own == k].mean(axis=0)
    return book


def fit_index(sample: np.ndarray, recall: float, nearest: int, seed: int = 6) -> MultiIndex:
    """Codebooks from sampled vectors, and the share of cells to visit for the wanted recall among the sample."""
    draw = np.random.default_rng(seed)
    middle = (sample.shape[1] + 1) // 2
    index = MultiIndex([_codebook(half, CENTROIDS, draw) for half in (sample[:, :middle], sample[:, middle:])],
                       np.zeros((CENTROIDS, CENTROIDS)))
    cells = index.cells(sample)
    np.add.at(index.shares, tuple(cells.T), 1 / len(sample))
    needed = []
    for vector in sample[draw.permutation(len(sample))[:200]]:
        order = index.visit(vector, 2.0)
        held = np.zeros_like(index.shares)
        held[tuple(np.array(order).T)] = np.cumsum([index.shares[cell] for cell in order])
        best = np.argsort(-(sample @ vector), kind="stable")[1:nearest + 1]
        needed.extend(held[tuple(cells[best].T)])
    index.visited = float(np.quantile(needed, recall)) if needed else 1.0
    return index


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and one that isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(table: DataFrame, queries: DataFrame, nearest: int = 20, recall: float = 0.95) -> DataFrame:
    """For every query the ``nearest`` other rows by inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding. Unusable vectors, and those whose length isn't the sample's most common
    one, take no part. Ties go to the smaller vec_id; a query's own id is never its neighbour.
    """
    table = table.select("vec_id", "embedding").where(usable(F.col("embedding")))
    sample = sorted(map(tuple, bounded_sample(table, F.col("vec_id"), SAMPLE_ROWS).collect()))
    out = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return table.sparkSession.createDataFrame([], out)
    lengths = [len(row[1]) for row in sample]
    width = max(set(lengths), key=lengths.count)
    index = fit_index(np.array([row[1] for row in sample if len(row[1]) == width], np.float64), recall, nearest)

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells.T.astype(np.int32))],
                                                 [*batch.schema.names, "first", "second"])

    def ask(batches):
        for batch in batches:
            wanted: dict[tuple[int, int], list[int]] = {}
            for i, vector in enumerate(_matrix(batch.column("embedding")) if batch.num_rows else []):
                for first, second in index.visit(vector, index.visited):
                    wanted.setdefault((i, first), []).append(second)
            rows = pa.array([i for i, _ in wanted], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in ("vec_id", "embedding")),
                 pa.array([first for _, first in wanted], pa.int32()),
                 pa.array(list(wanted.values()), pa.list_(pa.int32()))], ["vec_id", "embedding", "first", "cells"])

    kind = table.schema["embedding"].dataType.simpleString()
    table = table.where(F.size("embedding") == width)
    queries = queries.select("vec_id", "embedding").where(usable(F.col("embedding")) & (F.size("embedding") == width))
    entries = table.mapInArrow(file, f"vec_id long, embedding {kind}, first int, second int")
    asked = queries.mapInArrow(ask, f"vec_id long, embedding {kind}, first int, cells array<int>")
    # Blocks: a first centroid's vectors are dealt out in parts, and so are the queries; every pair of parts meets once.
    blocks = max(1, -(-table.count() // (BLOCK_ROWS * CENTROIDS // 4)))
    rounds = max(1, -(-queries.count() // BLOCK_ROWS))
    part, turn = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(rounds))
    entries = entries.withColumn("part", part.cast("int")).withColumn("turn", F.explode(_numbers(rounds)))
    asked = asked.withColumn("turn", turn.cast("int")).withColumn("part", F.explode(_numbers(blocks)))
    keys = ["first", "part", "turn"]
    found = entries.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _rank_cell(nearest), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n - 1))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _rank_cell(nearest: int):
    """Exact products of queries and the vectors in the cells they visit; each query's best are returned."""
    def apply(entries: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        ids = entries["vec_id"].to_numpy()
        if len(ids) and asked.num_rows:
            vectors, questions = _matrix(entries["embedding"]), _matrix(asked["embedding"])
            second, cells = entries["second"].to_numpy(), asked["cells"].to_pylist()
            for i, query in enumerate(asked["vec_id"].to_numpy()):
                rows = np.flatnonzero(np.isin(second, cells[i]) & (ids != query))
                if not len(rows):
                    continue
                score = (vectors[rows] * questions[i]).sum(axis=1)
                if len(rows) > nearest:
                    close = score >= np.partition(score, -nearest)[-nearest]
                    rows, score = rows[close], score[close]
                best = np.lexsort((ids[rows], -score))[:nearest]
                found.append((np.full(len(best), query), ids[rows[best]], score[best]))
        return pa.table([np.concatenate(parts) for parts in zip(*found, strict=True)], ["query_id", "vec_id", "score"])
    return apply
