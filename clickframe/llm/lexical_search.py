"""Ranked lexical search with bit-sliced Bloom signatures.

One pass over the documents writes an index by blocks. In a block, slice b is a bitmap over its documents that tells
which of them have bit b in their signature; a term is in a document at most where all of its slices have a bit. Sums of
such bitmaps, weighted by what a term is worth at most, bound every document's score from above. Documents whose bound
lies below the best found so far are left out, and all others are scored exactly from their term counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickframe.llm.words import mix, slices, word_hashes
from clickframe.session import reliable_checkpoint

BATCH_CHARS = 4_000_000
SIGNATURE_BITS = 2048
_HASHES = 2
# A term has a key of its own for each number of occurrences that a document reaches.
_LEVELS = (1, 2, 4)
_BLOCK_BYTES = 4 << 20

# ASCII letters, digits and every byte of other characters belong to terms; only A-Z are folded.
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass
class Terms:
    """The distinct terms of a batch of items, and how often each item holds each of them."""

    hashes: np.ndarray
    items: list[tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Terms:
        words, rows, _ = word_hashes(pa.array([text for _, text in items], pa.string()), letters=_LETTERS, fold=_FOLD)
        hashes, number = np.unique(words, return_inverse=True)
        return cls(hashes, [(item, *np.unique(number[a:b], return_counts=True))
                            for (item, _), a, b in zip(items, rows[:-1], rows[1:], strict=True)])

    def __post_init__(self):
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.hashes & np.uint64(0xFFFF)] = True
        keys = mix(self.hashes[:, None] + np.arange(1, len(_LEVELS) + 1, dtype=np.uint64))
        self.bits = np.stack([(keys >> np.uint64(20 * k)) % np.uint64(SIGNATURE_BITS) for k in range(_HASHES)], axis=-1).astype(np.int64)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are terms, and the terms' numbers."""
        at = np.flatnonzero(self.maybe[words & np.uint64(0xFFFF)])
        number = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        known = self.hashes[number] == words[at]
        return at[known], number[known]


def index_documents(docs: DataFrame, terms: Terms) -> DataFrame:
    """One row per block of documents: their ids and lengths, bit slices, and the counts of the terms in each document."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=_BLOCK_BYTES):
                words, rows, _ = word_hashes(part.column("text"), letters=_LETTERS, fold=_FOLD)
                at, number = terms.find(words)
                owner = np.searchsorted(rows, at, side="right") - 1
                pairs, counts = np.unique(owner * len(terms.hashes) + number, return_counts=True)
                owner, number = np.divmod(pairs, max(len(terms.hashes), 1))
                signatures = np.zeros((SIGNATURE_BITS, part.num_rows), bool)
                for level, least in enumerate(_LEVELS):
                    often = counts >= least
                    for bit in terms.bits[number[often], level].T:
                        signatures[bit, owner[often]] = True
                columns = [np.diff(rows), np.packbits(signatures, axis=1), np.searchsorted(owner, np.arange(part.num_rows + 1)),
                           number.astype(np.int32), counts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in columns)],
                    ["doc_ids", "lengths", "slices", "starts", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        apply, "doc_ids array<long>, lengths binary, slices binary, starts binary, terms binary, counts binary")


def _collect_counts(index: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each of the items' terms."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for lengths, numbers in zip(batch.column("lengths").to_pylist(), batch.column("terms").to_pylist(), strict=True):
                lengths = np.frombuffer(lengths, np.int64)
                total[:n_terms] += np.bincount(np.frombuffer(numbers, np.int32), minlength=n_terms)
                total[n_terms:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["number", "n"])

    total = np.zeros(n_terms + 2, np.int64)
    for number, n in index.select("lengths", "terms").mapInArrow(apply, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        total[number] = n
    return int(total[-2]), int(total[-1]), total[:n_terms]


class Ranking:
    """Scores the documents of index blocks for every item and keeps the best."""

    def __init__(self, terms: Terms, n_docs: int, n_terms: int, holding: np.ndarray, best: int):
        self.terms, self.n_docs, self.n_terms, self.best = terms, n_docs, n_terms, best
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in terms.items]

    @staticmethod
    def share(counts: np.ndarray | int, norm: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight; it rises with the term's count and stays below 1,000,000."""
        return (1_000_000_000 * counts) // (1000 * counts + 12 * norm)

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, signatures: np.ndarray, starts: np.ndarray, numbers: np.ndarray,
            counts: np.ndarray) -> None:
        norm = 75 + 25 * lengths * self.n_docs // max(self.n_terms, 1)
        most = [*(self.share(level - 1, norm) for level in _LEVELS[1:]), np.full_like(norm, 1_000_000)]
        steps = np.diff([np.zeros_like(norm), *most], axis=0)
        for i, (_, own, times) in enumerate(self.terms.items):
            weights = self.weights[own] * times
            bound = np.zeros(len(doc_ids), np.int64)
            for level, step in enumerate(steps):
                bits = self.terms.bits[own, level]
                present = signatures[bits[:, 0]]
                for k in range(1, _HASHES):
                    present &= signatures[bits[:, k]]
                present = np.unpackbits(present, axis=1, count=len(doc_ids))
                bound += (weights.astype(np.float64) @ present).astype(np.int64) * step
            scores, ids = self.found[i]
            rows = np.flatnonzero(bound >= (scores[-1] if len(scores) == self.best else 1))
            if len(rows):
                worth = np.zeros(len(self.weights), np.int64)
                worth[own] = weights
                self._keep(i, self._score(worth, rows, norm, starts, numbers, counts), doc_ids[rows])

    def _score(self, worth: np.ndarray, rows: np.ndarray, norm: np.ndarray, starts: np.ndarray, numbers: np.ndarray,
               counts: np.ndarray) -> np.ndarray:
        """Exact scores of some documents of a block."""
        sizes = starts[rows + 1] - starts[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts[rows] - ends + sizes, sizes)
        parts = worth[numbers[at]] * self.share(counts[at], np.repeat(norm[rows], sizes))
        return np.diff(np.concatenate([[0], np.cumsum(parts)])[np.concatenate([[0], ends])])

    def _keep(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(x) for x in zip(self.found[i], (scores[scores > 0], ids[scores > 0]), strict=True))
        order = np.lexsort((ids, -scores))[:self.best]
        self.found[i] = scores[order], ids[order]

    def rows(self) -> pa.RecordBatch:
        items = [np.full(len(ids), i) for i, (_, ids) in enumerate(self.found)]
        scores, ids = zip(*self.found, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (items, ids, scores)],
                                          ["item", "doc_id", "score"])


def search_documents(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """For every item (item_id, text) the ``best`` documents by the weight of shared terms: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, told apart by 64-bit hashes. Only scores above 0 count;
    equal scores go by ascending doc_id. Items are read in batches of bounded text, one index each. Items that are null,
    empty or without a match have no rows, and repeated items count once. Null and empty documents never match; every
    row of a repeated document is ranked. A document without an id is returned as -1.
    """
    found, batch, size = [], [], 0
    for item in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        batch.append((item.item_id, item.text))
        size += len(item.text)
        if size >= BATCH_CHARS:
            found.append(_search(docs, batch, best))
            batch, size = [], 0
    if batch or not found:
        found.append(_search(docs, batch, best))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def _search(docs: DataFrame, items: list[tuple[int, str]], best: int) -> DataFrame:
    schema = "item_id long, rank int, doc_id long, score long"
    terms = Terms.of(items)
    if not len(terms.hashes):
        return docs.sparkSession.createDataFrame([], schema)
    index = reliable_checkpoint(index_documents(docs, terms))
    counted = _collect_counts(index, len(terms.hashes))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(terms, *counted, best)
        for batch in batches:
            for block in batch.to_pylist():
                doc_ids = np.array([-1 if i is None else i for i in block["doc_ids"]], np.int64)
                lengths, starts, counts = (np.frombuffer(block[c], np.int64) for c in ("lengths", "starts", "counts"))
                signatures = np.frombuffer(block["slices"], np.uint8).reshape(SIGNATURE_BITS, -1)
                ranking.add(doc_ids, lengths, signatures, starts, np.frombuffer(block["terms"], np.int32), counts)
        yield ranking.rows()

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = (index.mapInArrow(apply, "item long, doc_id long, score long")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    names = docs.sparkSession.createDataFrame(list(enumerate(item for item, _ in items)), "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
