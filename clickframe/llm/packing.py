"""Packing token pieces into sequences by linear grouping.

The plan is made on the number of pieces of each length, at most one row per token of a sequence, so it doesn't grow
with the corpus. Large lengths are put into groups of equally many pieces and rounded up to the group's largest; for
these few sizes the best configurations are found by column generation. Actual pieces then take the places of their
group, and all other pieces go where they fit best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.tables import ranks
from clickframe.llm.tokens import WORD_TOKENIZER, WordTokenizer, tokenizer_file
from clickframe.llm.words import slices
from clickframe.session import reliable_checkpoint

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
_GROUPS = 48
_LARGE = 8
# More text at once means fewer look-ups of the same word.
_SLICE_BYTES = 8 << 20


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts, end each with id 1 and cut only those above ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length and ids_crc32 (of little-endian 32-bit ids).
    """
    end = END_OF_TEXT.to_bytes(4, "little")

    def apply(batches):
        encoder = WordTokenizer.of(tokenizer)
        for batch in batches:
            for part in slices(batch, size=_SLICE_BYTES):
                rows = [(i, k, at // 4, len(ids := text[at:at + 4 * capacity]) // 4, zlib.crc32(ids))
                        for i, text in enumerate(bytes(x) + end for x in encoder.encode(part.column("text")))
                        for k, at in enumerate(range(0, len(text), 4 * capacity))]
                row, piece, start, length, crc = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])
        # Python workers go on to other jobs, which need the memory.
        encoder.known.clear()
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        apply, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   seed: int = 3) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns the columns of ``cut_pieces`` and sequence_id and offset. Null and empty texts hold just the end id;
    repeated rows are packed as often as they occur.
    """
    pieces = reliable_checkpoint(cut_pieces(docs, tokenizer or tokenizer_file(WORD_TOKENIZER), capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    lengths, firsts, _, sequences, offsets = plan_sequences(counts, capacity)
    keys = (lengths << 40) + firsts

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 40) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = ranks(pieces, ["length"], [F.col(c) for c in ("doc_id", "piece", "start", "ids_crc32")], seed)
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def plan_sequences(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Plan where the pieces go, from the number of pieces of each length.

    Returns runs sorted by length and first rank: length, first rank, number of pieces, first sequence, offset. The
    pieces of a run go into as many consecutive sequences, all at the same offset.
    """
    left, used = counts.copy(), np.zeros_like(counts)
    runs, free = [], _Free()
    sequences = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, int(used[length]), n, sequence, offset))
        used[length] += n
        left[length] -= n

    for pattern, times, groups in _configurations(left, capacity):
        places = [(sequences, times, 0)]
        sequences += times
        for group in pattern:
            filled = []
            for first, n, offset in places:
                while n:
                    length = groups[group][-1]
                    if not left[length]:
                        groups[group].pop()
                        continue
                    m = min(n, int(left[length]))
                    put(length, m, first, offset)
                    filled.append((first, m, offset + length))
                    first, n = first + m, n - m
            places = filled
        for first, n, offset in places:
            free.add(capacity - offset, first, n)

    for length in range(capacity, 0, -1):
        while left[length]:
            room = free.best(length)
            if room is None:
                n = -(-int(left[length]) // (capacity // length))
                free.add(capacity, sequences, n)
                sequences += n
                continue
            first, n = free.take(room, int(left[length]))
            put(length, n, first, capacity - room)
            free.add(room - length, first, n)
    runs.sort()
    return tuple(np.array(runs, np.int64).reshape(-1, 5).T)


class _Free:
    """Runs of sequences by the room that is left in them."""

    def __init__(self):
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, n: int) -> None:
        if room and n:
            if room not in self.runs:
                insort(self.rooms, room)
                self.runs[room] = []
            self.runs[room].append((first, n))

    def best(self, length: int) -> int | None:
        at = bisect_left(self.rooms, length)
        return self.rooms[at] if at < len(self.rooms) else None

    def take(self, room: int, most: int) -> tuple[int, int]:
        first, n = self.runs[room].pop()
        if n > most:
            self.runs[room].append((first + most, n - most))
        if not self.runs[room]:
            del self.runs[room]
            self.rooms.pop(bisect_left(self.rooms, room))
        return first, min(n, most)


def _configurations(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int, list[list[int]]]]:
    """Configurations of rounded large lengths: groups side by side, how often, and each group's lengths, ascending."""
    large = np.arange(capacity // _LARGE + 1, capacity + 1)
    large = large[counts[large] > 0]
    if not len(large):
        return []
    below = np.cumsum(counts[large]) - counts[large]
    _, group = np.unique(below * _GROUPS // counts[large].sum(), return_inverse=True)
    groups = [large[group == g].tolist() for g in range(group.max() + 1)]
    sizes, need = [g[-1] for g in groups], np.array([counts[g].sum() for g in groups], float)

    basis = np.diag([float(capacity // size) for size in sizes])
    times = np.linalg.solve(basis, need)
    for _ in range(100 * len(sizes)):
        value, pattern = _best_pattern(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if value <= 1 + 1e-7:
            break
        column = np.bincount(pattern, minlength=len(sizes)).astype(float)
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
        times = np.maximum(np.linalg.solve(basis, need), 0)
    found = []
    for column, n in zip(basis.T, np.floor(times + 1e-6).astype(int), strict=True):
        if n:
            found.append(([g for g in range(len(sizes)) for _ in range(int(column[g]))][::-1], int(n), groups))
    return found


def _best_pattern(sizes: list[int], values: np.ndarray, capacity: int) -> tuple[float, list[int]]:
    """The sizes that fit into ``capacity`` together and are worth most; each may be used again."""
    best, choices = np.zeros(capacity + 1), []
    while True:
        more, choice = best.copy(), np.full(capacity + 1, -1)
        for g, size in enumerate(sizes):
            worth = best[:-size] + values[g]
            better = worth > more[size:] + 1e-12
            more[size:][better] = worth[better]
            choice[size:][better] = g
        if (choice < 0).all():
            break
        choices.append(choice)
        best = more
    room, pattern = capacity, []
    for choice in reversed(choices):
        if choice[room] >= 0:
            pattern.append(int(choice[room]))
            room -= sizes[choice[room]]
    return float(best[capacity]), pattern
