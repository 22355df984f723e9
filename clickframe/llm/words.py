"""Vectorised word and shingle hashing over Arrow string batches.

A word is a maximal run of ASCII letters, digits, underscores and non-ASCII
bytes of the UTF-8 text. Everything works on whole texts; batches are only cut
between texts, so that temporary arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = True
_POWERS = np.random.default_rng(20).integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``size`` bytes of text (one longer text stands alone)."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    part = (offsets[1:] - 1 - offsets[0]) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets into them; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) ^ (h >> np.uint64(17))


def word_hashes(column: pa.Array, heads: tuple[int, ...] = (), letters: np.ndarray = _WORD,
                fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """64-bit hashes of all words, the row offsets into them and hashes of the words' first bytes, for each length.

    ``letters`` says for each byte whether it belongs to words; ``fold`` gives the byte that a byte counts as.
    """
    data, offsets = text_bytes(column)
    base, end = int(offsets[0]), int(offsets[-1])
    data, offsets = data[base:end], offsets - base
    data = data if fold is None else fold[data]
    if not len(data):
        none = np.zeros(0, np.uint64)
        return none, np.zeros(len(offsets), np.int64), [none for _ in heads]
    inside = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return none, rows, [none for _ in heads]
    data, inside = data[starts[0]:], inside[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    values = _POWERS[place & 1023] * (data.astype(np.uint64) + np.uint64(1))
    values[~inside] = 0
    words = mix(np.add.reduceat(values, starts))
    starting = []
    for head in sorted(heads, reverse=True):
        values[place >= head] = 0
        starting.insert(0, mix(np.add.reduceat(values, starts) + np.uint64(head)))
    return words, rows, starting


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's sorted distinct hashes of ``width`` neighbouring words, and the row offsets into them.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    words, rows, _ = word_hashes(column)
    n = np.diff(rows)
    owner = np.repeat(np.arange(len(n)), n)
    last = np.repeat(rows[1:], n)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        step = at + k
        ok = step < last
        part = words[np.minimum(step, len(words) - 1)] if len(words) else words
        total = total * np.uint64(0x100000001B3) + np.where(ok, part, np.uint64(0))
    keep = (at + width <= last) | ((at == rows[owner]) & (n[owner] < width))
    total, owner = mix(total[keep]), owner[keep]
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    total, owner = total[fresh], owner[fresh]
    return total, np.searchsorted(owner, np.arange(len(n) + 1))
