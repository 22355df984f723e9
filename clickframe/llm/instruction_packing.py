"""Packing examples into training sequences under several limits at once.

An example is a vector of its tokens, its one segment and its loss-bearing tokens. The open sequence takes the example
whose direction has the largest dot product with the room that is left in it, so that short and long examples mix in
the measure in which segments and tokens are left. When no example fits whole, one is cut to fill the rest.

Every task packs the examples of its own partition as they come, in one pass and without a shuffle. It holds one batch
and one open sequence; a task that runs again gives the same sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.tokens import BYTE_TOKENIZER, ByteTokenizer, tokenizer_file
from clickframe.llm.words import slices

END_OF_TEXT = (1).to_bytes(4, "little")
_CHOICE = 1024
_COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
            "sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss: int = 2048


@dataclass(frozen=True)
class Example:
    """Token ids as little-endian 32-bit numbers; the first ``prompt`` of them bear no loss."""

    doc_id: int | None
    ids: bytes
    prompt: int = 0

    def __len__(self) -> int:
        return len(self.ids) // 4

    def loss(self, start: int, end: int) -> int:
        return end - min(max(start, self.prompt), end)


Piece = tuple[Example, int, int]


class SequencePacker:
    """Places examples in numbered sequences, keeping the last one open for more."""

    def __init__(self, limits: Limits, first: int = 0):
        self.limits, self.number = limits, first
        self.rows: list[tuple] = []
        self._open()

    def _open(self) -> None:
        self.pieces: list[Piece] = []
        self.tokens, self.segments, self.loss = self.limits.tokens, self.limits.segments, self.limits.loss

    def _write(self, pieces: Sequence[Piece]) -> None:
        offset = 0
        for example, start, end in pieces:
            crc = zlib.crc32(memoryview(example.ids)[4 * start:4 * end])
            self.rows.append((example.doc_id, start, end - start, crc, len(example), example.loss(start, end), self.number, offset))
            offset += end - start
        self.number += 1

    def _close(self) -> None:
        self._write(self.pieces)
        self._open()

    def _put(self, example: Example, start: int, end: int) -> None:
        self.pieces.append((example, start, end))
        self.tokens -= end - start
        self.segments -= 1
        self.loss -= example.loss(start, end)
        if not (self.tokens and self.segments):
            self._close()

    def _reach(self, example: Example, start: int, tokens: int, loss: int) -> int:
        """Where a piece from ``start`` ends at the latest under both limits."""
        return min(len(example), start + tokens, max(start, example.prompt) + loss)

    def add(self, examples: Sequence[Example]) -> None:
        """Place all examples; those above a limit first fill sequences of their own."""
        starts = []
        for example in examples:
            start = 0
            while (end := self._reach(example, start, self.limits.tokens, self.limits.loss)) < len(example):
                self._write([(example, start, end)])
                start = end
            starts.append(start)
        whole = np.array([self.limits.tokens, self.limits.segments, self.limits.loss], float)
        size = np.array([(len(x) - start, 1, x.loss(start, len(x))) for x, start in zip(examples, starts, strict=True)], float)
        unit = size / whole
        unit /= np.linalg.norm(unit, axis=1, keepdims=True) * whole
        left = len(examples)
        while left:
            match = unit @ (self.tokens, self.segments, self.loss)
            match[(size[:, 0] > self.tokens) | (size[:, 2] > self.loss)] = -1
            best = int(match.argmax())
            if match[best] >= 0:
                self._put(examples[best], starts[best], len(examples[best]))
                size[best] = np.inf
                left -= 1
                continue
            best = int(np.where(np.isinf(size[:, 0]), -1, size[:, 0]).argmax())
            example, start = examples[best], starts[best]
            end = self._reach(example, start, self.tokens, self.loss)
            if end == start:
                self._close()
                continue
            starts[best] = end
            size[best] = len(example) - end, 1, example.loss(end, len(example))
            self._put(example, start, end)

    def finish(self) -> None:
        """Write the open sequence in parts whose lengths are powers of two, which need no padding."""
        pieces, total = self.pieces[::-1], self.limits.tokens - self.tokens
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            part = []
            while room:
                example, start, end = pieces.pop()
                cut = min(end, start + room)
                part.append((example, start, cut))
                room -= cut - start
                if cut < end:
                    pieces.append((example, cut, end))
            self._write(part)
        self._open()

    def take(self) -> pa.RecordBatch:
        """The rows written since the last call."""
        columns = list(zip(*self.rows, strict=True)) or [()] * 8
        self.rows = []
        names = [column.split()[0] for column in _COLUMNS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def pack_examples(rows: DataFrame, prompt: str | None = None, limits: Limits = Limits(),
                  tokenizer: str | None = None) -> DataFrame:
    """Pack the tokens of every row's ``text``, ended by id 1, into sequences within ``limits``.

    ``prompt`` names a column of text that comes before ``text`` and bears no loss. Returns one row per piece: doc_id,
    start (the example's ids before it), length, ids_crc32 (of little-endian 32-bit ids), doc_tokens, loss_tokens,
    sequence_id and offset. Null and empty texts hold just the end id. Repeated rows and null doc_ids are packed as
    often as they occur; an empty table gives no rows.
    """
    path = tokenizer or tokenizer_file(BYTE_TOKENIZER)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteTokenizer.of(path)
        packer = SequencePacker(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch):
                texts = encoder.encode(part.column("text"))
                prompts = encoder.encode(part.column("prompt")) if prompt else [b""] * len(texts)
                examples = [Example(doc_id, b"".join((before, text, END_OF_TEXT)), len(before) // 4)
                            for doc_id, before, text in zip(part.column("doc_id").to_pylist(), prompts, texts, strict=True)]
                for i in range(0, len(examples), _CHOICE):
                    packer.add(examples[i:i + _CHOICE])
                yield packer.take()
        packer.finish()
        yield packer.take()

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    return rows.select(*columns, *([F.col(prompt).cast("string").alias("prompt")] if prompt else [])).mapInArrow(apply, _COLUMNS)
