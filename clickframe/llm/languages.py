"""Language identification with a convolutional network over bytes.

Filters of several widths run over fixed-length windows of the UTF-8 bytes; the largest response of each filter in a
window feeds a softmax. A text's language has the highest probability averaged over all its windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.tables import bounded_sample
from clickframe.llm.words import slices, text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
SAMPLE_ROWS = 3_000
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``filters[w]``: the response to each byte at each place of a filter, shape (width, 256, filters)."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of every filter in every window, and the places of these responses."""
        pooled = [_slide(table, windows) for table in self.filters]
        return np.concatenate([x.max(axis=0) for x in pooled], axis=1), pooled

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(self.responses(windows)[0], 0) @ self.weights + self.bias)


def _slide(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Responses by place, window and filter."""
    places = windows.T.astype(np.intp)
    steps = len(places) - len(table) + 1
    total = table[0].take(places[:steps], axis=0, mode="clip")
    for k in range(1, len(table)):
        total += table[k].take(places[k:k + steps], axis=0, mode="clip")
    return total


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_network(texts: Sequence[str], languages: Sequence[str], seed: int = 1, epochs: int = 6) -> ByteNetwork:
    """Fit the network on windows of random place and length from labelled texts, by gradient descent."""
    draw = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows, labels = [], []
    for text, language in zip(texts, languages, strict=True):
        raw = text.encode()
        for k in range(4):
            size = WINDOW if k % 2 else int(draw.integers(6, WINDOW))
            at = int(draw.integers(0, max(len(raw) - size, 0) + 1))
            windows.append(raw[at:at + size].ljust(WINDOW, b"\0"))
            labels.append(names.index(language))
    x, y = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW), np.array(labels)
    net = ByteNetwork(names, [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      draw.normal(0, 0.3, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    parts = [*net.filters, net.weights, net.bias]
    pace = [np.full_like(p, 1e-6) for p in parts]
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 64)):
            top, pooled = net.responses(x[rows])
            hidden = np.maximum(top, 0)
            error = _softmax(hidden @ net.weights + net.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (top > 0)
            steps = []
            for w, responses in enumerate(pooled):
                step, at = np.zeros_like(net.filters[w]), responses.argmax(axis=0)
                part = back[:, w * FILTERS:(w + 1) * FILTERS]
                for k in range(len(step)):
                    np.add.at(step[k], (x[rows][np.arange(len(rows))[:, None], at + k], np.arange(FILTERS)), part)
                steps.append(step)
            for p, s, step in zip(parts, pace, [*steps, hidden.T @ error, error.sum(axis=0)], strict=True):
                s += step * step
                p -= 0.05 * step / np.sqrt(s)
    return net


def fit_languages(docs: DataFrame, size: int = SAMPLE_ROWS) -> ByteNetwork | None:
    """Train on about ``size`` rows with text and lang, drawn by a hash of doc_id; None if there are no such rows."""
    rows = bounded_sample(docs.where("lang is not null and text is not null"), F.col("doc_id"), size)
    rows = sorted(map(tuple, rows.select("doc_id", "text", "lang").collect()))
    return train_network([r[1] for r in rows], [r[2] for r in rows]) if rows else None


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (its probability) from every byte of every text.

    ``und`` with score 0 where the text is null or has no letter, or where there was nothing to learn from.
    """
    def apply(batches):
        names = np.array([*(network.languages if network else []), UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, size=1 << 18):
                best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
                if network:
                    shares = _text_shares(part.column("text"), network)
                    known = part.column("letters").to_numpy(zero_copy_only=False) & (shares.sum(axis=1) > 0)
                    best[known], score[known] = shares[known].argmax(axis=1), shares[known].max(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))],
                    ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def _text_shares(texts: pa.Array, network: ByteNetwork) -> np.ndarray:
    """Each text's language probabilities, averaged over its windows by their number of bytes."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), count)
    starts = offsets[owner] + WINDOW * (np.arange(len(owner)) - (np.cumsum(count) - count)[owner])
    lengths = np.minimum(offsets[owner + 1] - starts, WINDOW)
    shares = np.zeros((len(sizes), len(network.languages)))
    for a in range(0, len(owner), 256):
        part = slice(a, a + 256)
        at = starts[part, None] + np.arange(WINDOW)
        windows = np.where(np.arange(WINDOW) < lengths[part, None], data[np.minimum(at, len(data) - 1)], 0)
        np.add.at(shares, owner[part], network.probabilities(windows) * lengths[part, None])
    return shares / np.maximum(sizes, 1)[:, None]
