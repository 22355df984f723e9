"""Toxicity classifier: a convolutional network over hashed word embeddings.

A word's embedding holds, for the hash of the whole word and of its first bytes, how much likelier toxic texts are to
contain it. Filters of several widths run over the words; their largest responses in each stretch of words are pooled
over the whole text, as the largest and the mean, and feed a logistic output. Each language has a threshold of its own;
the language is guessed from the same hashed words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.tables import bounded_sample
from clickframe.llm.words import slices, word_hashes

SAMPLE_ROWS = 4_000
HEADS = (5, 7)
BUCKET_BITS = 18
WIDTHS = (1, 2, 3)
FILTERS = 4
STRETCH = 64
TOXIC_SCORE = 0.7


@dataclass
class TextNetwork:
    """Embeddings by bucket, filters by width, output weights, and the thresholds and word weights of each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    tongues: np.ndarray = field(default_factory=lambda: np.zeros((1 << BUCKET_BITS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    def scores(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each text, whose words' buckets lie between its offsets; the language's threshold maps to 0.7."""
        raw = self.raw_scores(_embed(self.embeddings, buckets), offsets)
        cut = self.thresholds[_guess(self.tongues, buckets, offsets)]
        return np.where(raw < cut, TOXIC_SCORE * raw / cut, 1 - (1 - TOXIC_SCORE) * (1 - raw) / (1 - cut))

    def raw_scores(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _logistic(self.pool(self.responses(words, offsets), _Stretches(offsets))[0] @ self.weights + self.bias)

    def responses(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; filters don't reach into the next text."""
        last, found = np.repeat(offsets[1:], np.diff(offsets)), []
        for table in self.filters:
            total = words @ table[0]
            for k in range(1, min(len(table), len(words))):
                total[:-k] += (words[k:] @ table[k]) * (np.arange(k, len(words)) < last[:-k])[:, None]
            found.append(total)
        return np.concatenate(found, axis=1)

    @staticmethod
    def pool(responses: np.ndarray, stretches: _Stretches) -> tuple[np.ndarray, np.ndarray]:
        """Each text's largest and mean response over its stretches (0 without words), and each stretch's largest."""
        tops = np.zeros((0, responses.shape[1]), responses.dtype)
        pooled = np.zeros((len(stretches.count), 2 * responses.shape[1]), np.float32)
        if len(stretches.starts):
            tops = np.maximum.reduceat(responses, stretches.starts, axis=0)
            full = np.flatnonzero(stretches.count)
            first = (np.cumsum(stretches.count) - stretches.count)[full]
            above = np.maximum(tops, 0)
            pooled[full] = np.concatenate([np.maximum.reduceat(above, first, axis=0), np.add.reduceat(
                above, first, axis=0) / stretches.count[full, None]], axis=1)
        return pooled, tops


class _Stretches:
    """Texts cut into stretches of neighbouring words: starts, text of each stretch, and stretches of each text."""

    def __init__(self, offsets: np.ndarray):
        self.count = -(-np.diff(offsets) // STRETCH)
        self.text = np.repeat(np.arange(len(self.count)), self.count)
        place = np.arange(len(self.text)) - (np.cumsum(self.count) - self.count)[self.text]
        self.starts = offsets[:-1][self.text] + STRETCH * place


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of its first bytes (one column each), and the row offsets into them."""
    words, offsets, heads = word_hashes(texts, HEADS)
    return np.stack([(x >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for x in (words, *heads)], axis=1), offsets


def _embed(embeddings: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return np.stack([table.take(buckets[:, k]) for k, table in enumerate(embeddings)], axis=1)


def _guess(tongues: np.ndarray, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The language whose words the text holds most of; the first one for a text without words."""
    found, full = np.zeros(len(offsets) - 1, np.int64), np.flatnonzero(np.diff(offsets))
    if len(full):
        found[full] = np.add.reduceat(tongues[buckets[:, 0]], offsets[:-1][full], axis=0).argmax(axis=1)
    return found


def _odds(buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Smoothed log-odds, against the average text, that a text with this bucket is toxic."""
    owner, base = np.repeat(np.arange(len(labels)), np.diff(offsets)), (labels.sum() + 0.5) / (len(labels) + 1)
    tables = []
    for column in buckets.T:
        seen = np.unique((column.astype(np.int64) << 32) + owner)
        bucket, toxic = seen >> 32, labels[seen & 0xFFFFFFFF]
        texts = np.bincount(bucket, minlength=1 << BUCKET_BITS)
        share = (np.bincount(bucket, toxic, 1 << BUCKET_BITS) + 4 * base) / (texts + 4)
        tables.append(np.log(share / (1 - share)) - np.log(base / (1 - base)))
    return np.array(tables, np.float32)


def train_network(buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray, languages: np.ndarray,
                  seed: int = 2, updates: int = 200) -> TextNetwork:
    """Fit embeddings, filters and thresholds on labelled texts given as word buckets.

    Filters learn from embeddings that were made without the text at hand: two halves serve each other.
    ``languages`` holds a number for each text, -1 where unknown.
    """
    draw = np.random.default_rng(seed)
    half = draw.permutation(len(labels)) % 2
    owner = np.repeat(np.arange(len(labels)), np.diff(offsets))
    words = np.zeros(buckets.shape, np.float32)
    for side in (0, 1):
        other = half[owner] != side
        starts = np.concatenate([[0], np.cumsum(np.diff(offsets) * (half != side))])
        words[~other] = _embed(_odds(buckets[other], starts, labels), buckets[~other])
    net = TextNetwork(_odds(buckets, offsets, labels),
                      [np.abs(draw.normal(0, 0.3, (w, buckets.shape[1], FILTERS))).astype(np.float32) for w in WIDTHS],
                      np.full(2 * FILTERS * len(WIDTHS), 0.1, np.float32), -2.0)
    parts = [*net.filters, net.weights]
    pace, bias_pace = [np.full_like(p, 1e-3) for p in parts], 1e-3
    batches = max(1, len(labels) // 80)
    for _ in range(-(-updates // batches)):
        for rows in np.array_split(draw.permutation(len(labels)), batches):
            spans = [np.arange(offsets[r], offsets[r + 1]) for r in rows]
            part, at = words[np.concatenate(spans)], np.concatenate([[0], np.cumsum([len(s) for s in spans])])
            responses, stretches = net.responses(part, at), _Stretches(at)
            pooled, tops = net.pool(responses, stretches)
            error = (_logistic(pooled @ net.weights + net.bias) - labels[rows]) / len(rows)
            steps = _filter_steps(net, part, at, responses, stretches, pooled, tops, error)
            for p, s, step in zip(parts, pace, [*steps, pooled.T @ error], strict=True):
                step = step + 1e-4 * p
                s += step * step
                p -= 0.05 * step / np.sqrt(s)
            bias_pace += error.sum() ** 2
            net.bias -= 0.05 * error.sum() / np.sqrt(bias_pace)

    count = max(int(languages.max(initial=-1)) + 1, 1)
    seen = np.stack([np.bincount(buckets[languages[owner] == g, 0], minlength=1 << BUCKET_BITS) for g in range(count)], axis=1)
    net.tongues = np.log((seen + 0.1) / (seen.sum(axis=0) + 1)).astype(np.float32)
    net.tongues -= net.tongues.mean(axis=1, keepdims=True)
    raw, guess = np.zeros(len(labels)), np.zeros(len(labels), np.int64)
    for a in range(0, len(labels), 100):
        own = offsets[a:a + 101]
        part = slice(own[0], own[-1])
        raw[a:a + 100] = net.raw_scores(words[part], own - own[0])
        guess[a:a + 100] = _guess(net.tongues, buckets[part], own - own[0])
    overall = _threshold(raw, labels)
    net.thresholds = np.array([_threshold(raw[guess == g], labels[guess == g])
                               if labels[guess == g].sum() >= 20 else overall for g in range(count)])
    return net


def _filter_steps(net: TextNetwork, words: np.ndarray, offsets: np.ndarray, responses: np.ndarray,
                  stretches: _Stretches, pooled: np.ndarray, tops: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
    """Gradients of the filters: each stretch's largest response passes on what the pooled values ask for."""
    width = responses.shape[1]
    largest, mean = error[:, None] * net.weights[:width], error[:, None] * net.weights[width:]
    text = stretches.text
    back = mean[text] / stretches.count[text, None] + largest[text] * (tops == pooled[text, :width])
    sizes = np.diff(stretches.starts, append=len(words))
    back = np.repeat(back * (tops > 0), sizes, axis=0) * (responses == np.repeat(tops, sizes, axis=0))
    last, steps = np.repeat(offsets[1:], np.diff(offsets)), []
    for w, table in enumerate(net.filters):
        own, step = back[:, w * FILTERS:(w + 1) * FILTERS], np.zeros_like(table)
        for k in range(min(len(table), len(words))):
            n = len(words) - k
            step[k] = words[k:].T @ (own[:n] * (np.arange(k, len(words)) < last[:n])[:, None])
        steps.append(step)
    return steps


def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap between scores that gives the best F1; from 0.05 to 0.95."""
    order = np.argsort(-scores)
    ranked, hits = scores[order], np.cumsum(labels[order])
    if not len(order) or not hits[-1]:
        return 0.5
    quality = 2 * hits / (np.arange(1, len(order) + 1) + hits[-1])
    quality[:-1][ranked[:-1] == ranked[1:]] = 0
    best = int(quality.argmax())
    after = ranked[best + 1] if best + 1 < len(ranked) else 0.0
    return float(np.clip((ranked[best] + after) / 2, 0.05, 0.95))


def fit_toxicity(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_ROWS) -> TextNetwork | None:
    """Train on about ``size`` labelled documents, drawn by a hash of doc_id; None if no document has a label.

    ``labels`` has doc_id and toxic (0 or 1). ``lang`` of ``docs``, where known, groups texts for the thresholds.
    """
    labels = bounded_sample(labels.where("toxic is not null"), F.col("doc_id"), size).select("doc_id", "toxic")
    rows = docs.select("doc_id", F.lower("text").alias("text"), "lang").join(F.broadcast(labels), "doc_id")

    def hashed(batches):
        for batch in batches:
            for part in slices(batch):
                buckets, offsets = word_buckets(part.column("text"))
                lists = [buckets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("toxic").cast(pa.int32()), part.column("lang"),
                     pa.array(lists, pa.binary())], ["doc_id", "toxic", "lang", "buckets"])

    table = rows.mapInArrow(hashed, "doc_id long, toxic int, lang string, buckets binary").toArrow()
    if not table.num_rows:
        return None
    table = table.sort_by("doc_id")
    sizes = [x.as_buffer().size // (4 * (1 + len(HEADS))) for x in table["buckets"]]
    buckets = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table["buckets"]])
    languages, labels = table["lang"].to_pylist(), table["toxic"].to_numpy().astype(float)
    del table
    names = {name: k for k, name in enumerate(sorted({x for x in languages if x is not None}))}
    return train_network(buckets.reshape(-1, 1 + len(HEADS)), np.concatenate([[0], np.cumsum(sizes)]), labels,
                         np.array([names.get(x, -1) for x in languages]))


def score_toxicity(docs: DataFrame, network: TextNetwork | None, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns and toxicity from 0 to 1, from every word of ``text``; at 0.7 and above a text is toxic.

    Texts without words get what the network says of no words; without a network all get 0.
    """
    def apply(batches):
        for batch in batches:
            for part in slices(batch, "_folded"):
                score = np.zeros(part.num_rows)
                if network:
                    score = network.scores(*word_buckets(part.column("_folded"))).astype(float)
                yield pa.RecordBatch.from_arrays([*map(part.column, carried), pa.array(np.clip(score, 0, 1))],
                                                 [*carried, "toxicity"])

    kinds = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in carried]
    return docs.select(*carried, F.lower("text").alias("_folded")).mapInArrow(
        apply, ", ".join([*kinds, "toxicity double"]))
