"""Training of factorization machines and small networks on hashed features.

A row has few of the many features, so a step looks up and changes only their weights. Rows are packed into arrays once and
stay with the executors; each step adds up the gradients of all partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows compared with the weights at once; their arrays fit into a processor's cache.
STEP_ROWS = 2_500

# (weights, features' positions, their values, labels) -> summed loss and gradient
Loss = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def pack_rows(data: DataFrame, features: str, label: str) -> RDD:
    """Persisted blocks (positions, values, labels) of sparse vectors; short rows are filled up with zeros."""
    vector = F.unwrap_udt(features)
    rows = data.select(vector["indices"].alias("at"), vector["values"].alias("x"), F.col(label).alias("y"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = pc.list_value_length(b["at"]).to_numpy()
            used = np.arange(max(sizes, default=0)) < sizes[:, None]
            at, x = np.zeros(used.shape, np.int32), np.zeros(used.shape)
            at[used], x[used] = pc.list_flatten(b["at"]).to_numpy(), pc.list_flatten(b["x"]).to_numpy()
            yield pa.RecordBatch.from_pydict({"at": [at.tobytes()], "x": [x.tobytes()], "y": [b["y"].to_numpy().tobytes()]})

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        y = np.frombuffer(row.y)
        return np.frombuffer(row.at, np.int32).reshape(len(y), -1), np.frombuffer(row.x).reshape(len(y), -1), y

    packed = rows.mapInArrow(pack, "at binary, x binary, y binary").where("length(y) > 0")
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def mean_loss(blocks: RDD, loss: Loss, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Loss and gradient, averaged over all rows."""
    def add(a, b):
        return a[0] + b[0], a[1] + b[1], a[2] + b[2]

    def of_partition(part):
        total = (0.0, np.zeros(len(weights)), 0)
        for at, x, y in part:
            for i in range(0, len(y), STEP_ROWS):
                rows = slice(i, i + STEP_ROWS)
                total = add(total, (*loss(weights, at[rows], x[rows], y[rows]), len(y[rows])))
        yield total

    value, gradient, n = blocks.mapPartitions(of_partition).treeReduce(add)
    return value / n, gradient / n


def _by_feature(at: np.ndarray, parts: Iterator[np.ndarray], width: int) -> np.ndarray:
    """Each part (shaped like ``at``) summed by feature, one column for each part."""
    flat = at.ravel().astype(np.intp, copy=False)
    return np.stack([np.bincount(flat, p.ravel(), width) for p in parts], axis=1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def factor_loss(width: int, factors: int) -> Loss:
    """Log loss of a factorization machine. Weights: for each feature its factors and its linear weight, then the intercept."""
    def loss(w, at, x, y):
        # A row has few features and there are many rows, so sums over features go along whole columns of rows.
        at, x = at.T.astype(np.intp, order="C"), np.ascontiguousarray(x.T)
        parts = [weights[at] * x for weights in np.ascontiguousarray(w[:-1].reshape(width, factors + 1).T)]
        sums = [p.sum(axis=0) for p in parts]
        margin = w[-1] + sums[-1] + sum(s**2 - np.einsum("ij,ij->j", p, p) for s, p in zip(sums[:-1], parts)) / 2
        off = _sigmoid(margin) - y
        pull = x * off
        gradient = _by_feature(at, [*(pull * (s - p) for s, p in zip(sums[:-1], parts)), pull], width)
        return float((np.logaddexp(0, margin) - y * margin).sum()), np.append(gradient, off.sum())

    return loss


def network_loss(width: int, hidden: int) -> Loss:
    """Cross-entropy of a sigmoid layer and a softmax over two classes. Weights: for each layer a row for each input, then its biases."""
    def loss(w, at, x, y):
        first, bias, second, last = np.split(w, np.cumsum([width * hidden, hidden, hidden * 2]))
        table, second = first.reshape(width, hidden), second.reshape(hidden, 2)
        out = _sigmoid(sum((np.take(table, a, axis=0) * v[:, None] for a, v in zip(at.T, x.T)), bias))
        z = out @ second + last
        logs = z - np.logaddexp(z[:, 0], z[:, 1])[:, None]
        truth = np.stack([1 - y, y], axis=1)
        off = np.exp(logs) - truth
        back = off @ second.T * out * (1 - out)
        gradient = _by_feature(at, (x * b[:, None] for b in back.T), width)
        return -float((truth * logs).sum()), np.concatenate([gradient.ravel(), back.sum(axis=0), (out.T @ off).ravel(), off.sum(axis=0)])

    return loss


def adam(f: Callable, w: np.ndarray, steps: int, rate: float, decay: float) -> np.ndarray:
    """Adam steps with decoupled weight decay."""
    mean, square = np.zeros(len(w)), np.zeros(len(w))
    for t in range(1, steps + 1):
        g = f(w)[1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g**2
        w = w - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8) - decay * w
    return w


def lbfgs(f: Callable, w: np.ndarray, steps: int, tolerance: float = 1e-6, memory: int = 10) -> np.ndarray:
    """Limited-memory BFGS; a step is halved until the loss falls enough."""
    value, g = f(w)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        d, scales = -g, []
        for s, y in reversed(past):
            scales.append(s @ d / (s @ y))
            d = d - scales[-1] * y
        d = d * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.linalg.norm(g), 1e-12))
        for (s, y), a in zip(past, reversed(scales)):
            d = d + (a - y @ d / (s @ y)) * s
        size = 1.0
        while (found := f(w + size * d))[0] > value + 1e-4 * size * (g @ d):
            size /= 2
            if size < 1e-6:
                return w
        if size * d @ (found[1] - g) > 0:
            past = [*past, (size * d, found[1] - g)][-memory:]
        better = value - found[0]
        w, value, g = w + size * d, *found
        if better <= tolerance * max(abs(value), 1e-12):
            break
    return w
