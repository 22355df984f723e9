"""Random items that a history doesn't hold, drawn so that a seed always gives the same ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _draws(seed: int, keys: np.ndarray, n: int) -> np.ndarray:
    """``n`` unsigned 64-bit numbers for each key, scrambled from seed, key and place."""
    with np.errstate(over="ignore"):
        x = (keys.astype(np.uint64)[:, None] * np.uint64(n) + np.arange(n, dtype=np.uint64)) + np.uint64(seed) * np.uint64(0xD1342543DE82EF95)
        x = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def draw_absent(df: DataFrame, key: str, taken: str, total: int, n: int, seed: int, name: str) -> DataFrame:
    """Columns ``key`` and ``name``: ``n`` numbers of 0..``total``-1 that aren't in the list ``taken``, each equally likely.

    ``key`` tells the rows apart and fixes their draws, wherever the rows lie. Numbers may repeat; where none is free the
    list is empty. A draw counts off the free numbers, so that nothing is drawn twice and thrown away.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            lists = batch.column(taken)
            values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *lists.value_lengths().to_pylist()])
            drawn = []
            for draws, a, b in zip(_draws(seed, keys, n), ends[:-1], ends[1:], strict=True):
                held = np.unique(values[a:b])
                if len(held) == total:
                    drawn.append([])
                    continue
                place = (draws % np.uint64(total - len(held))).astype(np.int64)
                drawn.append(place + np.searchsorted(held - np.arange(len(held)), place, side="right"))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(drawn, pa.list_(pa.int64()))], [key, name])

    return df.select(F.col(key).cast("long").alias(key), taken).mapInArrow(apply, f"{key} long, {name} array<long>")
