"""Exact deduplication against an archive through a minimal perfect hash.

The archive's distinct text digests are stored in buckets. A bucket gives each of its digests a slot of its own and no
slot more; the slot holds the full digest and where the winning row is. New digests are looked up in their bucket and
compared byte by byte; digests that are no members form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.llm.words import mix
from clickframe.session import reliable_checkpoint

BUCKET_DIGESTS = 100_000
_INDEX = "bucket int, sizes array<int>, bits binary, digests binary, winners binary, copies array<long>"


def find_copies(docs: DataFrame, archived: Column) -> DataFrame:
    """Group rows with identical texts (null counts as empty); in each group the largest doc_id stays.

    ``archived`` marks the rows that were there before; their digests make up the index. Returns one row per input row:
    doc_id, keep_id, group_size, kept and text_sha256. Of repeated rows that share the largest doc_id, one is kept;
    null ids lose to all others.
    """
    rows = reliable_checkpoint(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        F.coalesce(archived, F.lit(False)).alias("old")).withColumn("row", F.monotonically_increasing_id()))
    groups = rows.groupBy("text_sha256", "old").agg(
        F.max(F.struct("doc_id", "row")).alias("winner"), F.count(F.lit(1)).alias("copies"))
    buckets = max(1, round(rows.count() / BUCKET_DIGESTS))
    digest = F.unhex("text_sha256")
    groups = groups.select(
        F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)).cast("int").alias("bucket"), digest.alias("digest"), "old",
        F.col("winner.doc_id").alias("doc_id"), F.col("winner.row").alias("row"), "copies")
    index = build_index(groups.where("old"))
    fresh = groups.where(~F.col("old")).drop("old")
    merged = index.groupBy("bucket").cogroup(fresh.groupBy("bucket")).applyInArrow(
        _merge, "text_sha256 string, keep_id long, keep_row long, group_size long")
    return rows.join(merged, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def build_index(groups: DataFrame) -> DataFrame:
    """One row per bucket with its perfect hash and slots, from distinct digests with winner and number of copies."""
    return groups.select("bucket", "digest", "doc_id", "row", "copies").groupBy("bucket").applyInArrow(_build, _INDEX)


def slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each key (four 64-bit words); -1 where no level has it. Keys that aren't members may get any slot."""
    found, before = np.full(len(keys), -1), 0
    for level, taken in enumerate(levels):
        at = _place(keys, level, len(taken))
        hit = (found < 0) & taken[at]
        found[hit] = before + (np.cumsum(taken) - 1)[at[hit]]
        before += int(taken.sum())
    return found


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of bits: a key belongs to the first level where its place is taken, and no other key shares that place."""
    levels, left = [], keys
    while len(left):
        at = _place(left, len(levels), 2 * len(left) + 8)
        taken = np.bincount(at, minlength=2 * len(left) + 8) == 1
        levels.append(taken)
        left = left[~taken[at]]
    return levels


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys[:, level % 4] + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _build(table: pa.Table) -> pa.Table:
    keys = _keys(table["digest"])
    levels = perfect_hash(keys)
    order = np.argsort(slots(keys, levels))
    ids = table["doc_id"]
    winners = np.stack([ids.is_valid().to_numpy().astype(np.int64), ids.fill_null(0).to_numpy(),
                        table["row"].to_numpy()], axis=1)[order]
    return pa.table({
        "bucket": table["bucket"][:1], "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
        "bits": [np.packbits(np.concatenate(levels)).tobytes()], "digests": [keys[order].tobytes()],
        "winners": [winners.tobytes()], "copies": pa.array([table["copies"].to_numpy()[order]], pa.list_(pa.int64()))})


def _merge(index: pa.Table, fresh: pa.Table) -> pa.Table:
    digests, winners, copies, levels = np.zeros((0, 4), np.uint64), np.zeros((0, 3), np.int64), np.zeros(0, int), []
    if index.num_rows:
        row = {name: index[name][0] for name in index.column_names}
        sizes = row["sizes"].as_py()
        bits = np.unpackbits(np.frombuffer(row["bits"].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        levels = np.split(bits, np.cumsum(sizes)[:-1])
        digests = np.frombuffer(row["digests"].as_py(), np.uint64).reshape(-1, 4)
        winners = np.frombuffer(row["winners"].as_py(), np.int64).reshape(-1, 3).copy()
        copies = row["copies"].values.to_numpy().copy()
    if fresh.num_rows:
        keys, ids = _keys(fresh["digest"]), fresh["doc_id"]
        new = np.stack([ids.is_valid().to_numpy().astype(np.int64), ids.fill_null(0).to_numpy(),
                        fresh["row"].to_numpy()], axis=1)
        at = slots(keys, levels)
        member = at >= 0
        member[member] = (digests[at[member]] == keys[member]).all(axis=1)
        slot, mine = at[member], new[member]
        old = winners[slot]
        later = (mine[:, 0] > old[:, 0]) | ((mine[:, 0] == old[:, 0]) & (
            (mine[:, 1] > old[:, 1]) | ((mine[:, 1] == old[:, 1]) & (mine[:, 2] > old[:, 2]))))
        winners[slot[later]] = mine[later]
        copies[slot] += fresh["copies"].to_numpy()[member]
        digests = np.concatenate([digests, keys[~member]])
        winners = np.concatenate([winners, new[~member]])
        copies = np.concatenate([copies, fresh["copies"].to_numpy()[~member]])
    raw = digests.tobytes().hex()
    return pa.table({"text_sha256": [raw[i:i + 64] for i in range(0, len(raw), 64)],
                     "keep_id": pa.array(winners[:, 1], mask=winners[:, 0] == 0), "keep_row": winners[:, 2],
                     "group_size": copies})
