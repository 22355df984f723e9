"""N-gram Jaccard join: MinHash banding finds candidates, full shingle sets verify them.

Texts with the same set of word shingles form one node. Nodes that share a band of MinHash values are candidates;
the connected groups of candidates are dealt out in blocks of bounded size and every pair inside a group is compared
on its full sets. No pair is ever written out: a block returns each node's number of links and its local class.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.llm.tables import components
from clickframe.llm.words import mix, shingle_sets, slices
from clickframe.session import reliable_checkpoint

BLOCK_SHINGLES = 3_000_000
_SMALLEST_NODE = 1_500


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """(bands, rows per band): the longest bands that find a pair at ``similarity`` with at least ``recall``."""
    best = None
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("too few hashes for this similarity and recall")
    return best


def row_key() -> Column:
    """A key of the row's doc_id and text, which tells rows apart whose doc_id is null or used twice."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def join_near_copies(docs: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.995,
                     hashes: int = 240) -> DataFrame:
    """Link all texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Needs ``doc_id`` and ``text``. Returns one row per input row: doc_id, class_id (smallest doc_id among all texts
    connected by links), links (how many other rows its text is linked with) and shingles (size of its set). A text
    without words is linked with nothing and is its own class. Repeated rows count as copies of each other.
    """
    return link_rows(docs, width, similarity, recall, hashes).select("doc_id", "class_id", "links", "shingles")


def link_rows(docs: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.995,
              hashes: int = 240) -> DataFrame:
    """What ``join_near_copies`` returns, with each row's ``row_key`` and ``first``: whether it stands for its class."""
    bands, rows = choose_bands(similarity, recall, hashes)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"),
                       F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    signed = reliable_checkpoint(docs.mapInArrow(
        _signatures(width, bands, rows), "doc_id long, row_key long, node long, shingles int, bands array<long>"))
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("lead"),
        F.count(F.lit(1)).alias("copies"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands"))

    keys = nodes.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    near = components(keys.join(shared.drop("high"), "band").select(F.col("node").alias("a"), F.col("low").alias("b")))

    size = F.greatest(F.col("shingles"), F.lit(_SMALLEST_NODE))
    members = near.join(nodes.select("node", "lead.row_key", "copies", size.alias("size")), "node")
    parts = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    bundles = int((members.agg(F.sum("size")).first()[0] or 0) / BLOCK_SHINGLES) + 1
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = members.join(parts, "root").withColumn("part", part).drop("size")
    placed = (members.join(docs, "row_key").dropDuplicates(["row_key"])
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("root", "node", "copies", "text", "part", F.least("part", "other").alias("left"),
                      F.greatest("part", "other").alias("right"),
                      F.when(F.col("parts") > 1, F.col("root"))
                      .otherwise(F.pmod(F.xxhash64("root"), F.lit(bundles))).alias("bundle")))
    found = reliable_checkpoint(placed.groupBy("bundle", "left", "right").applyInArrow(
        _compare(width, similarity), "node long, links long, low long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    known = nodes.select("node", "lead", "copies").join(links, "node", "left").join(classes, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    first = known.groupBy("root").agg(F.min("lead").alias("first"))
    known = known.join(first, "root").select(
        "node", F.col("first.doc_id").alias("class_id"), F.col("first.row_key").alias("first"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return signed.select("doc_id", "row_key", "node", "shingles").join(known, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), "shingles", "row_key",
        F.coalesce(F.col("first") == F.col("row_key"), F.lit(True)).alias("first"))


def _signatures(width: int, bands: int, rows: int):
    """Per text: the hash of its shingle set, the set's size and one hash per MinHash band."""
    draw = np.random.default_rng(11)
    factors = draw.integers(1, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, bands * rows, dtype=np.uint32)

    def apply(batches):
        for batch in batches:
            for piece in slices(batch):
                sets, offsets = shingle_sets(piece.column("text"), width)
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                n, starts = len(full), offsets[:-1][full]
                node = np.zeros(len(size), np.int64)
                keys = np.zeros((n, bands), np.int64)
                if n:
                    node[full] = mix(np.add.reduceat(mix(sets), starts)).view(np.int64)
                    low = (sets >> np.uint64(32)).astype(np.uint32)
                    spread = np.empty_like(low)
                    for band in range(bands):
                        key = np.full(n, band, np.uint64)
                        for k in range(band * rows, (band + 1) * rows):
                            np.multiply(low, factors[k], out=spread)
                            spread += shifts[k]
                            key = mix(key * np.uint64(31) + np.minimum.reduceat(spread, starts))
                        keys[:, band] = key.view(np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))]).astype(np.int32)),
                    pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("row_key"), pa.array(node, mask=size == 0),
                     pa.array(size.astype(np.int32)), lists],
                    ["doc_id", "row_key", "node", "shingles", "bands"])
    return apply


def _compare(width: int, similarity: float):
    """Links and local classes of one block: groups that fit a block whole, or two parts of a larger group."""
    def apply(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        roots, nodes, part = (table[c].to_numpy() for c in ("root", "node", "part"))
        order = np.lexsort((nodes, roots))
        keep = order[np.concatenate([[True], np.diff(nodes[order]) != 0])]
        table = table.take(pa.array(keep))
        roots, nodes, part, copies = (table[c].to_numpy() for c in ("root", "node", "part", "copies"))
        sets, offsets = shingle_sets(table["text"].combine_chunks(), width)
        links, low = np.zeros(len(nodes), np.int64), nodes.copy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(roots)) + 1, [len(roots)]])
        split = table["left"][0].as_py() != table["right"][0].as_py()
        for a, b in zip(cuts, cuts[1:], strict=False):
            same = _similar(sets[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], similarity,
                            part[a:b] if split else None)
            links[a:b] = same @ copies[a:b]
            low[a:b] = nodes[a:b][_lowest(same)]
        return pa.table({"node": nodes, "links": links, "low": low})
    return apply


def _similar(sets: np.ndarray, offsets: np.ndarray, similarity: float, part: np.ndarray | None) -> np.ndarray:
    """Boolean matrix of the pairs that reach ``similarity``; with ``part``, only of pairs from different parts."""
    size = np.diff(offsets)
    names, codes = np.unique(sets, return_inverse=True)
    mark = np.zeros(len(names), np.uint8)
    same = np.zeros((len(size), len(size)), bool)
    for i in range(len(size) - 1):
        mark[codes[offsets[i]:offsets[i + 1]]] = 1
        common = np.add.reduceat(mark[codes[offsets[i + 1]:]], offsets[i + 1:-1] - offsets[i + 1], dtype=np.int32)
        mark[codes[offsets[i]:offsets[i + 1]]] = 0
        close = common >= similarity * (size[i] + size[i + 1:] - common) - 1e-9
        if part is not None:
            close &= part[i + 1:] != part[i]
        same[i, i + 1:] = close
    return same | same.T


def _lowest(same: np.ndarray) -> np.ndarray:
    """For every node, the first node of its connected class."""
    low = np.full(len(same), -1)
    for i in range(len(same)):
        if low[i] < 0:
            low[i] = i
            edge = np.flatnonzero(same[i] & (low < 0))
            while len(edge):
                low[edge] = i
                edge = np.flatnonzero(same[edge].any(axis=0) & (low < 0))
    return low
