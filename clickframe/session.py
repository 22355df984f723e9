"""Session helpers: table loading, the shared work folder and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, so a
    cluster job never writes to a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    master = sc.master or ""
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickframe jobs")
    folder = tempfile.mkdtemp(prefix="clickframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run's output."""
    base = shared_dir(spark)
    return _join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def stable_dir(spark: SparkSession, label: str) -> str:
    """A folder that is the same in every session, for builds and result tables that later sessions reuse.

    It lies in ``spark.clickframe.output.dir``, else in ``spark.checkpoint.dir`` itself; Spark's own checkpoints go to
    a new subfolder of it in each session.
    """
    base = spark.conf.get("spark.clickframe.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return _join(base or shared_dir(spark), label)


def input_digest(spark: SparkSession, folder: str, name: str) -> str:
    """A short digest of a table's path and of its files' names, sizes and times; new data changes it."""
    files = load_table(spark, folder, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return hashlib.sha1(f"{folder} {name} {found[0]} {found[1]}".encode()).hexdigest()[:12]


def _join(base: str, name: str) -> str:
    if base.startswith("file:"):
        base = base[len("file:"):]
    return base.rstrip("/") + "/" + name


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and cut its lineage.

    A reliable checkpoint survives executor loss, unlike a local one. The frame
    is persisted while the checkpoint is written, so it is computed once rather
    than once for the action and again for the checkpoint files.
    """
    from pyspark import StorageLevel
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist(blocking=False)
