"""Typed scans of sample files and pretrained vectors."""

from __future__ import annotations

import io
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def read_samples(spark: SparkSession, path: str, columns: Mapping[str, str], fmt: str = "parquet",
                 sep: str = ",", n_rows: int | None = None) -> DataFrame:
    """Read a file, glob or folder and cast each declared column by name.

    Only the declared columns are read (the scan prunes the rest). CSV needs a
    header; empty CSV fields read back as null. With ``n_rows`` only the first
    ``n_rows`` of each file are kept. A path that matches nothing is an error.
    """
    try:
        if fmt == "csv":
            raw = spark.read.csv(path, header=True, sep=sep, inferSchema=False, ignoreLeadingWhiteSpace=False,
                                 ignoreTrailingWhiteSpace=False)
        elif fmt == "parquet":
            raw = spark.read.parquet(path)
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    except AnalysisException as e:
        raise FileNotFoundError(f"no {fmt} files match {path}") from e
    if n_rows is not None:
        raw = head_per_file(raw, n_rows)
    cols = []
    for name, dtype in columns.items():
        c = F.col(name)
        if fmt == "csv" and dtype == "string":
            c = F.when(c == "", F.lit(None)).otherwise(c)
        cols.append(c.cast(dtype).alias(name))
    if n_rows is not None:
        cols += [F.col("_file"), F.col("_row")]
    return raw.select(*cols)


def head_per_file(df: DataFrame, n_rows: int) -> DataFrame:
    """Rows whose index within their Parquet file is below ``n_rows``, with the file path."""
    return (df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
            .where(F.col("_row") < F.lit(n_rows)))


@dataclass
class Embeddings:
    """Accepted vectors and the quarantined rows with their reason."""

    vectors: DataFrame
    rejected: DataFrame

    def reason_counts(self) -> DataFrame:
        return self.rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def read_embeddings(df: DataFrame, key_type: str = "bigint", dim: int = 16) -> Embeddings:
    """Validate ``key``/``value`` vectors: trim keys, cast them, check the width.

    A row is bad when its trimmed key is not a plain decimal integer, its value
    is null or its width is not ``dim``. A trimmed key held by two or more rows
    is a duplicate and all its rows are rejected.
    """
    trimmed = F.regexp_replace(F.col("key").cast("string"), r"^\s+|\s+$", "")
    base = df.select(trimmed.alias("_k"), F.col("key").alias("raw_key"), "value")
    tagged = base.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_k")))
    key_ok = F.col("_k").rlike(r"^-?[0-9]+$") & (F.col("_k")).try_cast(key_type).isNotNull()
    reason = (F.when(~key_ok | F.col("_k").isNull(), "bad_key")
              .when(F.col("value").isNull(), "null_value")
              .when(F.size("value") != dim, "wrong_width")
              .when(F.col("_n") > 1, "duplicate_key"))
    tagged = tagged.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(F.col("_k").cast(key_type).alias("key"), "value")
    bad = tagged.where(F.col("reason").isNotNull()).select("raw_key", "value", "reason")
    return Embeddings(good, bad)


def import_npz(spark: SparkSession, path: str, columns: Mapping[str, str],
               null_markers: Mapping[str, int] | None = None) -> DataFrame:
    """Convert NPZ shards (one array per column) under ``path`` into a table.

    Each shard is read whole by one task (shards should stay below 2 GB) and
    unpacked with pickling disabled, so an archive holding Python objects is
    rejected. ``null_markers`` maps a column to the value that stands for null.
    """
    null_markers = dict(null_markers or {})
    schema = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in columns.items()])
    names = list(columns)
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.npz").load(path).select("content")

    def unpack(batches):
        import numpy as np
        import pandas as pd
        for pdf in batches:
            for blob in pdf["content"]:
                with np.load(io.BytesIO(blob), allow_pickle=False) as z:
                    data = {n: z[n] for n in names}
                frame = pd.DataFrame(data)
                for n, marker in null_markers.items():
                    frame[n] = frame[n].astype("object").where(frame[n] != marker, None)
                yield frame

    out = raw.mapInPandas(unpack, schema)
    return out
