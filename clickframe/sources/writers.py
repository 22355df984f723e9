"""Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blocks(df: DataFrame, path: str, block_size: int | None = None) -> None:
    """Write ``df`` as Parquet in files of at most ``block_size`` rows; errors propagate."""
    writer = df.write.mode("errorifexists")
    if block_size:
        writer = writer.option("maxRecordsPerFile", int(block_size))
    writer.parquet(path)


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file under ``path`` with its row count."""
    df = spark.read.parquet(path)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return df.select(name.alias("file")).groupBy("file").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
