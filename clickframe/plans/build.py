"""Build an encoded dataset: fit on train only, encode and write every split,
save the encoder, and write the manifest last so a half-written build is never
taken as finished. A finished build of the same dataset id is reused."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.plans.encoder import Encoder, EncoderModel, _write_text, read_manifest
from clickframe.plans.spec import DatasetSpec

SPLITS = ("train", "valid", "test")


def build_dataset(spark: SparkSession, spec: DatasetSpec, splits: Mapping[str, DataFrame], out: str,
                  block_size: int | None = None) -> tuple[EncoderModel, dict[str, DataFrame]]:
    """Fit on ``splits['train']``, write every split encoded under ``out/data/split=<name>``.

    All splits are encoded in one pass and written partitioned by split, so each
    split is its own Parquet folder and reading one back prunes to it. Returns
    the encoder and the written splits. When ``out`` holds a finished build for
    ``spec.dataset_id``, nothing is recomputed.
    """
    man = read_manifest(spark, out)
    if man is not None and man.get("dataset_id") == spec.dataset_id and man.get("complete"):
        model = EncoderModel.load(spark, f"{out}/encoder", spec.dataset_id)
        return model, _read_splits(spark, out, splits)
    model = Encoder(spec).fit(splits["train"])
    for name, df in splits.items():
        model = model.grow(df) if name != "train" else model
    model.save(f"{out}/encoder")
    labelled = None
    for name, df in splits.items():
        d = df.withColumn("split", F.lit(name))
        labelled = d if labelled is None else labelled.unionByName(d)
    writer = model.transform(labelled, keep=["split"]).write.mode("overwrite").partitionBy("split")
    if block_size:
        writer = writer.option("maxRecordsPerFile", block_size)
    writer.parquet(f"{out}/data")
    _write_text(spark, f"{out}/manifest", '{"dataset_id": "%s", "complete": true}' % spec.dataset_id)
    return model, _read_splits(spark, out, splits)


def _read_splits(spark: SparkSession, out: str, splits) -> dict[str, DataFrame]:
    data = spark.read.parquet(f"{out}/data")
    return {s: data.where(F.col("split") == s).drop("split") for s in splits}


def with_split(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union written splits with a ``split`` column, in train, valid, test order."""
    out = None
    for name, df in parts.items():
        d = df.withColumn("split", F.lit(name))
        out = d if out is None else out.unionByName(d)
    return out
