"""From raw documents to packed training sequences, in stages that are written and read again.

Each stage takes the session, the documents that the stage before kept, and the folder of the tables. All but the last
return the columns of ``documents``; columns that a stage doesn't know pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.llm import exact_copies, mixture, near_copies, packing, toxicity
from clickframe.session import fresh_dir, load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity network, trained on ``labels``, finds toxic."""
    network = toxicity.fit_toxicity(docs, load_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score_toxicity(rows, network, ("row",)).where(
        F.col("toxicity") < toxicity.TOXIC_SCORE).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest doc_id of each group of equal texts; of repeated rows one stays."""
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0]
    kept = exact_copies.find_copies(docs, F.col("doc_id") <= F.lit(middle)).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("own_text"))
    same = F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_text") == F.col("kept_text"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_text"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near copies; of repeated rows one stays."""
    kept = near_copies.link_rows(docs).where("first").select(F.col("row_key").alias("kept_key"))
    rows = docs.select(F.struct("*").alias("row"), near_copies.row_key().alias("own_key"))
    return rows.join(kept, F.col("own_key") == F.col("kept_key"), "left_semi").dropDuplicates(["own_key"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights; texts without words go.

    Rows are told apart by doc_id, text and source, so that null and reused ids do no harm. A repeated row is taken as
    often as all its copies together.
    """
    key = F.xxhash64("doc_id", "text", "source")
    times = mixture.mix_sources(docs.select(key.alias("doc_id"), "text", "source")).where("taken > 0").groupBy(
        F.col("doc_id").alias("kept_key")).agg(F.sum(F.col("taken") / F.col("size")).cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("own_key")).join(times, F.col("own_key") == F.col("kept_key"))
    return rows.dropDuplicates(["own_key"]).select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of at most 4,096."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept in a new folder of the shared folder."""
    docs, folder = load_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
