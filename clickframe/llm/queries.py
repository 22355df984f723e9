"""Each operator applied with its production settings to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.llm import (exact_copies, hard_negatives, instruction_packing, languages, lexical_search, mixture, near_copies,
                            packing, page_text, quality, toxicity, url_rules, vectors)
from clickframe.session import load_table

URL_LIST = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
            "net/fr/": "block"}


def _remainder(parts: int):
    """The documents' fold, by which labels are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four of five folds: doc_id, held_out, lang_pred, score."""
    docs = load_table(spark, folder, "documents")
    network = languages.fit_languages(docs.where(_remainder(5) != 0))
    return languages.predict_languages(docs, network).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from three of four folds: doc_id, held_out, score, predicted."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(_remainder(4) != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= quality.GOOD_SCORE).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from two of three folds: doc_id, held_out, score, predicted."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    network = toxicity.fit_toxicity(docs, labels.where(_remainder(3) != 1))
    return toxicity.score_toxicity(docs, network).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links: doc_id, class_id, links, shingles."""
    return near_copies.join_near_copies(load_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, matching list rule and verdict; mined token rules judge what no list rule fits."""
    return url_rules.judge_urls(load_table(spark, folder, "pages"), URL_LIST)


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product, for every vector whose id is divisible by 20."""
    table = load_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vectors.search(table, table.where("vec_id % 20 = 0"), nearest=20)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text: page_id, url, text, n_chars."""
    return page_text.extract_text(load_table(spark, folder, "pages"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of identical texts; the lower half of the id range stands for the archive."""
    docs = load_table(spark, folder, "documents")
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0]
    return exact_copies.find_copies(docs, F.col("doc_id") <= F.lit(middle))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix with source weights 1, 2, 3, repeating."""
    return mixture.mix_sources(load_table(spark, folder, "documents"))


def pack_token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every document's tokens, in sequences of at most 4,096."""
    return packing.pack_documents(load_table(spark, folder, "documents"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, after every seventh vector's label has moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = load_table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_negatives(rows, F.col("vec_id") % 50 == 0)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return lexical_search.search_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def pack_instruction_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    return instruction_packing.pack_examples(load_table(spark, folder, "documents")).drop("loss_tokens")
