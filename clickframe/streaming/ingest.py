"""Take the raw impression log as its files arrive and keep a labelled daily table in which every impression stands once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.session import fresh_dir

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LOG_SCHEMA = "log_id long, user_id long, item_id long, label_type long, timestamp long"


def labelled_log(log: DataFrame) -> DataFrame:
    """Columns of the daily table: the UTC day of the impression (null if its time is) and label 1.0 for type 2."""
    return log.select("log_id", F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")).alias("day"),
                      "user_id", "item_id", F.when(F.col("label_type") == 2, 1.0).otherwise(0.0).alias("label"))


def ingest_log(spark: SparkSession, source: str, out: str, files_per_trigger: int = 8) -> DataFrame:
    """Add every file of ``source`` that is new since the last call to the table under ``out``, and return the table.

    A copy of an impression is dropped however late it comes: the ids seen so far are kept as state that never expires,
    spread over the executors, on disk rather than in memory. The checkpoint beside the table and the table's own list
    of finished files make a restart neither lose nor repeat a row.
    """
    log = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (labelled_log(log.dropDuplicates(["log_id"])).writeStream.format("parquet").partitionBy("day")
                 .option("path", f"{out}/table").option("checkpointLocation", f"{out}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    return spark.read.schema("log_id long, user_id long, item_id long, label double, day date").parquet(f"{out}/table").select(
        "log_id", "day", "user_id", "item_id", "label")


def stream_ingest_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The daily table of ``impression_log``; with ``out`` a later run continues the table there."""
    # Streams read a single file, rather than a folder, only by a pattern.
    return ingest_log(spark, f"{folder}/impression_log.parque[t]", out or fresh_dir(spark, "daily_log"))


STREAM_INGEST_LOG_SQL = """
SELECT DISTINCT ON (log_id) log_id, CAST(TO_TIMESTAMP(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, user_id, item_id,
       CASE WHEN label_type = 2 THEN 1.0 ELSE 0.0 END AS label
FROM impression_log
"""
