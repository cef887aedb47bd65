"""Streaming upsert of landed launch documents into the table of current launches.

Each micro-batch parses its documents, quarantines unreadable ones and merges
the best record per flight into the current table: a record replaces the
stored one only with a later fetched_at, or the same fetched_at and a larger
doc_id, so documents may arrive in any order.  The table is partitioned by a
hash bucket of flight_number and a batch rewrites only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators import launches as L
from vaultline.sources import storage
from vaultline.sources.tables import LAUNCH_DOCS
from vaultline.streaming.upsert import upsert_partitions

BUCKETS = 64
CURRENT_COLUMNS = L.FIELDS + ("doc_id", "fetched_at")


def launch_doc_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LAUNCH_DOCS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return storage.stream_files(reader, spark, folder, file_glob)


def _latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    both = stored.unionByName(updates)
    return L.current_launches(both).withColumn("bucket", F.pmod(F.col("flight_number"), F.lit(BUCKETS)).cast("int"))


def merge_batch(batch: DataFrame, current_path: str, quarantine_path: str) -> None:
    """Merge one batch of documents into the current table and quarantine the unreadable ones."""
    spark = batch.sparkSession
    bad = L.quarantined_launches(batch)
    known = storage.read_table(spark, quarantine_path, bad.schema).select("doc_id")
    storage.append_rows(bad.join(known, "doc_id", "left_anti"), quarantine_path)
    best = L.current_launches(L.parse_launches(batch)).withColumn(
        "bucket", F.pmod(F.col("flight_number"), F.lit(BUCKETS)).cast("int")
    )
    upsert_partitions(best, current_path, "bucket", _latest)


def start_launch_merge(stream: DataFrame, current_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True):
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, current_path, quarantine_path))
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_current(spark: SparkSession, current_path: str) -> DataFrame:
    schema = L.current_launches(L.parse_launches(spark.createDataFrame([], LAUNCH_DOCS))).schema
    schema = schema.add("bucket", T.IntegerType())
    return storage.read_table(spark, current_path, schema).select(*CURRENT_COLUMNS)
