"""Streaming traffic jobs: typed ODS, the user traffic mart and the device hub.

Staged traffic files arrive in a folder and are read as a file stream.  No
watermark drops late records: the ODS appends them, the mart keeps every
(year, user) aggregate in the state store, and the hub dedupes keys.  Each job
restarts from its checkpoint folder without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.hashing import hash_key
from vaultline.operators import marts
from vaultline.operators.conform import LAKE, typed_rows
from vaultline.sources import storage
from vaultline.sources.tables import STG_TRAFFIC
from vaultline.streaming.upsert import upsert_partitions

DEVICE_HUB_COLUMNS = ("device_id_pk", "device_id_key", "record_source", "load_date")
DEVICE_HUB_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == "load_date" else T.StringType()) for c in DEVICE_HUB_COLUMNS]
)
TRAFFIC_SOURCE = "traffic - data lake"


def traffic_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Staged traffic files of a folder as a stream, in file order."""
    reader = spark.readStream.schema(STG_TRAFFIC)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return storage.stream_files(reader, spark, folder, file_glob)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def start_traffic_ods(stream: DataFrame, ods_path: str, checkpoint: str, available_now: bool = True):
    """Type arriving records by the lake rules and append them to the year-partitioned ODS.

    The file sink commits each micro-batch in its own log, so a restarted
    query never writes a batch twice and readers see only committed files.
    """
    typed = typed_rows(stream, LAKE["traffic"])
    writer = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year")
        .outputMode("append")
        .option("path", ods_path)
    )
    return _run(writer, available_now)


def _replace_updated(stored: DataFrame, updates: DataFrame) -> DataFrame:
    keys = updates.select("year", "user_id")
    same = (stored["year"] == keys["year"]) & stored["user_id"].eqNullSafe(keys["user_id"])
    return stored.join(keys, same, "left_anti").unionByName(updates)


def start_traffic_mart(stream: DataFrame, mart_path: str, checkpoint: str, available_now: bool = True):
    """Keep dm_user_traffic current: each micro-batch rewrites the years whose aggregates changed.

    The aggregate state (max, min, sum and count per year and user) lives in
    the state store, so late records update their year however late they come.
    """
    aggregated = marts.user_traffic(typed_rows(stream, LAKE["traffic"]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, mart_path, "year", _replace_updated)

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    return _run(writer, available_now)


def start_device_hub(stream: DataFrame, hub_path: str, checkpoint: str, available_now: bool = True):
    """Append newly seen probe devices to the device hub, once per hash key.

    Each micro-batch is aggregated to its keys, so a busy device costs a task one
    row, and drops the keys that the hub already holds, so a replayed batch adds
    nothing twice.
    """
    keyed = (
        stream.where(F.col("timestamp").isNotNull())
        .select(hash_key("device_id").alias("device_id_pk"), F.col("device_id").alias("device_id_key"))
        .where(F.col("device_id_pk").isNotNull())
    )

    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = batch.groupBy("device_id_pk").agg(F.min("device_id_key").alias("device_id_key"))
        rows = found.select(
            "device_id_pk",
            "device_id_key",
            F.lit(TRAFFIC_SOURCE).alias("record_source"),
            F.localtimestamp().alias("load_date"),
        )
        stored = storage.read_table(spark, hub_path, rows.schema).select("device_id_pk")
        storage.append_rows(rows.join(stored, "device_id_pk", "left_anti"), hub_path)

    writer = keyed.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(append_new)
    return _run(writer, available_now)
