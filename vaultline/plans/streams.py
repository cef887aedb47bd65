"""Streaming jobs run over the staged files until the input is drained, then read back.

Each run gets a fresh output and checkpoint folder; pointing a job at an
existing checkpoint resumes it where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.lake import lake_schema
from vaultline.session import new_workspace
from vaultline.sources import storage
from vaultline.streaming import launches as SL
from vaultline.streaming import traffic as ST

_ODS_COLUMNS = ["user_id", "event", "device_id", "device_ip_addr", "bytes_sent", "bytes_received", "year"]
_MART_COLUMNS = ["year", "user_id", "max_bytes_received", "min_bytes_received", "avg_bytes_received"]


def streamed_traffic_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """stg_traffic streamed into the year-partitioned lake traffic ODS."""
    root = new_workspace(spark, "stream-ods")
    stream = ST.traffic_stream(spark, source_dir, "stg_traffic.parquet")
    ST.start_traffic_ods(stream, f"{root}/ods_traffic", f"{root}/_checkpoint")
    return storage.read_table(spark, f"{root}/ods_traffic", lake_schema(spark, "ods_traffic")).select(*_ODS_COLUMNS)


def streamed_traffic_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """stg_traffic streamed into the per-year, per-user traffic mart."""
    root = new_workspace(spark, "stream-mart")
    stream = ST.traffic_stream(spark, source_dir, "stg_traffic.parquet")
    ST.start_traffic_mart(stream, f"{root}/dm_user_traffic", f"{root}/_checkpoint")
    mart = storage.read_table(spark, f"{root}/dm_user_traffic", lake_schema(spark, "dm_user_traffic"))
    return mart.select(F.col("year").cast("int").alias("year"), *_MART_COLUMNS[1:])


def streamed_device_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """stg_traffic streamed into the device hub, one row per device hash key."""
    root = new_workspace(spark, "stream-hub")
    stream = ST.traffic_stream(spark, source_dir, "stg_traffic.parquet")
    ST.start_device_hub(stream, f"{root}/dds_hub_device_id", f"{root}/_checkpoint")
    hub = storage.read_table(spark, f"{root}/dds_hub_device_id", ST.DEVICE_HUB_SCHEMA)
    return hub.select(*ST.DEVICE_HUB_COLUMNS)


def streamed_current_launches(spark: SparkSession, source_dir: str) -> DataFrame:
    """launch_docs streamed into the table of current launches, one row per flight."""
    root = new_workspace(spark, "stream-launches")
    stream = SL.launch_doc_stream(spark, source_dir, "launch_docs.parquet")
    SL.start_launch_merge(stream, f"{root}/current_launches", f"{root}/launch_quarantine", f"{root}/_checkpoint")
    return SL.read_current(spark, f"{root}/current_launches")
