"""Streaming jobs stopped and restarted over files that arrive in several parts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key
from vaultline.operators import marts
from vaultline.operators.conform import LAKE, typed_rows
from vaultline.sources import storage
from vaultline.streaming import traffic as ST

from .conftest import rows_of_spark


def _split(df, folder, parts: int):
    """Write df as `parts` files in arrival order; returns the file paths written."""
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}"
        bucketed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stage_files(src_paths, inbox, upto):
    for p in src_paths[:upto]:
        name = os.path.basename(p)
        dst = f"{inbox}/{name}.parquet"
        if not os.path.exists(dst):
            f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
            os.link(os.path.join(p, f), dst)


def test_traffic_streams_restart_without_loss_or_repeats(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    traffic = spark.read.parquet(os.path.join(source, "stg_traffic.parquet"))
    parts = _split(traffic, f"{scratch}/parts", 4)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    ods, mart, hub = f"{scratch}/ods", f"{scratch}/mart", f"{scratch}/hub"
    for upto in (2, 3, 4):
        _stage_files(parts, inbox, upto)
        ST.start_traffic_ods(ST.traffic_stream(spark, inbox, files_per_batch=1), ods, f"{scratch}/ck_ods")
        ST.start_traffic_mart(ST.traffic_stream(spark, inbox, files_per_batch=1), mart, f"{scratch}/ck_mart")
        ST.start_device_hub(ST.traffic_stream(spark, inbox, files_per_batch=1), hub, f"{scratch}/ck_hub")
    expected_ods = typed_rows(traffic, LAKE["traffic"])
    assert rows_of_spark(spark.read.parquet(ods).select(*expected_ods.columns)) == rows_of_spark(expected_ods)
    expected_mart = marts.user_traffic(expected_ods)
    got_mart = spark.read.parquet(mart).select(*expected_mart.columns)
    assert rows_of_spark(got_mart) == rows_of_spark(expected_mart)
    got_hub = spark.read.parquet(hub)
    assert got_hub.count() == got_hub.select("device_id_pk").distinct().count()
    keys = traffic.where(F.col("timestamp").isNotNull()).select(hash_key("device_id").alias("k")).where(F.col("k").isNotNull())
    assert sorted(r[0] for r in got_hub.select("device_id_pk").collect()) == sorted(r[0] for r in keys.distinct().collect())
