"""Values at the edges of the typing rules; all rows are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultline.functions.hashing import full_key, hash_key, hash_of_text, joined, normalised
from vaultline.functions.parsing import event_from_epoch_ms, event_from_epoch_ms_whole_seconds, is_amount_text
from vaultline.operators import quality
from vaultline.operators.staging import stage, with_full_keys
from vaultline.specs import STAGES
from vaultline.streaming import traffic


def test_times_sent_in_microseconds_are_kept(spark):
    df = spark.createDataFrame([(1_577_836_800_123_000,), (-1500,), (1500,)], "ms long")
    got = df.select(event_from_epoch_ms("ms").cast("string").alias("a"), event_from_epoch_ms_whole_seconds("ms").cast("string").alias("b")).collect()
    assert got[0]["a"] is not None and got[0]["b"] is not None
    assert [tuple(r) for r in got[1:]] == [("1969-12-31 23:59:58.5", "1969-12-31 23:59:59"), ("1970-01-01 00:00:01.5", "1970-01-01 00:00:01")]


def test_final_line_break_is_no_part_of_a_number_or_key(spark):
    df = spark.createDataFrame([("12\n", None, "\n"), ("12", "a", "b")], "amount string, a string, b string")
    got = df.select(is_amount_text("amount").alias("ok"), hash_key("a", "b").isNotNull().alias("key")).collect()
    assert [tuple(r) for r in got] == [(False, True), (True, True)]


def test_broken_rules_fail_alone(spark):
    table = spark.createDataFrame([(1, "2020-01-01"), (2, None)], "n long, d string").withColumn("d", F.col("d").cast("date"))
    rules = [
        quality.Rule(1, "t", quality.UNIQUE_COUNT, "n", "1", None),
        quality.Rule(2, "t", quality.MEAN_BETWEEN, "d", "1", "2"),
        quality.Rule(3, "t", quality.MIN_BETWEEN, "n", "0.5", "3"),
        quality.Rule(4, "t", quality.UNIQUE_COUNT, "n", "2", "2"),
        quality.Rule(5, "t", quality.MEDIAN_BETWEEN, "n", "x", "2"),
    ]
    got = {r["rule_id"]: r["success"] for r in quality.evaluate(spark, rules, {"t": table}).collect()}
    assert got == {1: False, 2: False, 3: True, 4: True, 5: False}


def test_device_hub_of_a_folder_table(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/stg_traffic.parquet").repartition(3).write.parquet(f"{scratch}/stg_traffic.parquet")
    found = []
    for i, folder in enumerate((source, scratch)):
        traffic.start_device_hub(traffic.traffic_stream(spark, folder, "stg_traffic.parquet"), f"{scratch}/hub{i}", f"{scratch}/state{i}")
        found.append({r["device_id_pk"] for r in spark.read.parquet(f"{scratch}/hub{i}").collect()})
    assert found[0] == found[1] and found[0]


def test_compact_keys_stand_for_their_hash_keys(spark):
    values = [None, "", " ", "~", "~a", "^^", "a", " A ", "a||b", "x" * 27, "x" * 28, "x" * 30, "x" * 31, "x" * 40, "é" * 15, "é" * 16]
    rows = spark.createDataFrame([(a, b) for a in values for b in values], "a string, b string")
    for cols in (["a"], ["a", "b"]):
        text = joined(*map(normalised, cols))
        keys = rows.select(hash_key(*cols).alias("hash"), hash_of_text(text, len(cols) > 1, compact=True).alias("compact")).withColumn("full", full_key("compact"))
        assert keys.where("NOT hash <=> full").isEmpty() and keys.where("length(compact) < 32").count() > keys.count() / 4
        assert keys.where("octet_length(compact) > 32").isEmpty() and keys.select("hash").distinct().count() == keys.select("compact").distinct().count()
        assert keys.where(~full_key("hash").eqNullSafe(keys["hash"])).isEmpty()


def test_texts_made_of_other_columns_stand_for_their_hashes(spark):
    charge = "bigint(100000042) AS user_id, '2013-01' AS billing_period, 'Phone' AS service, tariff, decimal(1.5) AS sum, timestamp_ntz'2013-01-05 00:00:00' AS created_at, 2013 AS year"
    charges = spark.createDataFrame([("Megabyte",), ("m" * 80,), (None,)], "tariff string").selectExpr(*charge.split(", "))
    key = "user_billing_period_service_tariff_pk"
    compact = stage(charges, STAGES["billing"], compact=True)
    assert [r[key][:1] == "~" for r in compact.collect()] == [True, False, True]
    assert with_full_keys(compact).collect() == stage(charges, STAGES["billing"]).collect()
