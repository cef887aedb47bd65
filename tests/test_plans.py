"""Physical plans: year filters reach the Parquet scan, reads are pruned, nothing runs in Python."""

from __future__ import annotations

import os
import re

from vaultline.operators import vault as V
from vaultline.operators.conform import LAKE, WAREHOUSE, typed_rows
from vaultline.plans import warehouse as W
from vaultline.sources.tables import read_source
from vaultline.specs import FULL_MODEL


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filters_are_pushed_to_the_scan(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    payments = typed_rows(read_source(spark, source, "stg_payment"), WAREHOUSE["payment"], 2016)
    plan = _plan(payments)
    assert "GreaterThanOrEqual(pay_date,2016-01-01)" in plan and "LessThan(pay_date,2017-01-01)" in plan
    traffic = typed_rows(read_source(spark, source, "stg_traffic"), LAKE["traffic"], 2016)
    plan = _plan(traffic)
    assert "GreaterThanOrEqual(timestamp,1451606400000)" in plan and "LessThanOrEqual(timestamp,1483228799999)" in plan


def test_hub_reads_only_its_columns_and_aggregates_partially(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    stages = W.stages_from_inputs(spark, source, ("traffic",))
    hub = FULL_MODEL.hubs[6]
    plan = _plan(V.first_seen_hub_rows(V.hub_candidates(stages, hub), hub))
    assert "ReadSchema: struct<timestamp:bigint,device_id:string>" in plan
    assert "partial_min" in plan


def test_no_plan_evaluates_python(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    stages = W.stages_from_inputs(spark, source, W.FEEDS)
    frames = [V.first_seen_hub_rows(V.hub_candidates(stages, h), h) for h in FULL_MODEL.hubs]
    frames += [V.first_year_link_rows(V.link_batch(stages[lk.feed], lk), lk) for lk in FULL_MODEL.links]
    frames += [V.satellite_history_rows(V.sat_history_batch(stages[s.feed], s), s, [2013, 2014]) for s in FULL_MODEL.sats]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def _shuffles_with(df, column: str) -> int:
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", plan))


def test_whole_rows_are_shuffled_once(spark, data_dir):
    """Links and satellites: once for rows with a key, once for those without."""
    stages = W.stages_from_inputs(spark, os.path.join(data_dir, "sf0.001"), ("traffic",))
    link, sat = FULL_MODEL.links[4], FULL_MODEL.sats[3]
    assert _shuffles_with(V.first_year_link_rows(stages["traffic"].select(*link.columns, "year"), link), "bytes_sent") == 2
    assert _shuffles_with(V.satellite_history_rows(stages["traffic"].select(*sat.columns, "year"), sat, [2013, 2014]), "effective_from") == 2


def test_a_load_stores_no_hashes_beside_the_vault(spark, data_dir, scratch):
    W.build_warehouse(spark, os.path.join(data_dir, "sf0.001"), scratch, tables=["dds_hub_tariff"])
    assert not [name for name in os.listdir(scratch) if not name.startswith(("ods_", "dds_"))]


def test_typed_feeds_are_stored_without_a_shuffle(spark, scratch):
    rows = spark.range(100).selectExpr(
        "id AS user_id", "1420070400000 + id * 1000000000 AS timestamp", "'d1' AS device_id", "'10.0.0.1' AS device_ip_addr", "id AS bytes_sent", "id AS bytes_received"
    )
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("typed-feed", "stores a typed feed")
    try:
        years = W.load_ods_all_years(spark, {"traffic": rows}, scratch)["traffic"]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [len(jobs.getJobInfo(j).stageIds) for j in jobs.getJobIdsForGroup("typed-feed")]
    assert stages and max(stages) == 1
    assert years == [2015, 2016, 2017, 2018] and W.read_ods(spark, scratch, "traffic").count() == 100
