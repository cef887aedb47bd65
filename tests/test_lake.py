"""Lake load: replacing one year leaves the others, clears emptied years and repeats identically."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultline.plans import lake

from .conftest import rows_of_spark

TABLES = [lake.ods_table(f) for f in lake.LAKE_FEEDS] + [lake.MART]


def _snapshot(spark, root):
    return {t: rows_of_spark(lake.read_lake_table(spark, root, t)) for t in TABLES}


def test_yearly_runs_equal_backfill_and_repeat_identically(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    staged = lake.staged_inputs(spark, source)
    backfill = f"{scratch}/backfill"
    years = lake.load_lake_all_years(spark, staged, backfill)
    yearly = f"{scratch}/yearly"
    for y in reversed(years):
        lake.load_lake_year(spark, staged, yearly, y)
    assert _snapshot(spark, backfill) == _snapshot(spark, yearly)
    first = lake.load_lake_year(spark, staged, yearly, years[-1]).collect()
    again = lake.load_lake_year(spark, staged, yearly, years[-1]).collect()
    assert sorted(first) == sorted(again)
    assert _snapshot(spark, backfill) == _snapshot(spark, yearly)


def test_reloading_a_year_without_rows_clears_it(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    staged = lake.staged_inputs(spark, source)
    lake.load_lake_year(spark, staged, scratch, 2016)
    lake.load_lake_year(spark, staged, scratch, 2017)
    without_2016 = {
        "stg_payment": staged["stg_payment"].where(F.year("pay_date") != 2016),
        "stg_billing": staged["stg_billing"].where(F.year("created_at") != 2016),
        "stg_issue": staged["stg_issue"].where(F.year("start_time") != 2016),
        "stg_traffic": staged["stg_traffic"].where(~F.col("timestamp").between(1451606400000, 1483228799999)),
    }
    counts = {r["table_name"]: r["rows"] for r in lake.load_lake_year(spark, without_2016, scratch, 2016).collect()}
    assert counts == {t: 0 for t in TABLES}
    for t in TABLES:
        table = lake.read_lake_table(spark, scratch, t)
        assert table.where(F.col("year") == 2016).count() == 0
        assert table.where(F.col("year") == 2017).count() > 0
