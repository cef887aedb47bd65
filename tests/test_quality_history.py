"""Yearly outcomes of the quality rules against the suite run on the rows of all years so far."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vaultline.operators import quality as Q
from vaultline.plans.quality_history import DATED, quality_history, year_records

TABLES = ("stg_payment", "stg_billing", "stg_issue", "stg_traffic", "mdm_user")


def _expected(spark, source, rules, name):
    rows = spark.read.parquet(os.path.join(source, f"{name}.parquet")).withColumn("_year", F.year(DATED[name].date()))
    years = sorted(r[0] for r in rows.select("_year").where("_year is not null").distinct().collect())
    own = [r for r in rules if r.table_name == name]
    return {(r["rule_id"], y, r["success"]) for y in years for r in Q.evaluate(spark, own, {name: rows.where(F.col("_year") <= y).drop("_year")}).collect()}


def test_history_equals_the_suite_on_all_years_so_far(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    rules = Q.load_rules(spark.read.parquet(os.path.join(source, "dq_rules.parquet")))
    got = [tuple(r) for r in quality_history(spark, source).collect()]
    want = {(r.rule_id, None, False) for r in rules if r.table_name not in TABLES}
    for name in {r.table_name for r in rules} & set(TABLES):
        want |= _expected(spark, source, rules, name)
    assert len(got) == len(set(got)) and set(got) == want


@pytest.fixture
def payments(spark):
    # Made-up payments: three years, an undated row, amounts that are no numbers.
    rows = [(1, "2019-01-01", "10"), (2, "2019-02-01", "x"), (2, "2020-01-01", "20.5"), (None, "2020-01-01", None), (3, "2022-05-05", "1"), (4, None, "9"), (3, "2022-05-05", "1")]
    return spark.createDataFrame(rows, "user_id bigint, pay_date string, sum string").withColumn("pay_date", F.to_date("pay_date"))


def test_every_rule_on_small_rows_and_a_year_recorded_later(spark, payments, scratch):
    bounds = [("1", "2"), ("x", "3"), ("2019-01-01", "2020-12-31"), ("15.25", "15.25")]
    sets = [("1", "2"), ("1", "2", None), ("10", "20.5", "x"), (), None]
    cases = [(e, c, lo, hi, None) for e in Q.EXPECTATIONS for c in (*payments.columns, "missing") for lo, hi in bounds]
    cases += [(Q.DISTINCT_SET, c, None, None, s) for c in payments.columns for s in sets]
    rules = [Q.Rule(i, "t", *case) for i, case in enumerate(cases)]
    records = year_records(payments, "stg_payment", rules, scratch)
    records.record([2019])
    records.record([2020, 2022])
    got = {tuple(r) for r in records.outcomes(rules).collect()}
    dated = payments.where("pay_date is not null")
    want = {(r["rule_id"], y, r["success"]) for y in (2019, 2020, 2022) for r in Q.evaluate(spark, rules, {"t": dated.where(F.year("pay_date") <= y)}).collect()}
    assert got == want
    assert any(success for *_, success in got)


def test_a_table_without_rows_has_no_history(spark, payments, scratch):
    rules = [Q.Rule(1, "t", Q.MEDIAN_BETWEEN, "sum", "0", "1")]
    records = year_records(payments.limit(0), "stg_payment", rules, scratch)
    records.record()
    assert records.outcomes(rules).count() == 0
