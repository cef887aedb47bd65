"""Quality checks on small tables built here, including odd values, and on the rule table."""

from __future__ import annotations

import datetime as dt
import os
import re
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.operators import quality as Q
from vaultline.operators.medians import exact_medians
from vaultline.plans import quality_suite as S
from vaultline.plans.profiles import table_profiles


@pytest.fixture
def payments(spark):
    rows = [
        (1, "VISA", dt.date(2013, 1, 1), "10.00"),
        (2, " visa", dt.date(2020, 12, 31), "12.5"),
        (3, "MIR", dt.date(2021, 1, 1), "n/a"),
        (None, "MASTER", None, " 7 "),
        (5, "", dt.date(2015, 6, 1), None),
        (5, "MIR", dt.date(2015, 6, 1), "-3"),
    ]
    return spark.createDataFrame(rows, "user_id bigint, pay_doc_type string, pay_date date, sum string")


def _rule(i, expectation, column=None, lo=None, hi=None, values=None, table="t"):
    return Q.Rule(i, table, expectation, column, lo, hi, tuple(values) if values is not None else None)


def _run(spark, rules, df, approx=False):
    res = Q.evaluate(spark, rules, {"t": df}, approx=approx)
    return {r["rule_id"]: r for r in res.collect()}


def test_table_level_checks(spark, payments):
    rules = [
        _rule(1, Q.ROW_COUNT, lo="6"),
        _rule(2, Q.COLUMN_COUNT, lo="4"),
        _rule(3, Q.COLUMNS_ORDERED, values=["user_id", "pay_doc_type", "pay_date", "sum"]),
        _rule(4, Q.COLUMNS_ORDERED, values=["pay_doc_type", "user_id", "pay_date", "sum"]),
        _rule(5, "expect_something_unknown", "user_id"),
        _rule(6, Q.NOT_NULL, "no_such_column"),
        _rule(7, Q.ROW_COUNT, lo="1", table="missing_table"),
    ]
    res = Q.evaluate(spark, rules, {"t": payments})
    by_id = {r["rule_id"]: r for r in res.collect()}
    assert by_id[1]["observed_count"] == 6 and by_id[1]["success"]
    assert by_id[2]["observed_count"] == 4 and by_id[2]["success"]
    assert by_id[3]["success"] and not by_id[4]["success"]
    assert by_id[3]["observed_text"] == "user_id,pay_doc_type,pay_date,sum"
    assert not by_id[5]["success"] and not by_id[6]["success"] and not by_id[7]["success"]


def test_column_checks(spark, payments):
    rules = [
        _rule(10, Q.NOT_NULL, "user_id"),
        _rule(11, Q.UNIQUE_COUNT, "pay_doc_type", "1", "5"),
        _rule(12, Q.DISTINCT_SET, "pay_doc_type", values=["MASTER", "MIR", "VISA"]),
        _rule(13, Q.VALUES_BETWEEN, "pay_date", "2013-01-01 00:00:00", "2020-12-31 00:00:00"),
        _rule(14, Q.MIN_BETWEEN, "user_id", "1", "1"),
        _rule(15, Q.MAX_BETWEEN, "pay_date", "2021-01-01", "2021-12-31"),
        _rule(16, Q.MEAN_BETWEEN, "sum", "6", "7"),
        _rule(17, Q.MEDIAN_BETWEEN, "sum", "8", "9"),
    ]
    got = _run(spark, rules, payments)
    assert got[10]["observed_count"] == 1 and not got[10]["success"]
    # ' visa' and '' are distinct values of their own.
    assert got[11]["observed_count"] == 5 and got[11]["success"]
    assert got[12]["observed_count"] == 5 and not got[12]["success"]
    assert got[13]["observed_count"] == 1 and not got[13]["success"]
    assert got[14]["observed_text"] == "1" and got[14]["success"]
    assert got[15]["observed_text"] == "2021-01-01" and got[15]["success"]
    amounts = [Decimal("10.00"), Decimal("12.5"), Decimal("7"), Decimal("-3")]
    assert got[16]["observed_number"] == pytest.approx(float(sum(amounts) / 4))
    assert got[16]["success"]
    assert got[17]["observed_number"] == pytest.approx(float(statistics.median(amounts)))
    assert got[17]["success"]


def test_distinct_set_passes_only_on_exact_set(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "c string")
    rules = [
        _rule(1, Q.DISTINCT_SET, "c", values=["a", "b"]),
        _rule(2, Q.DISTINCT_SET, "c", values=["a", "b", "c"]),
        _rule(3, Q.DISTINCT_SET, "c", values=["a"]),
    ]
    got = _run(spark, rules, df)
    assert [got[i]["success"] for i in (1, 2, 3)] == [True, False, False]


def test_exact_medians_match_statistics(spark):
    """Many columns in one go: short, repeated, absent and wide-spread values, amounts and doubles."""
    columns = {"a": [1, 2, 3, 10], "b": [5], "c": [4, 4, 4, 1, 9], "d": [*range(1001), *[7] * 500], "e": [(i * 7919) % 100_003 for i in range(20_000)], "f": []}
    size = max(map(len, columns.values()))
    rows = list(zip(*([*v, *[None] * (size - len(v))] for v in columns.values())))
    df = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in columns))
    halves = {"half": F.col("c") / F.lit(4.0), "amount": (F.col("d") / 4).cast("decimal(18,2)")}
    got = exact_medians(df, {c: F.col(c) for c in columns} | halves)
    want = {c: float(statistics.median(v)) if v else None for c, v in columns.items()}
    assert got == want | {"half": want["c"] / 4, "amount": want["d"] / 4}


TYPES = "l long, i int, d double, n decimal(20,3), s string, day date, at timestamp, t timestamp_ntz, b boolean, x binary, a array<int>, r struct<k int>"


def test_every_rule_gives_a_row_whatever_its_column_and_arguments(spark):
    row = (1, 2, 0.5, Decimal("1.5"), "7", dt.date(2020, 1, 1), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), True, bytearray(b"x"), [1], (1,))
    df = spark.createDataFrame([row, row, (None,) * 12], TYPES)
    arguments = [(None, None, None), ("1", "3", ["1", None]), ("2019-01-01 00:00:00", "2021-01-01 00:00:00", [None]), ("zwölf", "", ["2020-01-01", "7"]), ("1e400", "-", [])]
    cases = [(e, c, a) for e in Q.EXPECTATIONS for c in [*df.columns, None, "missing"] for a in arguments]
    rules = [_rule(i, e, c, *a) for i, (e, c, a) in enumerate(cases)]
    got = _run(spark, rules, df)
    assert sorted(got) == list(range(len(cases)))
    passed = {(e, c) for i, (e, c, a) in enumerate(cases) if got[i]["success"] and c != "missing"}
    assert {(Q.VALUES_BETWEEN, c) for c in ("day", "at", "t")} <= passed and (Q.VALUES_BETWEEN, "l") not in passed
    # A missing value in the expected set is no value, and numbers are compared as text.
    assert {(Q.DISTINCT_SET, "l"), (Q.MEDIAN_BETWEEN, "n"), (Q.MEAN_BETWEEN, "n")} <= passed


def test_profile_of_every_column(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    got = {(r["table_name"], r["column_name"]): r for r in table_profiles(spark, source).collect()}
    for name in ("stg_payment", "stg_billing", "stg_issue", "stg_traffic", "mdm_user"):
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        kinds = dict(rows.dtypes)
        columns = dict(zip(rows.columns, zip(*rows.collect())))
        for i, (c, values) in enumerate(columns.items(), 1):
            r, some = got.pop((name, c)), [v for v in values if v is not None]
            assert (r["position"], r["row_count"], r["null_count"], r["distinct_count"]) == (i, len(values), len(values) - len(some), len(set(some)))
            key = str.encode if kinds[c] == "string" else None
            assert (r["min_value"], r["max_value"]) == tuple(_plain(f(some, key=key)) for f in (min, max))
            if c == "sum" or kinds[c] in ("bigint", "int"):
                numbers = [Decimal(str(v).strip(" ")) for v in some if kinds[c] != "string" or _is_amount(v)]
                assert r["mean_value"] == pytest.approx(float(sum(numbers) / len(numbers))) and r["median_value"] == float(statistics.median(numbers))
            else:
                assert r["mean_value"] is None and r["median_value"] is None
    assert not got


def _plain(v) -> str:
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".") if v.microsecond else v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v).lower() if isinstance(v, bool) else str(v)


def test_approximate_checks_stay_within_bounds(spark):
    values = list(range(10_000))
    df = spark.createDataFrame([(v, f"k{v % 2000}") for v in values], "v bigint, k string")
    rules = [_rule(1, Q.MEDIAN_BETWEEN, "v", "0", "10000"), _rule(2, Q.UNIQUE_COUNT, "k", "1", "5000")]
    got = _run(spark, rules, df, approx=True)
    n = len(values)
    rank = sorted(values).index(int(got[1]["observed_number"]))
    assert abs(rank - n / 2) <= 0.01 * n
    assert abs(got[2]["observed_number"] - 2000) <= 0.05 * 2000


def test_suite_reads_rule_table(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    suite = S.quality_suite(spark, source)
    rules = spark.read.parquet(os.path.join(source, "dq_rules.parquet"))
    assert suite.count() == rules.count()
    exact = S.median_check(spark, source).collect()
    for row in exact:
        rule = rules.where(F.col("rule_id") == row["rule_id"]).first()
        table = spark.read.parquet(os.path.join(source, f"{rule['table_name']}.parquet"))
        col = rule["column_name"]
        if dict(table.dtypes)[col] == "string":
            vals = [
                float(Decimal(v.strip(" ")))
                for (v,) in table.select(col).collect()
                if v is not None and _is_amount(v)
            ]
        else:
            vals = [float(v) for (v,) in table.select(col).collect() if v is not None]
        assert row["observed"] == pytest.approx(statistics.median(vals))


def _is_amount(text: str) -> bool:
    return re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text.strip(" ")) is not None
