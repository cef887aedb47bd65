"""Data-quality expectations evaluated as Spark aggregates.

A rule names a table, an expectation, a column and its arguments.  All the
rules of one table are answered by a single aggregate over that table, so a
suite reads each table once (exact medians share a pass of their own).  The
rules themselves are configuration: they are read to the driver to build the
plan.  Distinct values are counted in a pass of their own for each column.

Results per rule: observed value (as a count, a number or text, depending on
the expectation) and success.  A rule naming an unknown expectation, table or
column, or lacking a bound that its column can be compared with, fails.  So does
a datetime range for a column that holds no dates or times.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.parsing import amount_decimal
from vaultline.operators.medians import exact_medians

# Aggregates that one pass over a table computes at most; more rules take more passes.
RULES_PER_PASS = 100

ROW_COUNT = "expect_table_row_count_to_equal"
COLUMN_COUNT = "expect_table_column_count_to_equal"
COLUMNS_ORDERED = "expect_table_columns_to_match_ordered_list"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE_COUNT = "expect_column_unique_value_count_to_be_between"
DISTINCT_SET = "expect_column_distinct_values_to_equal_set"
VALUES_BETWEEN = "expect_column_values_to_be_between"
MIN_BETWEEN = "expect_column_min_to_be_between"
MAX_BETWEEN = "expect_column_max_to_be_between"
MEAN_BETWEEN = "expect_column_mean_to_be_between"
MEDIAN_BETWEEN = "expect_column_median_to_be_between"

EXPECTATIONS = (
    ROW_COUNT,
    COLUMN_COUNT,
    COLUMNS_ORDERED,
    NOT_NULL,
    UNIQUE_COUNT,
    DISTINCT_SET,
    VALUES_BETWEEN,
    MIN_BETWEEN,
    MAX_BETWEEN,
    MEAN_BETWEEN,
    MEDIAN_BETWEEN,
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expectation", T.StringType()),
        T.StructField("observed_count", T.LongType()),
        T.StructField("observed_number", T.DoubleType()),
        T.StructField("observed_text", T.StringType()),
        T.StructField("success", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    expectation: str
    column_name: str | None = None
    min_value: str | None = None
    max_value: str | None = None
    value_set: tuple[str, ...] | None = None


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rule table, which is configuration, into Rule objects."""
    rows = rules.collect()
    return [
        Rule(
            int(r["rule_id"]),
            r["table_name"],
            r["expectation"],
            r["column_name"],
            r["min_value"],
            r["max_value"],
            tuple(r["value_set"]) if r["value_set"] is not None else None,
        )
        for r in rows
    ]


# ------------------------------------------------------------ column values


def number_bound(value: str | None) -> float:
    """A bound as a number; a missing or malformed one is NaN, which no value satisfies."""
    try:
        return float(value) if value is not None else math.nan
    except ValueError:
        return math.nan


def is_numeric(df: DataFrame, column: str | None) -> bool:
    return column in df.columns and isinstance(df.schema[column].dataType, (T.NumericType, T.StringType))


def numeric_values(df: DataFrame, column: str) -> Column:
    """The column as numbers: numeric columns as they are, text read as well-formed amounts."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return amount_decimal(column, 38, 2)
    return F.col(column)


def holds_times(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType))


def time_values(df: DataFrame, column: str) -> Column:
    """The column as times; text that isn't one is NULL."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return F.try_to_timestamp(column).cast("timestamp_ntz")
    return F.col(column).cast("timestamp_ntz")


def typed_bound(value: str | None, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegralType):
        return F.lit(value).try_cast("decimal(38,6)")
    return F.lit(value).try_cast(dtype)


def exact_mean(values: Column, dtype: T.DataType) -> Column:
    """Mean from an exact decimal sum, divided once in double precision; NULL when no value.

    Integral and text amounts are summed as decimals, which neither overflow
    nor lose digits the way a running double or a scaled decimal average does.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.avg(values).cast("double")
    total = F.sum(values.cast("decimal(38,2)"))
    return (total.cast("double") / F.count(values)).cast("double")


# ------------------------------------------------------------------ evaluate


@dataclass
class _Pending:
    rule: Rule
    exprs: list[Column]
    finish: object  # callable(row) -> (count, number, text, success)
    distinct: bool = False  # whether exprs read the distinct non-NULL values instead of the rows


def _plan_rule(rule: Rule, df: DataFrame, approx: bool) -> _Pending | None:
    """Aggregate expressions answering one column rule, and how to read them."""
    col = rule.column_name
    if col is None or col not in df.columns:
        return None
    dtype = df.schema[col].dataType
    c = F.col(col)
    tag = f"r{rule.rule_id}"

    def lohi(t: T.DataType):
        return typed_bound(rule.min_value, t), typed_bound(rule.max_value, t)

    if rule.expectation == NOT_NULL:
        return _Pending(rule, [F.count_if(c.isNull()).alias(tag)], lambda r: (r[tag], None, None, r[tag] == 0))
    if rule.expectation == UNIQUE_COUNT:
        lo, hi = number_bound(rule.min_value), number_bound(rule.max_value)
        if approx:
            e = F.approx_count_distinct(c, 0.02).alias(tag)
            return _Pending(rule, [e], lambda r: (None, float(r[tag]), None, lo <= r[tag] <= hi))
        return _Pending(rule, [F.count(F.lit(1)).alias(tag)], lambda r: (r[tag], None, None, lo <= r[tag] <= hi), distinct=True)
    if rule.expectation == DISTINCT_SET:
        expected = sorted(set(rule.value_set or ()) - {None})
        member = c.cast("string").isin(expected) if expected else F.lit(False)
        exprs = [
            F.count(F.lit(1)).alias(tag),
            F.count_if(~member).alias(tag + "_extra"),
            F.count_if(member).alias(tag + "_present"),
        ]
        return _Pending(
            rule,
            exprs,
            lambda r: (r[tag], None, None, r[tag + "_extra"] == 0 and r[tag + "_present"] == len(expected)),
            distinct=True,
        )
    if rule.expectation == VALUES_BETWEEN:
        if not holds_times(dtype):
            return None
        lo = F.lit(rule.min_value).try_cast("timestamp_ntz")
        hi = F.lit(rule.max_value).try_cast("timestamp_ntz")
        outside = c.isNotNull() & ~F.coalesce(time_values(df, col).between(lo, hi), F.lit(False))
        return _Pending(rule, [F.count_if(outside).alias(tag)], lambda r: (r[tag], None, None, r[tag] == 0))
    if rule.expectation in (MIN_BETWEEN, MAX_BETWEEN):
        if not isinstance(dtype, T.AtomicType):
            return None
        agg = F.min(c) if rule.expectation == MIN_BETWEEN else F.max(c)
        lo, hi = lohi(dtype)
        ok = F.coalesce((agg >= lo) & (agg <= hi), F.lit(False))
        return _Pending(
            rule,
            [agg.cast("string").alias(tag), ok.alias(tag + "_ok")],
            lambda r: (None, None, r[tag], bool(r[tag + "_ok"])),
        )
    if not is_numeric(df, col):
        return None
    if rule.expectation == MEAN_BETWEEN:
        lo, hi = number_bound(rule.min_value), number_bound(rule.max_value)
        e = exact_mean(numeric_values(df, col), df.schema[col].dataType).alias(tag)
        return _Pending(
            rule, [e], lambda r: (None, r[tag], None, r[tag] is not None and lo <= r[tag] <= hi)
        )
    if rule.expectation == MEDIAN_BETWEEN and approx:
        lo, hi = number_bound(rule.min_value), number_bound(rule.max_value)
        e = F.percentile_approx(numeric_values(df, col), 0.5, 10_000).cast("double").alias(tag)
        return _Pending(
            rule, [e], lambda r: (None, r[tag], None, r[tag] is not None and lo <= r[tag] <= hi)
        )
    return None


def evaluate(
    spark: SparkSession, rules: list[Rule], tables: dict[str, DataFrame], approx: bool = False
) -> DataFrame:
    """Evaluate rules against tables; one result row per rule (RESULT_SCHEMA)."""
    results: list[tuple] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table_name, []).append(rule)
    for table, table_rules in by_table.items():
        df = tables.get(table)
        pending: list[_Pending] = []
        middle = dict.fromkeys(r.column_name for r in table_rules if df is not None and r.expectation == MEDIAN_BETWEEN and not approx)
        medians = exact_medians(df, {c: numeric_values(df, c) for c in middle if is_numeric(df, c)}) if middle else {}
        for rule in table_rules:
            out = (rule.rule_id, rule.table_name, rule.column_name, rule.expectation)
            if df is None or rule.expectation not in EXPECTATIONS:
                results.append(out + (None, None, None, False))
            elif rule.expectation == COLUMN_COUNT:
                n = len(df.columns)
                results.append(out + (n, None, None, n == number_bound(rule.min_value)))
            elif rule.expectation == COLUMNS_ORDERED:
                names = list(df.columns)
                results.append(out + (None, None, ",".join(names), list(rule.value_set or ()) == names))
            elif rule.expectation == ROW_COUNT:
                tag = f"r{rule.rule_id}"
                expected = number_bound(rule.min_value)
                pending.append(
                    _Pending(rule, [F.count(F.lit(1)).alias(tag)], lambda r, t=tag, e=expected: (r[t], None, None, r[t] == e))
                )
            elif rule.expectation == MEDIAN_BETWEEN and not approx:
                median = medians.get(rule.column_name)
                lo, hi = number_bound(rule.min_value), number_bound(rule.max_value)
                results.append(out + (None, median, None, median is not None and lo <= median <= hi))
            else:
                p = _plan_rule(rule, df, approx)
                if p is None:
                    results.append(out + (None, None, None, False))
                else:
                    pending.append(p)
        whole = [p for p in pending if not p.distinct]
        passes = [(df, whole[i : i + RULES_PER_PASS]) for i in range(0, len(whole), RULES_PER_PASS)]
        for column in dict.fromkeys(p.rule.column_name for p in pending if p.distinct):
            values = df.select(column).where(F.col(column).isNotNull()).distinct()
            passes.append((values, [p for p in pending if p.distinct and p.rule.column_name == column]))
        for frame, group in passes:
            row = frame.agg(*[e for p in group for e in p.exprs]).first().asDict()
            for p in group:
                count, number, text, ok = p.finish(row)
                results.append(
                    (p.rule.rule_id, p.rule.table_name, p.rule.column_name, p.rule.expectation)
                    + (None if count is None else int(count), number, text, bool(ok))
                )
    return spark.createDataFrame(results, RESULT_SCHEMA)
