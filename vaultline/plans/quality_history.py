"""When each data-quality rule began to fail: its outcome after every year's data.

For every year, two small tables keep what its rows add to the checks: totals
of each column, and how often each value occurs.  A new year is recorded from
its own rows, and all outcomes follow from the records, so rows of earlier years
aren't read again.  Counts, distinct values and medians are exact and cover all
years up to the one they are given for.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators import quality as Q
from vaultline.operators.conform import LAKE, WAREHOUSE, Typing
from vaultline.operators.medians import medians_so_far
from vaultline.session import new_workspace
from vaultline.sources.jobs import run_concurrently
from vaultline.sources.storage import overwrite_years, path_exists
from vaultline.sources.tables import read_source, table_path

# How the rows of each table are dated; event times keep their milliseconds.
DATED: dict[str, Typing] = {t.source: t for t in (*LAKE.values(), WAREHOUSE["mdm"])}
HISTORY_SCHEMA = "rule_id bigint, year int, success boolean"
_COUNTED = (Q.UNIQUE_COUNT, Q.DISTINCT_SET, Q.MEDIAN_BETWEEN)


@dataclass(frozen=True)
class YearRecords:
    """The records of one table, stored under root.

    columns: those with totals.  counted: those whose values are counted as well.
    Rules for other columns need the table to be recorded anew.
    """

    root: str
    table: DataFrame
    dated: Typing
    columns: Sequence[str]
    counted: Collection[str]

    def _totals(self, rows: DataFrame) -> DataFrame:
        measures = []
        for i, c in enumerate(self.columns):
            col, dtype = F.col(c), rows.schema[c].dataType
            measures += [F.count_if(col.isNull()).alias(f"nulls{i}"), F.min(col).alias(f"low{i}"), F.max(col).alias(f"high{i}")]
            if Q.holds_times(dtype):
                time = Q.time_values(rows, c)
                measures += [F.min(time).alias(f"early{i}"), F.max(time).alias(f"late{i}"), F.count_if(col.isNotNull() & time.isNull()).alias(f"timeless{i}")]
            if Q.is_numeric(rows, c):
                number = Q.numeric_values(rows, c).cast("decimal(38,2)")
                measures += [F.sum(number).alias(f"total{i}"), F.count(number).alias(f"numbers{i}")]
        return rows.groupBy("year").agg(F.count("*").alias("rows"), *measures)

    def _values(self, rows: DataFrame) -> DataFrame:
        def value(c: str) -> Column:
            number = Q.numeric_values(rows, c) if Q.is_numeric(rows, c) else F.lit(None)
            return F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("text"), number.cast("decimal(38,2)").alias("v"))

        values = rows.select("year", F.inline(F.array(*map(value, self.counted)))).where(F.col("text").isNotNull())
        return values.groupBy("year", "name", "text", "v").agg(F.count("*").alias("n"))

    def _dated_rows(self) -> DataFrame:
        return self.table.withColumn("year", F.year(self.dated.date())).where(F.col("year").isNotNull())

    def record(self, years: Collection[int] | None = None) -> None:
        """Record the given years, or all, from their rows alone; a year recorded before is replaced."""
        rows = self._dated_rows()
        if years is not None:
            rows = rows.where(reduce(or_, map(self.dated.prefilter, years)) & F.col("year").isin(*years))
        overwrite_years(self._totals(rows), f"{self.root}/totals", years)
        if self.counted:
            overwrite_years(self._values(rows), f"{self.root}/values", years)

    def _stored(self, part: str, like: DataFrame) -> DataFrame:
        return self.table.sparkSession.read.schema(like.schema).parquet(f"{self.root}/{part}")

    def _values_by_year(self, rules: Sequence[Q.Rule], years: list[int]) -> DataFrame:
        """Per year: how many values it is the first to hold, those that each rule expects, and medians so far."""
        values = self._stored("values", self._values(self._dated_rows()))
        first = values.groupBy("name", "text").agg(F.min("year").alias("year"))
        new = [F.count_if(F.col("name") == c).alias(f"new_{c}") for c in self.counted]
        for r in rules:
            if r.expectation == Q.DISTINCT_SET and r.column_name in self.counted:
                expected = F.col("text").isin(sorted(set(r.value_set or ()) - {None}))
                new.append(F.count_if((F.col("name") == r.column_name) & expected).alias(f"expected_{r.rule_id}"))
        found = first.groupBy("year").agg(*new)
        middle = sorted({r.column_name for r in rules if r.expectation == Q.MEDIAN_BETWEEN} & set(self.counted))
        if not middle:
            return found
        numbers = values.where(F.col("name").isin(middle) & F.col("v").isNotNull()).groupBy("name", "v", "year").agg(F.sum("n").alias("n"))
        medians = medians_so_far(numbers, years).groupBy("year").agg(*(F.max(F.when(F.col("name") == c, F.col("median"))).alias(f"median_{c}") for c in middle))
        return found.join(medians, "year", "full")

    def outcomes(self, rules: Sequence[Q.Rule]) -> DataFrame:
        """(rule_id, year, success) of the rules after each recorded year, from the records alone."""
        totals = self._stored("totals", self._totals(self._dated_rows()))
        years = sorted(r["year"] for r in totals.select("year").collect())
        if not years:
            return self.table.sparkSession.createDataFrame([], HISTORY_SCHEMA)
        if self.counted:
            totals = totals.join(self._values_by_year(rules, years), "year", "left")
        # One row per year, so a window over all of them is small.
        so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)

        def merged(name: str) -> Column:
            if name == "year" or name.startswith("median_"):
                return F.col(name)
            merge = F.min if name.startswith(("low", "early")) else F.max if name.startswith(("high", "late")) else F.sum
            return merge(name).over(so_far).alias(name)

        results = [F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), "year", F.coalesce(self._success(r), F.lit(False)).alias("success")) for r in rules]
        return totals.select(*map(merged, totals.columns)).select(F.inline(F.array(*results)))

    def _success(self, rule: Q.Rule) -> Column:
        """Whether the rule holds, from totals merged over the years so far."""
        kind, c = rule.expectation, rule.column_name

        def within(value: Column) -> Column:
            lo, hi = Q.number_bound(rule.min_value), Q.number_bound(rule.max_value)
            # No value lies within a malformed bound, while Spark puts NaN above all numbers.
            return value.between(lo, hi) if lo <= hi else F.lit(False)

        if kind == Q.ROW_COUNT:
            return F.col("rows") == Q.number_bound(rule.min_value)
        if kind == Q.COLUMN_COUNT:
            return F.lit(len(self.table.columns) == Q.number_bound(rule.min_value))
        if kind == Q.COLUMNS_ORDERED:
            return F.lit(list(rule.value_set or ()) == self.table.columns)
        if c not in self.columns:
            return F.lit(False)
        i, dtype = self.columns.index(c), self.table.schema[c].dataType
        if kind == Q.NOT_NULL:
            return F.col(f"nulls{i}") == 0
        if kind == Q.UNIQUE_COUNT:
            return within(F.coalesce(f"new_{c}", F.lit(0)))
        if kind == Q.DISTINCT_SET:
            expected = len(set(rule.value_set or ()) - {None})
            return (F.coalesce(f"expected_{rule.rule_id}", F.lit(0)) == expected) & (F.coalesce(f"new_{c}", F.lit(0)) == expected)
        if kind == Q.VALUES_BETWEEN and Q.holds_times(dtype):
            lo, hi = (F.lit(b).try_cast("timestamp_ntz") for b in (rule.min_value, rule.max_value))
            inside = (F.col(f"timeless{i}") == 0) & (F.col(f"early{i}") >= lo) & (F.col(f"late{i}") <= hi)
            return (F.col("rows") == F.col(f"nulls{i}")) | inside
        if kind in (Q.MIN_BETWEEN, Q.MAX_BETWEEN) and isinstance(dtype, T.AtomicType):
            end = F.col(f"{'low' if kind == Q.MIN_BETWEEN else 'high'}{i}")
            return (end >= Q.typed_bound(rule.min_value, dtype)) & (end <= Q.typed_bound(rule.max_value, dtype))
        if kind == Q.MEAN_BETWEEN and Q.is_numeric(self.table, c):
            return within(F.try_divide(F.col(f"total{i}").cast("double"), F.col(f"numbers{i}")))
        if kind == Q.MEDIAN_BETWEEN and Q.is_numeric(self.table, c):
            return within(F.col(f"median_{c}"))
        return F.lit(False)


def year_records(table: DataFrame, name: str, rules: Sequence[Q.Rule], root: str) -> YearRecords:
    """Records that hold what the given rules of a table need."""
    columns = [c for c in table.columns if any(r.column_name == c for r in rules)]
    counted = [c for c in columns if any(r.column_name == c and r.expectation in _COUNTED for r in rules)]
    return YearRecords(f"{root}/{name}", table, DATED[name], columns, counted)


def quality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule's outcome after each year of its table; a rule for an unknown table fails without a year."""
    rules = Q.load_rules(read_source(spark, source_dir, "dq_rules"))
    root = new_workspace(spark, "quality-history")
    known = {t for t in {r.table_name for r in rules} & set(DATED) if path_exists(spark, table_path(source_dir, t))}

    def history(name: str) -> DataFrame:
        own = [r for r in rules if r.table_name == name]
        records = year_records(spark.read.parquet(table_path(source_dir, name)), name, own, root)
        records.record()
        return records.outcomes(own)

    unknown = spark.createDataFrame([(r.rule_id, None, False) for r in rules if r.table_name not in known], HISTORY_SCHEMA)
    return reduce(DataFrame.union, run_concurrently([lambda t=t: history(t) for t in sorted(known)]), unknown)
