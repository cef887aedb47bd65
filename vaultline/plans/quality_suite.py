"""The data-quality suite over the staged tables, driven by the rule table.

Each check query evaluates the rules of one expectation; the suite evaluates
them all.  Tables are read as stored, every row counted.  The approximate
variants answer distinct counts with HyperLogLog++ and medians with a quantile
sketch, so they read each table once with bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import quality as Q
from vaultline.sources.storage import path_exists
from vaultline.sources.tables import read_source, table_path


def _tables(spark: SparkSession, source_dir: str, rules: list[Q.Rule]) -> dict[str, DataFrame]:
    names = sorted({r.table_name for r in rules})
    return {n: spark.read.parquet(table_path(source_dir, n)) for n in names if path_exists(spark, table_path(source_dir, n))}


def run_suite(spark: SparkSession, source_dir: str, approx: bool = False, expectation: str | None = None) -> DataFrame:
    """Evaluate the rules of dq_rules (optionally of one expectation) against the tables they name."""
    rules = Q.load_rules(read_source(spark, source_dir, "dq_rules"))
    if expectation is not None:
        rules = [r for r in rules if r.expectation == expectation]
    return Q.evaluate(spark, rules, _tables(spark, source_dir, rules), approx=approx)


def _check(spark: SparkSession, source_dir: str, expectation: str, observed: str, cast: str) -> DataFrame:
    res = run_suite(spark, source_dir, expectation=expectation)
    return res.select("rule_id", "table_name", "column_name", F.col(observed).cast(cast).alias("observed"), "success")


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule's outcome: rule_id and success."""
    return run_suite(spark, source_dir).select("rule_id", "success")


def row_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables have exactly the expected number of rows."""
    return _check(spark, source_dir, Q.ROW_COUNT, "observed_count", "bigint")


def column_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables have exactly the expected number of columns."""
    return _check(spark, source_dir, Q.COLUMN_COUNT, "observed_count", "bigint")


def column_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables' column names match the expected list, in order."""
    return _check(spark, source_dir, Q.COLUMNS_ORDERED, "observed_text", "string")


def not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns hold no NULL values."""
    return _check(spark, source_dir, Q.NOT_NULL, "observed_count", "bigint")


def unique_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct counts lie within bounds."""
    return _check(spark, source_dir, Q.UNIQUE_COUNT, "observed_count", "bigint")


def distinct_set_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values equal the expected set exactly."""
    return _check(spark, source_dir, Q.DISTINCT_SET, "observed_count", "bigint")


def values_between_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every date or time value lies within the datetime range."""
    return _check(spark, source_dir, Q.VALUES_BETWEEN, "observed_count", "bigint")


def min_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column minima lie within bounds."""
    return _check(spark, source_dir, Q.MIN_BETWEEN, "observed_text", "string")


def max_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column maxima lie within bounds."""
    return _check(spark, source_dir, Q.MAX_BETWEEN, "observed_text", "string")


def mean_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column means lie within bounds; text amounts are read as numbers."""
    return _check(spark, source_dir, Q.MEAN_BETWEEN, "observed_number", "double")


def median_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact column medians lie within bounds."""
    return _check(spark, source_dir, Q.MEDIAN_BETWEEN, "observed_number", "double")


def approx_median_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medians from a quantile sketch (rank error under 1%) lie within bounds."""
    res = run_suite(spark, source_dir, approx=True, expectation=Q.MEDIAN_BETWEEN)
    return res.select("rule_id", F.col("observed_number").alias("observed"), "success")


def approx_unique_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct counts (about 2% relative error) lie within bounds."""
    res = run_suite(spark, source_dir, approx=True, expectation=Q.UNIQUE_COUNT)
    return res.select("rule_id", F.col("observed_number").alias("observed"), "success")
