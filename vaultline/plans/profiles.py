"""Profiles of the staged tables: what each column holds, as a base for data-quality thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators.medians import medians_of_counts
from vaultline.operators.quality import exact_mean, numeric_values
from vaultline.session import new_workspace
from vaultline.sources.jobs import run_concurrently
from vaultline.sources.tables import table_path

TABLES = ("stg_payment", "stg_billing", "stg_issue", "stg_traffic", "mdm_user")
# Longer texts are told apart by their SHA-256, which is what gets shuffled.
_SHORT_TEXT = 64

PROFILE_SCHEMA = (
    "table_name string, column_name string, position int, row_count bigint, null_count bigint, distinct_count bigint, "
    "min_value string, max_value string, mean_value double, median_value double"
)


def _has_numbers(df: DataFrame, column: str) -> bool:
    return column == "sum" or isinstance(df.schema[column].dataType, T.IntegralType)


def _told_apart(df: DataFrame, column: str) -> Column:
    text = F.col(column).cast("string")
    if not isinstance(df.schema[column].dataType, T.StringType):
        return text
    return F.when(F.octet_length(text) <= _SHORT_TEXT, text).otherwise(F.concat(F.lit("#"), F.sha2(text, 256)))


def profile(df: DataFrame, name: str) -> list[tuple]:
    """One tuple of PROFILE_SCHEMA for each column of df.

    One pass without a shuffle gives counts, bounds and means.  A second one counts
    the values of all columns together; distinct counts and medians come from its
    result.  NULLs count as such only; a column without values has no bounds, mean or median.
    """
    spark = df.sparkSession
    measures = {}
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        measures |= {f"null{i}": F.count_if(col.isNull()), f"min{i}": F.min(col).cast("string"), f"max{i}": F.max(col).cast("string")}
        if _has_numbers(df, c):
            measures[f"mean{i}"] = exact_mean(numeric_values(df, c), df.schema[c].dataType)
    whole = df.agg(F.count("*").alias("rows"), *(m.alias(k) for k, m in measures.items())).first()

    def value(i: int, c: str) -> Column:
        number = numeric_values(df, c).cast("decimal(38,2)") if _has_numbers(df, c) else F.lit(None).cast("decimal(38,2)")
        return F.struct(F.lit(str(i)).alias("name"), _told_apart(df, c).alias("text"), number.alias("v"))

    values = df.select(F.inline(F.array(*(value(i, c) for i, c in enumerate(df.columns))))).where(F.col("text").isNotNull())
    counts = values.groupBy("name", "text", "v").agg(F.count("*").alias("n"))
    path = new_workspace(spark, "value-counts")
    counts.write.mode("append").parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    distinct = {r["name"]: r["n"] for r in counts.groupBy("name").agg(F.count("*").alias("n")).collect()}
    medians = medians_of_counts(counts.where(F.col("v").isNotNull()).select("name", "v", "n"))
    return [
        (
            *(name, c, i + 1, whole["rows"], whole[f"null{i}"], distinct.get(str(i), 0), whole[f"min{i}"], whole[f"max{i}"]),
            *(whole[f"mean{i}"] if f"mean{i}" in measures else None, medians.get(str(i))),
        )
        for i, c in enumerate(df.columns)
    ]


def table_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, distinct values, bounds, mean and exact median of every column of the feeds and the customer master."""
    jobs = [lambda t=t: profile(spark.read.parquet(table_path(source_dir, t)), t) for t in TABLES]
    return spark.createDataFrame([row for rows in run_concurrently(jobs) for row in rows], PROFILE_SCHEMA)
