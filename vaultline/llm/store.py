"""Reading the input tables, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.session import new_workspace


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def written(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """The rows of df, written once as Parquet in the shared folder and read from there.

    Later jobs read the table instead of running df again, and lost executors
    cost only their own tasks.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    writer = df.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text_col)).alias("n")).first()["n"] or 0
