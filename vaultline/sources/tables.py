"""Schemas and readers of the staged input tables.

Inputs are read with an explicit schema, never inferred, so a changed file is
caught at read time and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MDM_USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("legal_type", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("registered_at", T.DateType()),
        T.StructField("billing_mode", T.StringType()),
        T.StructField("is_vip", T.BooleanType()),
    ]
)

STG_PAYMENT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("pay_doc_type", T.StringType()),
        T.StructField("pay_doc_num", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("billing_period", T.StringType()),
        T.StructField("pay_date", T.DateType()),
        T.StructField("sum", T.StringType()),
    ]
)

STG_BILLING = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("billing_period", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("tariff", T.StringType()),
        T.StructField("sum", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

STG_ISSUE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("service", T.StringType()),
    ]
)

STG_TRAFFIC = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("device_ip_addr", T.StringType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("bytes_received", T.LongType()),
    ]
)

LAUNCH_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

DQ_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("expectation", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("value_set", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "mdm_user": MDM_USER,
    "stg_payment": STG_PAYMENT,
    "stg_billing": STG_BILLING,
    "stg_issue": STG_ISSUE,
    "stg_traffic": STG_TRAFFIC,
    "launch_docs": LAUNCH_DOCS,
    "dq_rules": DQ_RULES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one input table of the folder; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))
