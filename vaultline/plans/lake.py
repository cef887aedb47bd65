"""Lake load: type four staged feeds into year partitions and rebuild the traffic mart.

Tables, all Parquet folders partitioned by `year` under one lake root:
ods_payment, ods_billing, ods_issue, ods_traffic and dm_user_traffic.  A
yearly run replaces partition Y of all five and leaves the other years alone,
clearing Y even when the feeds no longer hold rows for it.  The mart is built
last, from the traffic partition just written, never from the staged feed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators import marts
from vaultline.operators.conform import LAKE, typed_rows
from vaultline.session import new_workspace
from vaultline.sources.jobs import run_concurrently
from vaultline.sources import storage
from vaultline.sources.tables import SCHEMAS, read_source

LAKE_FEEDS = ("payment", "billing", "issue", "traffic")
MART = "dm_user_traffic"


def ods_table(feed: str) -> str:
    return f"ods_{feed}"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


_SCHEMAS: dict[str, T.StructType] = {}


def lake_schema(spark: SparkSession, table: str) -> T.StructType:
    """Declared schema of a lake table, derived once from its typing spec."""
    if table not in _SCHEMAS:
        traffic = typed_rows(spark.createDataFrame([], SCHEMAS["stg_traffic"]), LAKE["traffic"])
        if table == MART:
            _SCHEMAS[table] = marts.user_traffic(traffic).schema
        else:
            feed = table.removeprefix("ods_")
            _SCHEMAS[table] = typed_rows(spark.createDataFrame([], SCHEMAS[LAKE[feed].source]), LAKE[feed]).schema
    return _SCHEMAS[table]


def read_lake_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return storage.read_table(spark, table_path(root, table), lake_schema(spark, table))


def load_lake_year(spark: SparkSession, staged: dict[str, DataFrame], root: str, year: int) -> DataFrame:
    """Replace year `year` in the four lake ODS tables and the traffic mart.

    Returns (table_name, rows): the rows now in partition `year` of each table.
    Running it again for the same year leaves the same tables.
    """
    def one(feed: str) -> tuple[str, int]:
        rows = typed_rows(staged[LAKE[feed].source], LAKE[feed], year)
        return ods_table(feed), storage.overwrite_year(rows, table_path(root, ods_table(feed)), year)

    counts = dict(run_concurrently([lambda f=f: one(f) for f in LAKE_FEEDS]))
    traffic_year = read_lake_table(spark, root, ods_table("traffic")).where(F.col("year") == year)
    counts[MART] = storage.overwrite_year(marts.user_traffic(traffic_year), table_path(root, MART), year)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def load_lake_all_years(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    root: str,
    feeds: Iterable[str] = LAKE_FEEDS,
) -> list[int]:
    """Load every year present in the feeds in one write per table.

    Equivalent to running load_lake_year for each such year, in any order: a
    year filled by one feed but not by another leaves the other's partition
    empty.  The mart is rebuilt from the written traffic table when traffic is
    among the feeds.  Returns the years loaded.
    """
    feeds = tuple(feeds)

    def one(feed: str) -> tuple[str, list[int]]:
        rows = typed_rows(staged[LAKE[feed].source], LAKE[feed])
        return ods_table(feed), storage.overwrite_years(rows, table_path(root, ods_table(feed)))

    filled = dict(run_concurrently([lambda f=f: one(f) for f in feeds]))
    years = sorted({y for ys in filled.values() for y in ys})
    for feed in feeds:
        path = table_path(root, ods_table(feed))
        stale = [y for y in years if y not in filled[ods_table(feed)] and storage.path_exists(spark, f"{path}/year={y}")]
        if stale:
            template = typed_rows(staged[LAKE[feed].source], LAKE[feed]).limit(0)
            storage.overwrite_years(template, path, stale)
    if "traffic" in feeds:
        mart = marts.user_traffic(read_lake_table(spark, root, ods_table("traffic")))
        storage.overwrite_years(mart, table_path(root, MART), years)
    return years


def partition_sizes(spark: SparkSession, root: str, tables: Iterable[str]) -> DataFrame:
    """(table_name, year, rows) of every non-empty partition of the given lake tables."""
    parts = [
        read_lake_table(spark, root, t).groupBy("year").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.col("year").cast("int").alias("year"), "rows"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)


def staged_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four staged feeds of the lake, by input table name."""
    return {LAKE[f].source: read_source(spark, source_dir, LAKE[f].source) for f in LAKE_FEEDS}


_LAKE_COLUMNS = {
    "payment": ["user_id", "pay_doc_type", "pay_doc_num", "account", "phone", "billing_period", "pay_date", "sum", "year"],
    "billing": ["user_id", "billing_period", "service", "tariff", "sum", "created_at", "year"],
    "issue": ["user_id", "start_time", "end_time", "title", "description", "service", "year"],
    "traffic": ["user_id", "event", "device_id", "device_ip_addr", "bytes_sent", "bytes_received", "year"],
}


def _lake_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    root = new_workspace(spark, f"lake-{feed}")
    load_lake_all_years(spark, staged_inputs(spark, source_dir), root, feeds=(feed,))
    return read_lake_table(spark, root, ods_table(feed)).select(*_LAKE_COLUMNS[feed])


def lake_payment_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments typed by the lake rules, every year, as written to ods_payment."""
    return _lake_feed(spark, source_dir, "payment")


def lake_billing_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing charges typed by the lake rules, every year, as written to ods_billing."""
    return _lake_feed(spark, source_dir, "billing")


def lake_issue_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support tickets typed by the lake rules, every year, as written to ods_issue."""
    return _lake_feed(spark, source_dir, "issue")


def lake_traffic_ods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic records typed by the lake rules, every year, as written to ods_traffic."""
    return _lake_feed(spark, source_dir, "traffic")


def user_traffic_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and user: largest, smallest and mean bytes received, as written to dm_user_traffic."""
    root = new_workspace(spark, "lake-mart")
    load_lake_all_years(spark, staged_inputs(spark, source_dir), root, feeds=("traffic",))
    return read_lake_table(spark, root, MART).select(
        F.col("year").cast("int").alias("year"),
        "user_id",
        "max_bytes_received",
        "min_bytes_received",
        "avg_bytes_received",
    )


def lake_load_year(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """One yearly lake run for `year` into a fresh lake; rows now in each table's partition."""
    root = new_workspace(spark, "lake-year")
    return load_lake_year(spark, staged_inputs(spark, source_dir), root, year)


def lake_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lake load of every year present in the feeds; rows per table and non-empty year."""
    root = new_workspace(spark, "lake-backfill")
    load_lake_all_years(spark, staged_inputs(spark, source_dir), root)
    tables = [ods_table(f) for f in LAKE_FEEDS] + [MART]
    return partition_sizes(spark, root, tables)
