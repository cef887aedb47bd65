"""Typing of the staged feeds into year-sliced ODS rows.

Each feed has a typing spec: the column that dates a row, the typed select
list, and for the warehouse the validity test that sends a row to quarantine.
Every typed frame carries an int `year` column, the calendar year of its date
column; rows without a date belong to no year and are left out.  When one
year is loaded, the year filter is a range on the raw column so that Parquet
skips row groups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions import parsing as P
from vaultline.functions import timeslice as TS


@dataclass(frozen=True)
class Typing:
    """How one staged feed becomes typed rows.

    columns: output name -> expression over the staged row, in output order.
    date: expression giving the row's date or time; its year is the row's year.
    prefilter: year -> a range predicate on raw columns, pushed to the scan.
    reject_column / valid: warehouse only; rows where `valid` is false are rejected
    and reported against `reject_column`.
    """

    feed: str
    source: str
    columns: tuple[tuple[str, Callable[[], Column]], ...]
    date: Callable[[], Column]
    prefilter: Callable[[int], Column]
    reject_column: str | None = None
    valid: Callable[[], Column] | None = None


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


LAKE: dict[str, Typing] = {
    "payment": Typing(
        "payment",
        "stg_payment",
        (
            ("user_id", _c("user_id")),
            ("pay_doc_type", _c("pay_doc_type")),
            ("pay_doc_num", _c("pay_doc_num")),
            ("account", _c("account")),
            ("phone", _c("phone")),
            ("billing_period", _c("billing_period")),
            ("pay_date", _c("pay_date")),
            ("sum", lambda: P.amount_whole_units("sum")),
        ),
        _c("pay_date"),
        lambda y: TS.in_year_date("pay_date", y),
    ),
    "billing": Typing(
        "billing",
        "stg_billing",
        (
            ("user_id", _c("user_id")),
            ("billing_period", _c("billing_period")),
            ("service", _c("service")),
            ("tariff", _c("tariff")),
            ("sum", lambda: P.amount_whole_units("sum")),
            ("created_at", lambda: F.to_date("created_at")),
        ),
        _c("created_at"),
        lambda y: TS.in_year_timestamp("created_at", y),
    ),
    "issue": Typing(
        "issue",
        "stg_issue",
        (
            ("user_id", lambda: P.int_id("user_id")),
            ("start_time", _c("start_time")),
            ("end_time", _c("end_time")),
            ("title", _c("title")),
            ("description", _c("description")),
            ("service", _c("service")),
        ),
        _c("start_time"),
        lambda y: TS.in_year_timestamp("start_time", y),
    ),
    "traffic": Typing(
        "traffic",
        "stg_traffic",
        (
            ("user_id", _c("user_id")),
            ("event", lambda: P.event_from_epoch_ms("timestamp")),
            ("device_id", _c("device_id")),
            ("device_ip_addr", _c("device_ip_addr")),
            ("bytes_sent", _c("bytes_sent")),
            ("bytes_received", _c("bytes_received")),
        ),
        lambda: P.event_from_epoch_ms("timestamp"),
        lambda y: TS.in_year_epoch_ms("timestamp", y),
    ),
}

WAREHOUSE: dict[str, Typing] = {
    "payment": Typing(
        "payment",
        "stg_payment",
        LAKE["payment"].columns[:-1] + (("sum", lambda: P.amount_decimal("sum")),),
        _c("pay_date"),
        lambda y: TS.in_year_date("pay_date", y),
        reject_column="sum",
        valid=lambda: P.amount_valid("sum"),
    ),
    "billing": Typing(
        "billing",
        "stg_billing",
        (
            ("user_id", _c("user_id")),
            ("billing_period", _c("billing_period")),
            ("service", _c("service")),
            ("tariff", _c("tariff")),
            ("sum", lambda: P.amount_decimal("sum")),
            ("created_at", _c("created_at")),
        ),
        _c("created_at"),
        lambda y: TS.in_year_timestamp("created_at", y),
        reject_column="sum",
        valid=lambda: P.amount_valid("sum"),
    ),
    "issue": Typing(
        "issue",
        "stg_issue",
        (
            ("user_id", lambda: P.int_id("user_id")),
            ("start_time", _c("start_time")),
            ("end_time", _c("end_time")),
            ("service", _c("service")),
            ("description", _c("description")),
            ("title", _c("title")),
        ),
        _c("start_time"),
        lambda y: TS.in_year_timestamp("start_time", y),
        reject_column="user_id",
        valid=lambda: P.int_id_valid("user_id"),
    ),
    "traffic": Typing(
        "traffic",
        "stg_traffic",
        (
            ("user_id", _c("user_id")),
            ("event", lambda: P.event_from_epoch_ms_whole_seconds("timestamp")),
            ("device_id", _c("device_id")),
            ("device_ip_addr", _c("device_ip_addr")),
            ("bytes_sent", _c("bytes_sent")),
            ("bytes_received", _c("bytes_received")),
        ),
        lambda: P.event_from_epoch_ms_whole_seconds("timestamp"),
        # Whole seconds truncate toward zero, so the raw range is widened by
        # under a second; the exact year test follows.
        lambda y: TS.in_year_epoch_ms("timestamp", y, slack_ms=999),
    ),
    "mdm": Typing(
        "mdm",
        "mdm_user",
        (
            ("id", _c("id")),
            ("legal_type", _c("legal_type")),
            ("district", _c("district")),
            ("registered_at", _c("registered_at")),
            ("billing_mode", _c("billing_mode")),
            ("is_vip", _c("is_vip")),
        ),
        _c("registered_at"),
        lambda y: TS.in_year_date("registered_at", y),
    ),
}


def _dated(staged: DataFrame, spec: Typing, year: int | None) -> DataFrame:
    if year is not None:
        staged = staged.where(spec.prefilter(year))
    dated = staged.withColumn("year", F.year(spec.date()).cast("int")).where(F.col("year").isNotNull())
    if year is not None:
        dated = dated.where(F.col("year") == F.lit(year))
    return dated


def typed_rows(staged: DataFrame, spec: Typing, year: int | None = None) -> DataFrame:
    """Typed rows of the feed, with their year; one year only when `year` is given.

    For the warehouse rules, rejected rows are left out (see rejected_rows).
    """
    dated = _dated(staged, spec, year)
    if spec.valid is not None:
        dated = dated.where(spec.valid())
    return dated.select(*[expr().alias(name) for name, expr in spec.columns], "year")


def rejected_rows(staged: DataFrame, spec: Typing, year: int | None = None) -> DataFrame:
    """Dated rows that strict typing cannot accept, unchanged, with feed, column and year."""
    if spec.valid is None:
        raise ValueError(f"feed {spec.feed} has no strict typing")
    dated = _dated(staged, spec, year)
    return dated.where(~spec.valid()).select(
        *staged.columns,
        F.lit(spec.feed).alias("feed"),
        F.lit(spec.reject_column).alias("column_name"),
        F.col(spec.reject_column).cast("string").alias("raw_value"),
        "year",
    )
