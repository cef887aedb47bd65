"""Customer reports over the warehouse's typed feeds.

Reports on money count rows of a feed that are equal in every column once, because
feeds repeat rows when they are delivered again.  Each feed is reduced to one
partial row per customer before the feeds meet, so they are combined by one
more aggregate and never joined with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import normalised
from vaultline.operators.conform import WAREHOUSE, typed_rows
from vaultline.operators.running import place_chunk, placed_in_order, running_totals
from vaultline.plans.warehouse import staged_inputs
from vaultline.sources.tables import read_source

PROFILE = ("legal_type", "district", "billing_mode", "is_vip")

_MONEY, _BYTES = "decimal(28,2)", "decimal(38,0)"
_YEAR_MEASURES = {
    "payments": "bigint",
    "paid": _MONEY,
    "charges": "bigint",
    "charged": _MONEY,
    "tickets": "bigint",
    "bytes_sent": _BYTES,
    "bytes_received": _BYTES,
}


def _distinct_rows(staged: dict[str, DataFrame], feed: str) -> DataFrame:
    return typed_rows(staged[feed], WAREHOUSE[feed]).distinct().withColumn("user_id", F.col("user_id").cast("bigint"))


def _totals(parts: list[DataFrame], keys: list[str], measures: dict[str, str]) -> DataFrame:
    """One row per key with the sum of every measure over all parts, 0 where there is nothing to add."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in measures.items()])


def year_summary(staged: dict[str, DataFrame], master: DataFrame) -> DataFrame:
    """One row per (year, customer) found in a feed, with counts, totals and the master profile.

    Rows without a customer id form a group of their own, without a profile.
    """

    def per_year(feed: str, *measures: Column) -> DataFrame:
        return _distinct_rows(staged, feed).groupBy("year", "user_id").agg(*measures)

    rows = F.count(F.lit(1))
    parts = [
        per_year("payment", rows.alias("payments"), F.sum("sum").alias("paid")),
        per_year("billing", rows.alias("charges"), F.sum("sum").alias("charged")),
        per_year("issue", rows.alias("tickets")),
        per_year("traffic", *[F.sum(F.col(c).cast(_BYTES)).alias(c) for c in ("bytes_sent", "bytes_received")]),
    ]
    totals = _totals(parts, ["year", "user_id"], _YEAR_MEASURES)
    profile = master.select(F.col("id").alias("user_id"), *PROFILE)
    return totals.join(profile, "user_id", "left").select("year", "user_id", *PROFILE, *_YEAR_MEASURES)


def period_balance(staged: dict[str, DataFrame]) -> DataFrame:
    """Charged and paid per (customer, billing period); a positive balance is a debt.

    Periods are compared as the vault's keys are: trimmed and upper-cased.  A
    missing customer or period is a value of its own, so no amount is lost.
    """
    parts = [
        _distinct_rows(staged, feed)
        .groupBy("user_id", normalised("billing_period").alias("billing_period"))
        .agg(F.sum("sum").alias(measure))
        for feed, measure in (("billing", "charged"), ("payment", "paid"))
    ]
    totals = _totals(parts, ["user_id", "billing_period"], {"charged": _MONEY, "paid": _MONEY})
    return totals.withColumn("balance", (F.col("charged") - F.col("paid")).cast(_MONEY))


def unpaid_charges(staged: dict[str, DataFrame]) -> DataFrame:
    """(user_id, debt_date, debt, unpaid): days whose debts stay open when all credits settle the oldest day first.

    Charges and refunds are debts; payments and negative charges are credits,
    whatever their dates.  Rows without a customer or an amount have no part.
    """
    charges, payments = (_distinct_rows(staged, feed) for feed in ("billing", "payment"))
    owed = charges.select("user_id", F.to_date("created_at").alias("debt_date"), "sum").union(payments.select("user_id", "pay_date", -F.col("sum")))
    owed = owed.where("user_id is not null and sum <> 0")
    # Credits of a customer stand in front of all days, as one row without a date.
    day = F.when(F.col("sum") > 0, F.col("debt_date"))
    days = owed.groupBy("user_id", day.alias("debt_date")).agg(F.sum("sum").cast(_MONEY).alias("debt"))
    # A customer has one row a day at most, so even the busiest one's window is small.
    so_far = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("debt_date")).rowsBetween(Window.unboundedPreceding, 0)
    left = days.withColumn("open", F.sum("debt").over(so_far)).where("debt_date is not null and open > 0")
    return left.select("user_id", "debt_date", "debt", F.least("debt", "open").cast(_MONEY).alias("unpaid"))


def address_periods(traffic: DataFrame) -> DataFrame:
    """(user_id, address, first_seen, last_seen, records): when a customer used a network address.

    A period ends where a record of the customer with another address lies strictly
    between two uses.  So an address is in one period as long as it appears at each
    successive moment at which the customer was active: the number of the moment and
    the number of the use then grow together.  Both are counted in chunks, since one
    customer may hold a large part of all records.
    """
    seen = traffic.select(F.col("user_id").cast("bigint").alias("user_id"), normalised("device_ip_addr").alias("address"), "event")
    seen = seen.where("user_id is not null and address is not null").groupBy("user_id", "address", "event").agg(F.count("*").alias("n"))

    def numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        placed = placed_in_order(rows, [*keys, "event"], rows.columns)
        return running_totals(placed, keys, place_chunk(), ["place"], {name: F.lit(1)}).drop("place")

    moments = numbered(seen.select("user_id", "event").distinct(), ["user_id"], "moment")
    uses = numbered(seen.join(moments, ["user_id", "event"]), ["user_id", "address"], "use")
    periods = uses.groupBy("user_id", "address", (F.col("moment") - F.col("use")).alias("period"))
    found = periods.agg(F.min("event").alias("first_seen"), F.max("event").alias("last_seen"), F.sum("n").alias("records"))
    return found.drop("period")


def customer_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, charges, tickets and traffic of every customer and year, beside the master profile."""
    staged = staged_inputs(spark, source_dir, ("payment", "billing", "issue", "traffic"))
    return year_summary(staged, read_source(spark, source_dir, "mdm_user"))


def customer_period_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debts, overpayments and payments without a charge, per customer and billing period."""
    return period_balance(staged_inputs(spark, source_dir, ("billing", "payment")))


def customer_unpaid_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which days' charges customers still owe, and how much of them."""
    return unpaid_charges(staged_inputs(spark, source_dir, ("billing", "payment")))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period in which a customer used a network address, to tell who had it at a given time."""
    return address_periods(typed_rows(staged_inputs(spark, source_dir, ("traffic",))["traffic"], WAREHOUSE["traffic"]))
