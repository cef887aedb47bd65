"""Customer reports, link facts, points in time and the corrected vault against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.operators.conform import WAREHOUSE, typed_rows
from vaultline.plans import customers
from vaultline.plans import warehouse as W
from vaultline.specs import FULL_MODEL


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def _typed(spark, source, feed) -> set:
    """Distinct typed rows of a feed."""
    return set(typed_rows(W.staged_inputs(spark, source, (feed,))[feed], WAREHOUSE[feed]).collect())


def test_year_summary(spark, source):
    want: dict = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0), 0, 0, 0])
    for feed, at in (("payment", 0), ("billing", 2), ("issue", 4)):
        for r in _typed(spark, source, feed):
            row = want[r["year"], r["user_id"]]
            row[at] += 1
            if feed != "issue":
                row[at + 1] += r["sum"] or 0
    for r in _typed(spark, source, "traffic"):
        row = want[r["year"], r["user_id"]]
        row[5] += r["bytes_sent"] or 0
        row[6] += r["bytes_received"] or 0
    master = {r["id"]: tuple(r[c] for c in customers.PROFILE) for r in spark.read.parquet(f"{source}/mdm_user.parquet").collect()}
    got = customers.customer_year_summary(spark, source).collect()
    assert {(r["year"], r["user_id"]): list(r[6:]) for r in got} == dict(want)
    assert len(got) == len(want)
    assert all(tuple(r[2:6]) == master.get(r["user_id"], (None,) * 4) for r in got)


def test_period_balance(spark, source):
    want: dict = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for at, feed in enumerate(("billing", "payment")):
        for r in _typed(spark, source, feed):
            period = (r["billing_period"] or "").strip(" ").upper() or None
            want[r["user_id"], period][at] += r["sum"] or 0
    got = customers.customer_period_balance(spark, source).collect()
    assert {(r["user_id"], r["billing_period"]): [r["charged"], r["paid"]] for r in got} == dict(want)
    assert len(got) == len(want) and all(r["balance"] == r["charged"] - r["paid"] for r in got)


def test_corrected_vault(spark, source, scratch):
    counts = W.build_corrected_vault(spark, source, scratch)
    stages = W.stages_from_inputs(spark, source, W.FEEDS)
    for hub in FULL_MODEL.hubs:
        keys = {r[0] for f in hub.feeds for r in stages[f].select(hub.pk).distinct().collect()} - {None}
        assert counts[hub.table] == len(keys)
    for link in FULL_MODEL.links:
        assert counts[link.table] == stages[link.feed].where(F.col(link.pk).isNotNull()).select(*link.columns, "year").distinct().count()
    for sat in FULL_MODEL.sats:
        rows = {tuple(r) for r in stages[sat.feed].select("year", sat.parent, sat.hashdiff, *sat.columns).collect()}
        newest: dict = {}
        stored = 0
        for year in sorted({r[0] for r in rows}):
            added = [r for r in rows if r[0] == year and r[1] is not None and (r[2] is None or r[2] not in newest.get(r[1], ()))]
            stored += len(added)
            changed = defaultdict(set)
            for r in added:
                changed[r[1]].add(r[2])
            newest.update(changed)
        assert counts[sat.table] == stored, sat.table


def test_range_of_years_equals_single_runs_but_for_its_load_dates(spark, source):
    got = W.warehouse_load_year_range(spark, source, 2016, 2017).collect()
    assert len(got) == 44
    one = {r["table_name"]: r["rows"] for r in W.warehouse_load_year(spark, source, 2016).collect()}
    assert {r["table_name"]: r["rows"] for r in got if r["year"] == 2016} == one
    dates = {2016: dt.datetime(2018, 1, 1), 2017: dt.datetime(2018, 1, 2)}
    assert all(r["load_date"] == (dates[r["year"]] if r["rows"] and r["table_name"].startswith("dds_") else None) for r in got)


def test_given_load_date_is_on_every_appended_row(spark, source, scratch):
    when = dt.datetime(2021, 5, 6, 7, 8, 9)
    W.load_warehouse_year(spark, W.staged_inputs(spark, source), scratch, 2016, load_date=when)
    for table in FULL_MODEL.tables:
        assert {r[0] for r in W.read_vault(spark, scratch, table).select("load_date").distinct().collect()} <= {when}, table
