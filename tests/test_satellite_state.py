"""The state tables beside the satellites, and feeds with times in far years."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vaultline.functions.timeslice import LoadTime, epoch_ms
from vaultline.plans import warehouse as W
from vaultline.plans.satellite_state import read_state, stored_states, state_folder, write_state
from vaultline.specs import FULL_MODEL

from .conftest import TABLES


def plain_state(rows: list, sat) -> set[tuple]:
    newest = {}
    for r in rows:
        if r[sat.parent] is not None:
            newest[r[sat.parent]] = max(newest.get(r[sat.parent], r["load_date"]), r["load_date"])
    return {(r[sat.parent], r[sat.hashdiff], r["load_date"]) for r in rows if newest.get(r[sat.parent]) == r["load_date"]}


def test_states_after_every_yearly_load(spark, data_dir, scratch):
    staged = W.staged_inputs(spark, os.path.join(data_dir, "odd"), ("payment", "traffic"))
    sats = [s for s in FULL_MODEL.sats if s.feed in staged]
    for year in (2015, 2016, 2017):
        W.load_warehouse_year(spark, staged, scratch, year, tables=[s.table for s in sats])
        for sat in sats:
            stored = W.read_vault(spark, scratch, sat.table)
            state = read_state(stored, scratch, sat)
            assert {tuple(r) for r in state.collect()} == plain_state(stored.collect(), sat)
            # The next load reads the state alone, not the satellite.
            assert stored_states(spark, state_folder(scratch, sat))[-1] == LoadTime.of_year(year)
            assert all("_state/after_" in f for f in state.inputFiles())
    # A load that stopped before it stored its state is seen all the same.
    sat = sats[0]
    W.storage.append_rows(stored.sparkSession.createDataFrame([("p", "h")], "user_pk string, user_hashdiff string").withColumn("load_date", LoadTime.of_year(2018).column()), f"{scratch}/{sat.table}")
    stored = W.read_vault(spark, scratch, sat.table)
    assert {tuple(r) for r in read_state(stored, scratch, sat).collect()} == plain_state(stored.collect(), sat)


def test_states_after_a_backfill(spark, data_dir):
    got = W.satellite_states(spark, os.path.join(data_dir, "odd")).collect()
    assert {r["table_name"] for r in got} == {s.table for s in FULL_MODEL.sats}
    keys = [tuple(r)[:3] for r in got]
    assert len(keys) == len(set(keys)) and all(k[1] for k in keys)


def test_load_times_of_any_year(spark):
    times = [LoadTime(-5), LoadTime(33), LoadTime.of_year(1969), LoadTime(2017, "01-01 00:00:01.000000"), LoadTime.of_year(52971)]
    assert times == sorted(times)
    got = spark.range(1).select(*(F.unix_micros(t.column().cast("timestamp")).alias(str(i)) for i, t in enumerate(times))).first()
    assert list(got) == [epoch_ms(t.year) * 1000 + 1_000_000 * ("00:00:01" in t.rest) for t in times]


@pytest.fixture(scope="module")
def far_source(spark, data_dir, tmp_path_factory):
    """The odd tables with one traffic time in microseconds, which is a day in the year 52971."""
    folder = str(tmp_path_factory.mktemp("far"))
    for t in TABLES:
        rows = spark.read.parquet(os.path.join(data_dir, "odd", f"{t}.parquet"))
        if t == "stg_traffic":
            rows = rows.unionByName(rows.where("timestamp > 1600000000000 and user_id is not null").limit(1).withColumns({"timestamp": F.lit(1_609_459_200_000_000), "device_ip_addr": F.lit("10.250.250.250")}))
        rows.write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_states_are_not_shuffled_again_to_be_stored(spark, scratch, monkeypatch):
    sat = next(s for s in FULL_MODEL.sats if s.name == "user")
    stored = spark.range(20).selectExpr("string(id % 5) AS user_pk", "string(id) AS user_hashdiff", "make_timestamp_ntz(int(2014 + id % 2), 1, 1, 0, 0, 0) AS load_date")
    dealt = []
    monkeypatch.setattr(W.storage, "balanced", lambda rows, *cols: dealt.append(rows) or rows)
    write_state(stored, scratch, sat, LoadTime.of_year(2014))
    assert not dealt
    assert {tuple(r) for r in read_state(stored, scratch, sat).collect()} == plain_state(stored.collect(), sat)
