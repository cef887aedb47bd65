"""Vault loaders: hash vectors, small worked cases, satellites against a plain-Python
year loop, backfill against yearly runs, and a retry after a stopped run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key
from vaultline.operators import vault as V
from vaultline.plans import warehouse as W
from vaultline.sources import storage
from vaultline.specs import FULL_MODEL, PAYMENTS_MODEL, HubSpec, SatSpec

from .conftest import _norm, rows_of_spark


def test_hash_vectors(spark):
    df = spark.createDataFrame(
        [(10, None, None), (None, " visa ", None), (None, "тариф", None), (None, None, None), (None, "  ", None), (None, "", None)],
        "n bigint, s string, t string",
    )
    got = [r[0] for r in df.select(F.coalesce(hash_key("n"), hash_key("s")).alias("h")).collect()]
    assert got == [
        "d3d9446802a44259755d38e6d163e820",
        "93d207a5540aa38f404ae593385a7b64",
        "90115ba68468cd0dd5a3c290b055c7be",
        None,
        None,
        None,
    ]
    composite = spark.createDataFrame(
        [(10, "2020-01", "Visa"), (10, None, None), (None, "", "fl-1"), (None, " ", None)],
        "a bigint, b string, c string",
    )
    got = [r[0] for r in composite.select(hash_key("a", "b", "c")).collect()]
    assert got[0] == "b4923d30bd9103697dae70c2d317049c"
    pair = spark.createDataFrame([(10, None), ("", "fl-1"), (None, " ")], "a string, b string")
    got = [r[0] for r in pair.select(hash_key("a", "b")).collect()]
    assert got == ["76d4f235ae9fe2bdcf9213a3b52047b3", "2d06825e6c3236259b5ac7703494444f", None]


def _stage_rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_hub_keeps_first_year_and_one_null_row_per_year(spark):
    hub = HubSpec("pay_doc_type", ("payment",))
    schema = "pay_doc_type_pk string, pay_doc_type_key string, record_source string, year int"
    rows = [
        ("h_visa", "visa", "payment - data lake", 2019),
        ("h_visa", " VISA ", "payment - data lake", 2019),
        ("h_mir", "MIR", "payment - data lake", 2019),
        ("h_visa", "Visa", "payment - data lake", 2020),
        ("h_master", "MASTER", "payment - data lake", 2020),
        (None, "", "payment - data lake", 2020),
        (None, None, "payment - data lake", 2020),
    ]
    stages = {"payment": _stage_rows(spark, rows, schema)}
    got = rows_of_spark(V.first_seen_hub_rows(V.hub_candidates(stages, hub), hub))
    assert got == sorted(
        [
            ("h_visa", " VISA ", "2020-01-01 00:00:00", "payment - data lake"),
            ("h_mir", "MIR", "2020-01-01 00:00:00", "payment - data lake"),
            ("h_master", "MASTER", "2021-01-01 00:00:00", "payment - data lake"),
            (None, "", "2021-01-01 00:00:00", "payment - data lake"),
        ],
        key=repr,
    )


def test_link_keeps_only_first_year_rows(spark):
    link = FULL_MODEL.links[4]
    schema = (
        "user_device_pk string, user_pk string, device_id_pk string, effective_from timestamp_ntz, "
        "bytes_sent bigint, bytes_received bigint, load_date timestamp_ntz, record_source string, year int"
    )
    t = dt.datetime

    def row(pk, when, year):
        return (pk, "u1", "d", when, 1, 2, t(year + 1, 1, 1), "traffic - data lake", year)

    rows = [
        row("k1", t(2019, 1, 1), 2019),
        row("k1", t(2019, 1, 1), 2019),
        row("k1", t(2019, 2, 1), 2019),
        row("k1", t(2020, 3, 1), 2020),
        row("k2", t(2020, 4, 1), 2020),
        row(None, t(2019, 5, 1), 2019),
        row(None, t(2020, 5, 1), 2020),
    ]
    batch = V.link_batch(_stage_rows(spark, rows, schema), link)
    got = V.first_year_link_rows(batch, link).select("user_device_pk", "year").collect()
    assert sorted((r[0] or "", r[1]) for r in got) == [("", 2019), ("", 2020), ("k1", 2019), ("k1", 2019), ("k2", 2020)]


SAT_USER = FULL_MODEL.sats[0]


def _sat_stage(spark, rows):
    schema = "user_pk string, user_hashdiff string, phone string, effective_from date, load_date timestamp_ntz, record_source string, year int"
    return spark.createDataFrame(rows, schema)


def _load_years(spark, scratch, stage, sat: SatSpec, years):
    path = f"{scratch}/{sat.table}"
    added = []
    for y in years:
        batch = V.sat_batch(stage.where(F.col("year") == y), sat)
        stored = storage.read_table(spark, path, batch.schema)
        added.append(storage.append_rows(V.new_sat_rows(batch, stored, sat), path))
    return added


def test_satellite_change_rule_worked_case(spark, scratch):
    d = dt.date
    t = dt.datetime

    def row(phone, day, year, load=None):
        return ("u1", f"hd_{phone}", phone, day, load or t(year + 1, 1, 1), "payment - data lake", year)

    stage = _sat_stage(
        spark,
        [
            row("A", d(2019, 1, 5), 2019),
            row("A", d(2019, 2, 5), 2019),
            row("A", d(2020, 1, 5), 2020),
            row("B", d(2020, 6, 5), 2020),
            row("A", d(2021, 1, 5), 2021),
        ],
    )
    assert _load_years(spark, scratch, stage, SAT_USER, [2019, 2020]) == [2, 1]
    # The same year again with a later load_date stores A again: the rule is not idempotent.
    rerun = stage.where(F.col("year") == 2020).withColumn("load_date", F.lit(t(2021, 1, 1, 0, 0, 1)))
    assert _load_years(spark, scratch, rerun, SAT_USER, [2020]) == [1]
    assert _load_years(spark, scratch, stage, SAT_USER, [2021]) == [0]


def test_pay_hashdiff_of_another_user_suppresses_a_row(spark, scratch):
    sat = FULL_MODEL.sats[1]
    schema = (
        "user_pk string, pay_doc_type_pk string, pay_hashdiff string, pay_doc_num bigint, "
        "effective_from date, load_date timestamp_ntz, record_source string, year int"
    )
    t, d = dt.datetime, dt.date
    first = [("u1", "visa", "hd7", 7, d(2019, 3, 1), t(2020, 1, 1), "payment - data lake", 2019)]
    with_u1 = first + [
        ("u2", "visa", "hd7", 7, d(2020, 3, 1), t(2021, 1, 1), "payment - data lake", 2020),
        ("u1", "visa", "hd8", 8, d(2020, 3, 1), t(2021, 1, 1), "payment - data lake", 2020),
    ]
    stage = spark.createDataFrame(with_u1, schema)
    assert _load_years(spark, scratch + "/a", stage, sat, [2019, 2020]) == [1, 1]
    stored = spark.read.parquet(f"{scratch}/a/{sat.table}").select("user_pk", "pay_hashdiff").collect()
    assert sorted(tuple(r) for r in stored) == [("u1", "hd7"), ("u1", "hd8")]
    without_u1 = first + [("u2", "visa", "hd7", 7, d(2020, 3, 1), t(2021, 1, 1), "payment - data lake", 2020)]
    stage = spark.createDataFrame(without_u1, schema)
    assert _load_years(spark, scratch + "/b", stage, sat, [2019, 2020]) == [1, 1]
    stored = spark.read.parquet(f"{scratch}/b/{sat.table}").select("user_pk", "pay_hashdiff").collect()
    assert sorted(tuple(r) for r in stored) == [("u1", "hd7"), ("u2", "hd7")]


def test_options_drop_null_keys_match_on_and_match_parent(spark):
    hub = HubSpec("tariff", ("billing",))
    cands = spark.createDataFrame([("h1", "Maxi", "billing - data lake", 2019), (None, "", "billing - data lake", 2019)], "pk string, key string, record_source string, year int")
    empty = spark.createDataFrame([], "tariff_pk string, tariff_key string, load_date timestamp_ntz, record_source string")
    assert V.new_hub_rows(cands, empty, hub).count() == 2
    assert V.new_hub_rows(cands, empty, hub, drop_null_keys=True).count() == 1
    link = FULL_MODEL.links[1]
    schema = "user_account_pk string, user_pk string, account_pk string, load_date timestamp_ntz, record_source string"
    t = dt.datetime
    stored = spark.createDataFrame([("k", "u", "a1", t(2020, 1, 1), "payment - data lake")], schema)
    batch = spark.createDataFrame([("k", "u", "a1", t(2021, 1, 1), "payment - data lake"), ("k", None, "a2", t(2021, 1, 1), "payment - data lake")], schema)
    assert V.new_link_rows(batch, stored, link).count() == 0
    assert V.new_link_rows(batch, stored, link, match_on=["user_account_pk", "user_pk", "account_pk"]).count() == 1
    sat = FULL_MODEL.sats[1]
    sschema = "user_pk string, pay_doc_type_pk string, pay_hashdiff string, pay_doc_num bigint, effective_from date, load_date timestamp_ntz, record_source string"
    d = dt.date
    stored = spark.createDataFrame([("u1", "v", "hd7", 7, d(2019, 3, 1), t(2020, 1, 1), "payment - data lake")], sschema)
    batch = spark.createDataFrame(
        [("u2", "v", "hd7", 7, d(2020, 3, 1), t(2021, 1, 1), "payment - data lake"), ("u1", "v", "hd8", 8, d(2020, 3, 1), t(2021, 1, 1), "payment - data lake")],
        sschema,
    )
    assert sorted(r["user_pk"] for r in V.new_sat_rows(batch, stored, sat).collect()) == ["u1"]
    assert sorted(r["user_pk"] for r in V.new_sat_rows(batch, stored, sat, match_parent=True).collect()) == ["u1", "u2"]


def brute_force_satellite(rows: list[dict], sat: SatSpec) -> list[tuple]:
    """Plain-Python year loop over staged rows: the satellite change rule as stated."""
    stored: list[dict] = []
    for year in sorted({r["year"] for r in rows}):
        batch = {tuple(r[c] for c in sat.columns) for r in rows if r["year"] == year}
        batch_rows = [dict(zip(sat.columns, b)) for b in batch]
        parents = {r[sat.parent] for r in batch_rows if r[sat.parent] is not None}
        latest: set = set()
        for p in parents:
            mine = [s for s in stored if s[sat.parent] == p]
            if mine:
                newest = max(s["load_date"] for s in mine)
                latest |= {s[sat.hashdiff] for s in mine if s["load_date"] == newest}
        latest.discard(None)
        stored += [r for r in batch_rows if r[sat.hashdiff] is None or r[sat.hashdiff] not in latest]
    return stored


@pytest.mark.parametrize("one_pass", [True, False], ids=["one_pass", "year_loop"])
@pytest.mark.parametrize("sat", FULL_MODEL.sats + PAYMENTS_MODEL.sats[1:], ids=lambda s: s.name + str(len(s.columns)))
def test_satellites_match_plain_python_loop(spark, data_dir, scratch, sat, one_pass):
    source = os.path.join(data_dir, "odd")
    model = PAYMENTS_MODEL if sat in PAYMENTS_MODEL.sats[1:] else FULL_MODEL
    filled = W.load_ods_all_years(spark, W.staged_inputs(spark, source, (sat.feed,)), scratch)
    stages = W.stages_from_ods(spark, scratch, (sat.feed,))
    W.backfill_vault(spark, scratch, stages, model, years_by_feed=filled, tables=[sat.table], one_pass_satellites=one_pass)
    got = rows_of_spark(W.read_vault(spark, scratch, sat.table, model).select(*sat.columns))
    staged = [r.asDict() for r in stages[sat.feed].select(*sat.columns, "year").collect()]
    want = sorted((tuple(_py(v) for v in (r[c] for c in sat.columns)) for r in brute_force_satellite(staged, sat)), key=repr)
    assert got == want


def _py(v):
    return _norm(v)


def test_one_pass_matches_loop_when_parents_interleave(spark, scratch):
    """A parent whose values come back and go again, with NULL hashdiffs and a NULL parent."""
    sat = FULL_MODEL.sats[0]
    t, d = dt.datetime, dt.date
    pattern = {2013: ["A"], 2014: ["A", "B"], 2015: ["B"], 2016: ["A", None], 2017: ["A"], 2018: ["B", "C"], 2019: ["C"]}
    rows = []
    for year, phones in pattern.items():
        for i, phone in enumerate(phones):
            hd = None if phone is None else f"hd_{phone}"
            rows.append(("u1", hd, phone, d(year, 1, 1 + i), t(year + 1, 1, 1), "payment - data lake", year))
            rows.append(("u2", None if phone is None else f"hd2_{phone}", phone, d(year, 2, 1), t(year + 1, 1, 1), "payment - data lake", year))
        rows.append((None, f"hdnull_{year % 2}", "X", d(year, 3, 1), t(year + 1, 1, 1), "payment - data lake", year))
    stage = _sat_stage(spark, rows)
    years = sorted(pattern)
    history = V.sat_history_batch(stage, sat)
    assert V.hashdiff_is_functional(history, sat)
    one_pass = rows_of_spark(V.satellite_history_rows(history, sat, years))
    want = sorted((tuple(_norm(r[c]) for c in sat.columns) for r in brute_force_satellite([dict(zip(sat.columns + ("year",), r)) for r in rows], sat)), key=repr)
    assert one_pass == want


def test_one_pass_loads_any_number_of_years(spark):
    sat = FULL_MODEL.sats[0]
    rows = [
        (user, f"hd_{user}_{year // step % 3}", str(year // step % 3), dt.date(year, 1, 1), dt.datetime(year + 1, 1, 1), "payment - data lake", year)
        for year in range(1900, 2000)
        for user, step in (("u1", 1), ("u2", 7))
    ]
    got = rows_of_spark(V.satellite_history_rows(V.sat_history_batch(_sat_stage(spark, rows), sat), sat, list(range(1900, 2000))))
    want = brute_force_satellite([dict(zip(sat.columns + ("year",), r)) for r in rows], sat)
    assert got == sorted((tuple(_norm(r[c]) for c in sat.columns) for r in want), key=repr)


def test_years_of_hashdiffs_are_added_up_without_a_sort(spark):
    sat = FULL_MODEL.sats[0]
    rows = [("u1", "a", y) for y in (1900, 1962, 1963, 1999, 1999)] + [("u1", "b", 1950), ("u2", None, 1950), ("u1", "a", 2005)]
    spans = V.sat_spans(spark.createDataFrame(rows, "user_pk string, user_hashdiff string, year int"), sat, range(1900, 2000))
    assert {tuple(r)[1]: r["present"] for r in spans.collect()} == {"a": [1900, 1962, 1963, 1999], "b": [1950]}
    assert "ObjectHashAggregate" not in spans._jdf.queryExecution().executedPlan().toString()


def test_hashdiffs_that_hold_their_parent_need_no_grouping(spark):
    device, pay = FULL_MODEL.sats[3], FULL_MODEL.sats[1]
    schema = "user_id long, device_id string, device_ip_addr string"
    plain = spark.createDataFrame([(1, "d1", "10.0.0.1"), (1, None, "10.0.0.1")], schema)
    assert V.hashdiff_names_parent(plain, device)
    # Made-up values whose joined texts are the same for two devices.
    for rows in ([(1, "d", "x||y"), (1, "d||x", "y")], [(1, None, "x"), (1, "^^", "x")]):
        assert not V.hashdiff_names_parent(spark.createDataFrame(rows, schema), device)
    assert not V.hashdiff_names_parent(spark.createDataFrame([(1, "VISA", 2, "3.00")], "user_id long, pay_doc_type string, pay_doc_num long, sum string"), pay)


def _table_rows(spark, root, model):
    return {t: rows_of_spark(W.read_vault(spark, root, t, model)) for t in model.tables}


def test_backfill_equals_yearly_runs(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    one_pass = f"{scratch}/one_pass"
    W.build_warehouse(spark, source, one_pass)
    yearly = f"{scratch}/yearly"
    staged = W.staged_inputs(spark, source)
    years = sorted({y for ys in W.load_ods_all_years(spark, staged, yearly).values() for y in ys})
    for y in years:
        W.load_warehouse_year(spark, staged, yearly, y)
    assert _table_rows(spark, one_pass, FULL_MODEL) == _table_rows(spark, yearly, FULL_MODEL)


def test_retry_after_stopped_run_equals_clean_run(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    staged = W.staged_inputs(spark, source)
    year = 2016
    roots = {}
    for name, stop in (("clean", None), ("retried", [h.table for h in FULL_MODEL.hubs[:4]] + [FULL_MODEL.links[0].table])):
        root = f"{scratch}/{name}"
        W.load_ods_all_years(spark, staged, root)
        stages = W.stages_from_ods(spark, root, W.FEEDS)
        W.backfill_vault(spark, root, {f: s.where(F.col("year") < year) for f, s in stages.items()})
        W.load_warehouse_year(spark, staged, root, year, tables=stop)
        if stop is not None:
            W.retry_warehouse_year(spark, root, year)
        roots[name] = root
    assert _table_rows(spark, roots["clean"], FULL_MODEL) == _table_rows(spark, roots["retried"], FULL_MODEL)


def test_backfill_resumes_after_a_stopped_run(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    clean = f"{scratch}/clean"
    W.build_warehouse(spark, source, clean)
    resumed = f"{scratch}/resumed"
    stopped = [h.table for h in FULL_MODEL.hubs[:5]] + [FULL_MODEL.links[0].table, FULL_MODEL.sats[0].table]
    W.build_warehouse(spark, source, resumed, tables=stopped)
    W.build_warehouse(spark, source, resumed)
    assert _table_rows(spark, clean, FULL_MODEL) == _table_rows(spark, resumed, FULL_MODEL)
    _, again = W.build_warehouse(spark, source, resumed)
    assert sum(again.values()) == 0


def test_hub_and_link_reruns_add_nothing_for_known_keys(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    stages, _ = W.build_warehouse(spark, source, scratch, tables=[t for t in FULL_MODEL.tables if "_sat_" not in t])
    year = 2015
    again = W.load_vault_year(spark, scratch, stages, year, tables=[h.table for h in FULL_MODEL.hubs] + [lk.table for lk in FULL_MODEL.links])
    nulls = {h.table: stages_null(stages, h, year) for h in FULL_MODEL.hubs}
    for hub in FULL_MODEL.hubs:
        assert again[hub.table] == nulls[hub.table]


def stages_null(stages, hub, year) -> int:
    cands = V.hub_candidates(stages, hub).where((F.col("year") == year) & F.col("pk").isNull())
    return 1 if cands.limit(1).count() else 0
