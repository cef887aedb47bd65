"""Stages, hubs, links and the reports on them against a plain-Python year loop.

Every column and feed list is written out here, so that a wrong list in the library's
specs fails a test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from vaultline.plans import warehouse as W


def text(v) -> str | None:
    return None if v is None else str(v).lower() if isinstance(v, bool) else str(v)


def hashed(row: dict, *columns: str) -> str | None:
    parts = [((text(row[c]) or "").strip(" ").upper() or None) for c in columns]
    if len(parts) == 1:
        return parts[0] and hashlib.md5(parts[0].encode()).hexdigest()
    joined = "||".join(p or "^^" for p in parts)
    return None if re.fullmatch(r"(\^\^|\|\|)+", joined) else hashlib.md5(joined.encode()).hexdigest()


# Feed -> (record source, source column of each key, hashes over several columns, column of effective_from).
STAGES = {
    "payment": (
        "payment - data lake",
        {"user": "user_id", "account": "account", "billing_period": "billing_period", "pay_doc_type": "pay_doc_type"},
        {
            "pay_pk": ("user_id", "billing_period", "pay_doc_type"),
            "user_account_pk": ("user_id", "account"),
            "user_hashdiff": ("user_id", "phone"),
            "pay_hashdiff": ("pay_doc_type", "pay_doc_num", "sum"),
        },
        "pay_date",
    ),
    "billing": (
        "billing - data lake",
        {"user": "user_id", "billing_period": "billing_period", "service": "service", "tariff": "tariff"},
        {"user_billing_period_service_tariff_pk": ("user_id", "billing_period", "service", "tariff")},
        "created_at",
    ),
    "issue": (
        "issue - data lake",
        {"user": "user_id", "service": "service"},
        {"user_service_pk": ("user_id", "service"), "service_hashdiff": ("user_id", "service", "description", "title")},
        None,
    ),
    "traffic": (
        "traffic - data lake",
        {"user": "user_id", "device_id": "device_id"},
        {"user_device_pk": ("user_id", "device_id"), "device_hashdiff": ("user_id", "device_id", "device_ip_addr")},
        "event",
    ),
    "mdm": ("mdm", {"user": "id"}, {"mdm_hashdiff": ("id", "legal_type", "district", "registered_at", "billing_mode", "is_vip")}, None),
}
HUBS = {
    "user": ["payment", "billing", "issue", "traffic", "mdm"],
    "account": ["payment"],
    "pay_doc_type": ["payment"],
    "billing_period": ["payment", "billing"],
    "service": ["billing", "issue"],
    "tariff": ["billing"],
    "device_id": ["traffic"],
}
LINKS = {
    "payment": ("payment", "pay_pk user_pk billing_period_pk pay_doc_type_pk effective_from load_date sum record_source"),
    "user_account": ("payment", "user_account_pk user_pk account_pk load_date record_source"),
    "user_billing_period_service_tariff": (
        "billing",
        "user_billing_period_service_tariff_pk user_pk billing_period_pk service_pk tariff_pk effective_from load_date sum record_source",
    ),
    "user_service": ("issue", "user_service_pk user_pk service_pk start_time end_time load_date record_source"),
    "user_device": ("traffic", "user_device_pk user_pk device_id_pk effective_from bytes_sent bytes_received load_date record_source"),
}


def plain_stage(feed: str, rows: list[dict]) -> list[dict]:
    source, keys, hashes, effective = STAGES[feed]
    out = []
    for r in rows:
        row = dict(r) | {"record_source": source, "load_date": dt.datetime(r["year"] + 1, 1, 1)}
        for name, column in keys.items():
            row |= {f"{name}_key": text(r[column]), f"{name}_pk": hashed(r, column)}
        row |= {name: hashed(r, *columns) for name, columns in hashes.items()}
        out.append(row | ({"effective_from": r[effective]} if effective else {}))
    return out


def plain_hub(name: str, stages: dict[str, list[dict]], feeds: list[str]) -> Counter:
    by_year = defaultdict(list)
    for feed in feeds:
        for r in stages[feed]:
            by_year[r["year"]].append((r[f"{name}_pk"], r["record_source"], r[f"{name}_key"]))
    stored, out = set(), Counter()
    for year, rows in sorted(by_year.items()):
        load = dt.datetime(year + 1, 1, 1)
        for pk in {r[0] for r in rows} - stored:
            own = [r for r in rows if r[0] == pk]
            source = min(r[1] for r in own)
            # A missing key takes the smallest text of any source, a known one that of its source.
            names = [r[2].encode() for r in own if r[2] is not None and (pk is None or r[1] == source)]
            out[pk, min(names).decode() if names else None, load, source] += 1
            if pk is not None:
                stored.add(pk)
    return out


def plain_link(columns: list[str], rows: list[dict]) -> Counter:
    first = {}
    for r in rows:
        first[r[columns[0]]] = min(first.get(r[columns[0]], r["year"]), r["year"])
    return Counter({tuple(r[c] for c in columns) for r in rows if r[columns[0]] is None or r["year"] == first[r[columns[0]]]})


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def plain(spark, source):
    ods = {"payment": W.warehouse_payment_ods, "billing": W.warehouse_billing_ods, "issue": W.warehouse_issue_ods, "traffic": W.warehouse_traffic_ods, "mdm": W.warehouse_mdm_ods}
    return {feed: plain_stage(feed, [r.asDict() for r in load(spark, source).collect()]) for feed, load in ods.items()}


@pytest.mark.parametrize("feed", STAGES)
def test_stage(spark, source, plain, feed):
    query = {"payment": W.payment_stage, "billing": W.billing_stage, "issue": W.issue_stage, "traffic": W.traffic_stage, "mdm": W.mdm_stage}[feed]
    got = query(spark, source)
    assert set(got.columns) == set(plain[feed][0]) - {"year"}
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[c] for c in got.columns) for r in plain[feed])


@pytest.fixture(scope="module")
def vault(spark, source, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("vault"))
    stages, _ = W.build_warehouse(spark, source, root, tables=[f"dds_hub_{h}" for h in HUBS] + [f"dds_link_{x}" for x in LINKS])
    return root, stages


def test_hubs_and_links(spark, vault, plain):
    for name, feeds in HUBS.items():
        got = W.read_vault(spark, vault[0], f"dds_hub_{name}").select(f"{name}_pk", f"{name}_key", "load_date", "record_source")
        assert Counter(map(tuple, got.collect())) == plain_hub(name, plain, feeds), name
    for name, (feed, columns) in LINKS.items():
        got = W.read_vault(spark, vault[0], f"dds_link_{name}")
        assert got.columns == columns.split(), name
        assert Counter(map(tuple, got.collect())) == plain_link(columns.split(), plain[feed]), name


def test_payments_model(spark, source, plain):
    got = defaultdict(Counter)
    for r in W.payments_model_hubs(spark, source).collect():
        got[r["hub"]][r["pk"], r["key_text"], r["load_date"], r["record_source"]] += 1
    assert got == {name: plain_hub(name, plain, ["payment"]) for name in ("user", "account", "pay_doc_type", "billing_period")}
    columns = "pay_pk user_pk billing_period_pk pay_doc_type_pk effective_from load_date record_source".split()
    assert Counter(map(tuple, W.payments_model_payment_link(spark, source).collect())) == plain_link(columns, plain["payment"])
