"""Withdrawn keys of a corrected delivery, and the comparison of two vaults, against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from vaultline.plans import corrections
from vaultline.plans import warehouse as W
from vaultline.specs import FULL_MODEL


def _keys(stages: dict) -> dict:
    """Table -> year -> keys, with the key columns and feeds of each table written out here."""
    users = {f: "user_pk" for f in ("payment", "billing", "issue", "traffic", "mdm")}
    tables = {
        "dds_hub_user": users,
        "dds_hub_account": {"payment": "account_pk"},
        "dds_hub_pay_doc_type": {"payment": "pay_doc_type_pk"},
        "dds_hub_billing_period": {"payment": "billing_period_pk", "billing": "billing_period_pk"},
        "dds_hub_service": {"billing": "service_pk", "issue": "service_pk"},
        "dds_hub_tariff": {"billing": "tariff_pk"},
        "dds_hub_device_id": {"traffic": "device_id_pk"},
        "dds_link_payment": {"payment": "pay_pk"},
        "dds_link_user_account": {"payment": "user_account_pk"},
        "dds_link_user_billing_period_service_tariff": {"billing": "user_billing_period_service_tariff_pk"},
        "dds_link_user_service": {"issue": "user_service_pk"},
        "dds_link_user_device": {"traffic": "user_device_pk"},
    }
    out = {t: defaultdict(set) for t in tables}
    for feed, stage in stages.items():
        rows = stage.collect()
        for table, feeds in tables.items():
            if feed in feeds:
                for r in rows:
                    if r[feeds[feed]] is not None:
                        out[table][r["year"]].add(r[feeds[feed]])
    return out


def test_withdrawn_keys(spark, data_dir, scratch):
    staged = W.staged_inputs(spark, os.path.join(data_dir, "odd"))
    stages, _ = W.load_staging_tables(spark, staged, scratch)
    before = _keys(stages)
    # A made-up correction: the feeds lose most rows, and the master all of its rows before 2016.
    corrected = {f: rows.where("registered_at >= '2016-01-01'") if f == "mdm" else rows.where(F.xxhash64(*rows.columns) % 4 == 0) for f, rows in staged.items()}
    recorded = corrections.reload_corrected(spark, corrected, scratch)
    after = _keys({f: W.read_stage(spark, scratch, f) for f in staged})
    want = {
        (table, pk, year, any(pk in keys for y, keys in after[table].items() if y != year))
        for table, years in before.items()
        for year, keys in years.items()
        for pk in keys - after[table][year]
    }
    got = [tuple(r) for r in corrections.read_withdrawn(spark, scratch).collect()]
    assert len(got) == len(set(got)) == recorded and set(got) == want and {x[3] for x in want} == {True, False}
    assert W.read_ods(spark, scratch, "mdm").agg(F.min("year")).first()[0] == 2016
    assert corrections.reload_corrected(spark, corrected, scratch) == 0


def test_two_vaults_compared_row_by_row(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    a, b = f"{scratch}/a", f"{scratch}/b"
    W.build_warehouse(spark, source, a)
    W.build_corrected_vault(spark, source, b)
    want = set()
    for table in FULL_MODEL.tables:
        own = [Counter(map(tuple, W.read_vault(spark, root, table).collect())) for root in (a, b)]
        columns = W.read_vault(spark, a, table).columns
        by_key = defaultdict(lambda: [0, 0])
        for i in (0, 1):
            for row, n in (own[i] - own[1 - i]).items():
                by_key[table, row[0], row[columns.index("load_date")]][i] += n
        want |= {(*k, *n) for k, n in by_key.items()}
    assert {tuple(r) for r in W.vault_differences(spark, a, b).collect()} == want and want
    assert W.vault_differences(spark, a, a).isEmpty()
