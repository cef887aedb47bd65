"""Spark jobs against independent DuckDB SQL over the same input tables.

Run on the smallest scale and on the odd tables (NULLs, repeated rows, repeated
keys, dirty spellings).
"""

from __future__ import annotations

import os

import pytest

from vaultline.plans import customers, lake, warehouse
from vaultline.plans.oracle import available, reference_sql

from .conftest import assert_same_rows, duck

JOBS = {
    "user_traffic_mart": lake.user_traffic_mart,
    "lake_payment_ods": lake.lake_payment_ods,
    "lake_billing_ods": lake.lake_billing_ods,
    "lake_issue_ods": lake.lake_issue_ods,
    "lake_traffic_ods": lake.lake_traffic_ods,
    "lake_partition_sizes": lake.lake_backfill,
    "warehouse_payment_ods": warehouse.warehouse_payment_ods,
    "warehouse_billing_ods": warehouse.warehouse_billing_ods,
    "warehouse_issue_ods": warehouse.warehouse_issue_ods,
    "warehouse_traffic_ods": warehouse.warehouse_traffic_ods,
    "warehouse_mdm_ods": warehouse.warehouse_mdm_ods,
    "customer_unpaid_charges": customers.customer_unpaid_charges,
    "customer_address_history": customers.customer_address_history,
    "rejected_row_counts": warehouse.rejected_row_counts,
}


def test_every_sql_file_has_a_job():
    assert sorted(JOBS) == available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    assert_same_rows(JOBS[name](spark, source), duck(source), reference_sql(name))
