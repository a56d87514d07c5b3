"""Lists under filters against a plain filter and sort over collected rows."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_root
from ledgerflow.plans import jobs
from ledgerflow.sources.csv import read_landing_files

NULLS_FIRST = dt.datetime.max


@pytest.mark.parametrize("filters", [
    {"from_date": "2025-11-02", "to_date": "2026-02-01"},
    {"to_date": "2025-01-15", "min_amount": "100", "page": 2, "limit": 10},
    {"min_amount": 250, "max_amount": Decimal("400.50"), "transaction_type": "debit"},
    {"account_id": 7, "status": "completed", "page": 3},
    {"from_date": "2026-05-11", "max_amount": "0"},
])
def test_transactions_under_filters(spark, filters):
    root = data_root("sf0.01")
    owners = {r.id: r for r in jobs.curated(spark, root, "accounts").collect()}
    low, high = (filters.get(k) and dt.datetime.fromisoformat(filters[k]) for k in ("from_date", "to_date"))
    least, most = (Decimal(str(filters[k])) if k in filters else None for k in ("min_amount", "max_amount"))
    kept = [
        r for r in jobs.curated(spark, root, "transactions").collect()
        if r.account_id in owners
        and all(r[k] == filters[k] for k in ("account_id", "status", "transaction_type") if k in filters)
        and (not low or r.transaction_date and r.transaction_date >= low)
        and (not high or r.transaction_date and r.transaction_date <= high)
        and (least is None or r.amount >= least) and (most is None or r.amount <= most)
    ]
    kept.sort(key=lambda r: (r.id, r.reference_id or ""))
    kept.sort(key=lambda r: r.transaction_date or NULLS_FIRST, reverse=True)
    limit = filters.get("limit", 25)
    start = (filters.get("page", 1) - 1) * limit
    want = [(start + i + 1, *r, owners[r.account_id].account_number, owners[r.account_id].customer_id)
            for i, r in enumerate(kept[start : start + limit])]
    assert [tuple(r) for r in jobs.list_transactions_job(spark, root, **filters).collect()] == want


CHILD_QUERIES = [
    jobs.accounts_with_customer_job, jobs.loans_with_customer_job, jobs.transactions_with_customer_job, jobs.list_accounts_job,
    jobs.list_loans_job, jobs.account_detail_job, jobs.loan_detail_job, jobs.transaction_detail_job,
]


@pytest.mark.parametrize("job", CHILD_QUERIES)
def test_joins_read_only_names_and_emails_of_customers(spark, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "customers.parquet" in line]
    assert scans and not any(column in line for line in scans for column in ("address:", "phone:", "date_of_birth:", "created_date:"))


def test_landing_files_keep_odd_names(spark, tmp_path):
    names = {"a b/x é%.csv", "a b/1+1=2.csv", "c%20d.csv"}
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("id\n1\n", encoding="utf-8")
    rows, rejects = read_landing_files(spark, str(tmp_path), "id BIGINT")
    assert {r.source_file for r in rows.collect()} == names and rejects.isEmpty()
