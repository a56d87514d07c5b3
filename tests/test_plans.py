"""Physical plans have the intended shape: pushed filters, per-group limits, top-k pages, no Python."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.plans import jobs, load, quality, queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark):
    root = data_root("sf0.01")
    out = tempfile.mkdtemp(prefix="plans-")
    raw = {n: jobs.raw(spark, root, n) for n in ("customers", "accounts", "account_txns", "loans")}
    load.load_all(spark, raw, out)
    return load.read_loaded(spark, out)


def test_list_filters_reach_the_parquet_scan(spark, loaded):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = queries.list_transactions(loaded["transactions"], loaded["accounts"], account_id=7,
                                   from_date="2026-01-01", min_amount="10")
    plan = plan_of(df)
    scan = next(line for line in plan.split("\n") if "transactions]" in line and "PushedFilters" in line)
    assert "EqualTo(account_id,7)" in scan
    assert "GreaterThanOrEqual(transaction_date" in scan and "GreaterThanOrEqual(amount" in scan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    jobs.account_transaction_summary_job, jobs.transactions_by_day_job, jobs.signed_amounts_job,
    jobs.dashboard_summary_job, jobs.currency_exposure_job, jobs.orphan_rows_job,
])
def test_curation_reads_only_needed_columns(spark, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    scans = [line for line in plan_of(job(spark, data_root("sf0.01"))).split("\n") if "ReadSchema" in line]
    assert scans and not any("description" in s or "address" in s for s in scans)


def test_latest_transactions_are_limited_before_the_shuffle(loaded):
    plan = plan_of(queries.recent_transactions(loaded["transactions"], loaded["accounts"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_curation_and_reports_stay_in_the_jvm(spark):
    root = data_root("sf0.01")
    for df in (jobs.curated(spark, root, t) for t in ("customers", "accounts", "transactions", "loans")):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    plan = plan_of(jobs.customer_summary_job(spark, root))
    assert "Python" not in plan


def test_rule_suites_shuffle_only_unique_columns_and_counts(spark, loaded):
    rules = quality.load_rules(jobs.raw(spark, data_root("sf0.01"), "dq_rules"), "transactions")
    plan = quality.evaluate_suite(loaded["transactions"], rules)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    keyed = re.findall(r"Exchange\nInput \[(\d+)\][^\n]*\nArguments: hashpartitioning", plan)
    assert keyed and set(keyed) == {"2"}
