"""Full rows stay out of shuffles, and costly inputs are computed once, as tables grow."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.contracts import CURATED_SCHEMAS
from ledgerflow.operators.dedup import keep_first_per_key
from ledgerflow.plans import integrity, jobs, rule_learning
from ledgerflow.session import write_once


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Tables of over 20 kB count as too large to send to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    yield jobs.curated_snapshot(spark, data_root("sf0.01"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_anomaly_flags_curate_transactions_once(spark):
    flags = jobs.transaction_anomaly_flags_job(spark, data_root("sf0.001"))
    assert "account_txns" not in _plan(flags)


def test_values_are_counted_one_column_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", None)], "id BIGINT, kind STRING, empty STRING")
    assert rule_learning._value_counts(rows) == {"id": (1, 3), "kind": (2, 2)}
    profiles = {p.column_name: p for p in rule_learning.column_profiles(rows).collect()}
    assert profiles["kind"].value_set == ["a", "b"] and profiles["id"].value_set is None and "empty" not in profiles


def test_contract_reasons_are_found_without_shuffling_rows(large_tables):
    rows, accounts = large_tables["transactions"], large_tables["accounts"].filter("id % 20 > 0")
    repeated = write_once(integrity.repeated_ids(rows), "repeated-ids")
    unmatched = write_once(integrity.unmatched_keys(rows, "account_id", accounts), "unmatched-keys")
    judged = integrity.with_orphan_reason(
        integrity.row_reasons(rows, "transactions", jobs.RUN_TIME, repeated), "account_id", unmatched)
    assert "SortMergeJoin" not in _plan(judged)
    orphans = rows.filter("account_id IS NOT NULL").join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_anti")
    assert judged.filter(F.array_contains("_reasons", "orphan:account_id")).count() == orphans.count() > 0


def test_cascading_delete_keeps_rows_without_shuffling_them(large_tables):
    parents = {t: write_once(ids, t) for t, ids in integrity.cascade_parents(large_tables).items()}
    kept = integrity.cascade_remaining(large_tables, parents=parents)["transactions"]
    assert "SortMergeJoin" not in _plan(kept)
    gone = integrity.cascade_targets(large_tables, parents=parents)["transactions"]
    assert kept.count() + gone.count() == large_tables["transactions"].count()


def test_contract_reasons_take_no_function_call_per_row(spark):
    day = dt.datetime(2026, 5, 1)
    # made-up transactions for this test
    rows = spark.createDataFrame([
        (1, 7, "credit", Decimal("5.00"), "USD", day, "rent", "completed", "R1"),
        (2, 7, "gift", None, "USD", day, "x" * 256, "completed", "R2"),
        (3, 7, "debit", Decimal("5.00"), "USD", day, None, "pending", None),
        (3, 7, "debit", Decimal("5.00"), "USD", day, None, "pending", None),
    ], CURATED_SCHEMAS["transactions"])
    judged = integrity.row_reasons(rows, "transactions", jobs.RUN_TIME)
    assert "lambda" not in _plan(judged)
    assert sorted((r.id, r._reasons) for r in judged.collect()) == [
        (1, []), (2, ["not_null:amount", "check:t_type", "width:description"]), (3, ["duplicate:id"]), (3, ["duplicate:id"])]


def test_rows_of_long_keys_are_sorted_by_hash(spark):
    rows = spark.createDataFrame([("TXN0000000001", 2), ("TXN0000000001", 1), ("TXN0000000002", 3), (None, 5), (None, 4)], "ref STRING, id INT")
    first = keep_first_per_key(rows, "ref", ["id"])
    assert "xxhash64(" in _plan(first)
    assert {(r.ref, r.id) for r in first.collect()} == {("TXN0000000001", 1), ("TXN0000000002", 3), (None, 4)}
