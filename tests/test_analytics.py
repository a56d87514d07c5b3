"""Analytics queries checked against brute-force versions, laws and accuracy bounds."""

import datetime as dt
import math
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.plans import analytics, jobs, synth
from ledgerflow.plans import quality
from test_operators import _components_brute_force


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    root = data_root(scale)
    raw = duckdb.sql(f"SELECT id, email, phone FROM '{root}/customers.parquet'").fetchall()
    keys = {}
    for cid, email, phone in raw:
        if email is not None:
            e = email.strip().lower()
            if e:
                keys.setdefault(("e", e), []).append(cid)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 7:
                keys.setdefault(("p", digits), []).append(cid)
    edges = [(ids[0], other) for ids in keys.values() for other in ids[1:]]
    want = _components_brute_force([r[0] for r in raw], edges)
    got = {r.id: r.cluster_id for r in jobs.customer_identity_clusters_job(spark, root).collect()}
    assert got == want


def test_identity_clusters_follow_long_chains(spark):
    # Made-up records: each shares its email with the previous and its phone with the next.
    n = 40
    rows = [(i, f"p{i // 2}@x.io", f"555-000-{(i + 1) // 2:04d}") for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "id long, email string, phone string")
    got = {r.cluster_id for r in analytics.customer_identity_clusters(df).collect()}
    assert got == {1}


def test_amortization_schedule_laws(spark):
    root = data_root("sf0.01")
    sched = jobs.loan_amortization_schedule_job(spark, root)
    loans = jobs.curated(spark, root, "loans").filter(F.col("emi_amount") > 0)
    per_loan = sched.groupBy("loan_id").agg(
        F.count("*").alias("months"), F.sum("principal_paid").alias("paid"),
        F.max_by("closing_balance", "month").alias("last"),
    )
    rows = per_loan.join(loans.select(F.col("id").alias("loan_id"), "principal_amount", "loan_duration_days"),
                         "loan_id", "full_outer").collect()
    assert rows
    for r in rows:
        p = float(r.principal_amount)
        assert r.months == r.loan_duration_days // 30
        assert abs(r.paid - p) <= 1e-6 * p
        assert abs(r.last) <= 1e-6 * p


def test_amortization_first_month_by_hand(spark):
    df = spark.createDataFrame([(1, Decimal("1200.00"), Decimal("12.00"), 90, Decimal("1.00"))],
                               "id long, principal_amount decimal(15,2), interest_rate decimal(5,2), "
                               "loan_duration_days int, emi_amount decimal(15,2)")
    rows = sorted(analytics.loan_amortization_schedule(df).collect(), key=lambda r: r.month)
    r, n, p = 0.01, 3, 1200.0
    e = p * r * (1 + r) ** n / ((1 + r) ** n - 1)
    assert [x.month for x in rows] == [1, 2, 3]
    assert rows[0].interest == pytest.approx(12.0)
    assert rows[0].principal_paid == pytest.approx(e - 12.0)
    assert rows[2].closing_balance == pytest.approx(0.0, abs=1e-9)


def test_amount_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    got = {r.transaction_type: r for r in jobs.approx_amount_quantiles_job(spark, root).collect()}
    amounts = {}
    for t, a in jobs.curated(spark, root, "transactions").select("transaction_type", "amount").collect():
        amounts.setdefault(t, []).append(float(a))
    for t, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[t].rows == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_active_accounts_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r.date: r for r in jobs.approx_active_accounts_by_day_job(spark, root).collect()}
    exact = (
        jobs.curated(spark, root, "transactions").filter(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("date"))
        .agg(F.count("*").alias("n"), F.countDistinct("account_id").alias("d")).collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.date].transactions == r.n
        assert abs(got[r.date].active_accounts - r.d) <= 0.05 * r.d


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_default_model_scores_every_loan_and_ranks_defaults(spark):
    root = data_root("sf0.1")
    scored = jobs.loan_default_model_job(spark, root)
    loans = jobs.curated(spark, root, "loans").select("id", "status")
    rows = scored.join(loans, "id").collect()
    assert len(rows) == loans.count()
    assert all(0.0 <= r.default_probability <= 1.0 for r in rows)
    assert all(r.split == ("test" if r.id % 5 == 0 else "train") for r in rows)
    test = [(r.default_probability, int(r.status == "defaulted")) for r in rows if r.split == "test"]
    assert sum(y for _, y in test) > 10
    assert _auc(test) >= 0.70
    again = {r.id: r.default_probability for r in jobs.loan_default_model_job(spark, root).collect()}
    assert all(math.isclose(again[r.id], r.default_probability) for r in rows)


def test_anomaly_flags_find_a_planted_outlier(spark):
    # Made-up history: one account with steady small amounts and one huge one.
    rows = [(i, f"R{i}", 1, Decimal("20.00") + Decimal(i % 5), f"2026-01-{1 + i % 28:02d} 10:00:00") for i in range(60)]
    rows.append((999, "R999", 1, Decimal("9000.00"), "2026-01-15 10:00:00"))
    txns = spark.createDataFrame(rows, "id long, reference_id string, account_id long, amount decimal(15,2), ts string") \
        .withColumn("transaction_date", F.to_timestamp_ntz("ts")).drop("ts")
    accounts = spark.createDataFrame([(1,)], "id long")
    flags = {r.id: r for r in analytics.transaction_anomaly_flags(txns, accounts).collect()}
    assert "amount" in flags[999].flags and flags[999].is_anomaly
    assert sum(1 for r in flags.values() if "amount" in r.flags) == 1


def test_anomaly_flags_assess_accounts_with_short_histories(spark):
    # Made-up history: many accounts with small payments; account 0 has two of them and a huge one.
    rows = [(i, f"R{i}", i % 100, Decimal(20 + i % 7), f"2026-01-{1 + i % 28:02d} 10:00:00") for i in range(200)]
    rows.append((999, "R999", 0, Decimal("9000.00"), "2026-01-15 10:00:00"))
    txns = spark.createDataFrame(rows, "id long, reference_id string, account_id long, amount decimal(15,2), ts string") \
        .withColumn("transaction_date", F.to_timestamp_ntz("ts")).drop("ts")
    flags = {r.id: r for r in analytics.transaction_anomaly_flags(txns, spark.range(100)).collect()}
    assert [i for i, r in flags.items() if r.is_anomaly] == [999]


def test_anomaly_flags_find_odd_hours_in_short_histories_but_not_by_chance(spark):
    # Made-up histories: daytime payments at evenly spread hours; account 0 has three, one of them at night.
    rows = [(i, i % 100, f"2026-01-{1 + i // 100:02d} {8 + (i * 7 + i // 100 * 5) % 12:02d}:00:00") for i in range(2000) if i % 100 or i < 200]
    rows.append((9999, 0, "2026-01-15 03:00:00"))
    txns = spark.createDataFrame(rows, "id long, account_id long, ts string").select(
        "id", F.col("id").cast("string").alias("reference_id"), "account_id", F.lit(20).cast("decimal(15,2)").alias("amount"),
        F.to_timestamp_ntz("ts").alias("transaction_date"),
    )
    flags = analytics.transaction_anomaly_flags(txns, spark.range(100)).collect()
    assert [r.id for r in flags if "hour" in r.flags] == [9999]


def test_synthesized_tables_are_key_consistent(spark):
    tables = synth.synthesize_tables(spark, {"customers": 50, "accounts": 120, "account_txns": 900, "loans": 40}, seed=3)
    assert tables["accounts"].join(tables["customers"].select(F.col("id").alias("customer_id")), "customer_id",
                                   "left_anti").count() == 0
    assert tables["account_txns"].join(tables["accounts"].select(F.col("id").alias("account_id")), "account_id",
                                       "left_anti").count() == 0
    again = synth.synthesize_tables(spark, {"customers": 50, "accounts": 120, "account_txns": 900, "loans": 40}, seed=3)
    assert sorted(map(tuple, again["loans"].collect())) == sorted(map(tuple, tables["loans"].collect()))
    curated = jobs.curate.curate_transactions(tables["account_txns"])
    assert curated.count() == 900


def test_injected_loan_defects_are_found_by_the_suite(spark):
    root = data_root("sf0.01")
    plain = jobs.curated(spark, root, "loans").drop("loan_duration_days", "emi_amount")
    broken = synth.inject_loan_defects(plain)
    assert broken.count() == plain.count()
    rem = {r: set() for r in (1, 2, 3, 4)}
    for r in plain.select("id").collect():
        if r.id % 103 in rem:
            rem[r.id % 103].add(r.id)
    rows = jobs.curate.with_loan_measures(broken)
    rules = quality.load_rules(jobs.raw(spark, root, "dq_rules"), "loans")
    bad = {(r.position, r.id) for r in quality.unexpected_rows_of_suite(rows, rules).collect()}
    by_col = {rule.column_name: rule.position for rule in rules}
    assert {(by_col["interest_rate"], i) for i in rem[1] | rem[4]} <= bad
    assert {(by_col["outstanding_amount"], i) for i in rem[3]} <= bad
    with_dates = {r.id for r in plain.filter(F.col("start_date").isNotNull()).collect()}
    assert {(by_col["end_date"], i) for i in rem[2] & with_dates} <= bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_documents_match_the_flat_queries(spark, scale):
    from ledgerflow.plans import queries

    root = data_root(scale)
    docs = {r.id: r for r in jobs.customer_detail_job(spark, root).collect()}
    customers = jobs.curated(spark, root, "customers")
    assert set(docs) == {r.id for r in customers.select("id").collect()}
    accounts = jobs.curated(spark, root, "accounts")
    flat_accounts = {}
    for r in sorted(accounts.collect(), key=lambda r: (r.opened_date is not None, -(r.opened_date or dt.date.min).toordinal(), r.id)):
        flat_accounts.setdefault(r.customer_id, []).append(tuple(r[f] for f in queries.ACCOUNT_FIELDS))
    recent = {}
    for r in sorted(jobs.recent_transactions_job(spark, root).collect(), key=lambda r: (r.customer_id, r.rank)):
        recent.setdefault(r.customer_id, []).append(tuple(r[f] for f in queries.TRANSACTION_FIELDS))
    for cid, doc in docs.items():
        assert doc.customer.id == cid
        assert [tuple(a) for a in doc.accounts] == flat_accounts.get(cid, [])
        assert [tuple(t) for t in doc.recent_transactions] == recent.get(cid, [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_planted_defect_is_found(spark, scale):
    rows = jobs.defect_accounting_job(spark, data_root(scale)).collect()
    assert len(rows) == 16
    for r in rows:
        assert r.planted_rows > 0 and r.found_rows == r.planted_rows, r
