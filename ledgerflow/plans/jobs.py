"""Runnable jobs: each reads the raw tables of a landing folder and runs one query.

Every job takes ``(spark, root)``, where ``root`` holds the raw Parquet tables
``customers``, ``accounts``, ``account_txns``, ``loans`` and ``dq_rules``, and
returns a lazy DataFrame. Curation is part of each plan, so Spark prunes the
columns and rows a query does not need all the way to the scan.

``root`` may also be a ``Loaded`` folder, which holds the tables that a load has
written. Queries and reports then read those instead of curating the raw ones again.

Scheduled runs report for the business date on which the landed tables close
and check the clock at the midnight that ends it; both are keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import curate, queries, reports
from ledgerflow.sources.tables import read_table

# Business date the landed tables close on, and the run time that follows it.
BUSINESS_DATE = dt.date(2026, 5, 11)
RUN_TIME = dt.datetime(2026, 5, 12, 0, 0, 0)


class Loaded(str):
    """Path of a folder of curated tables written by a load."""


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def curated(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """One curated table, computed from the raw tables under ``root`` or read from a ``Loaded`` folder.

    With ``columns``, only those are returned and carried through the
    de-duplication, so the scan leaves the others out.
    """
    if isinstance(root, Loaded):
        from ledgerflow.plans.load import read_loaded

        table = read_loaded(spark, root)[name]
        return table.select(*columns) if columns else table
    if name == "customers":
        return curate.curate_customers(raw(spark, root, "customers"), columns)
    if name == "accounts":
        return curate.curate_accounts(raw(spark, root, "accounts"), columns)
    if name == "transactions":
        return curate.curate_transactions(raw(spark, root, "account_txns"), columns)
    if name == "loans":
        loans = curate.curate_loans(raw(spark, root, "loans"))
        return loans.select(*columns) if columns else loans
    raise KeyError(name)


def curated_tables(spark: SparkSession, root: str, **columns: list[str]) -> dict[str, DataFrame]:
    """The four curated tables; a keyword named for a table limits its columns."""
    return {n: curated(spark, root, n, *columns.get(n, ())) for n in ("customers", "accounts", "transactions", "loans")}


def curated_snapshot(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The curated tables, or those named, written once, as Parquet, to the shared checkpoint folder.

    Jobs that read each table several times (one pass per constraint kind,
    parents for several children) then curate once and read a fixed snapshot,
    each pass taking only the columns it uses.
    """
    from ledgerflow.session import shared_scratch

    path = shared_scratch(spark, "snapshot")
    tables = {n: curated(spark, root, n) for n in names or ("customers", "accounts", "transactions", "loans")}
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    return {name: spark.read.schema(table.schema).parquet(f"{path}/{name}") for name, table in tables.items()}


# --- curation -----------------------------------------------------------------

def curate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return curated(spark, root, "customers")


def curate_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return curated(spark, root, "accounts")


def curate_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return curated(spark, root, "transactions")


def curate_loans_job(spark: SparkSession, root: str) -> DataFrame:
    return curated(spark, root, "loans")


def dedup_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated lines removed from the raw transaction feed."""
    from ledgerflow.operators.dedup import drop_duplicate_rows

    return drop_duplicate_rows(raw(spark, root, "account_txns"))


# --- reports ------------------------------------------------------------------

def account_transaction_summary_job(spark: SparkSession, root: str) -> DataFrame:
    accounts = curated(spark, root, "accounts", *ACCOUNT_KEYS)
    activity = curated(spark, root, "transactions", "account_id", "amount", "transaction_type", "transaction_date")
    return reports.account_transaction_summary(accounts, activity)


SUMMARY_COLUMNS = {"customers": ["id", "name", "email", "status"], "accounts": ["id", "customer_id", "balance"]}


def customer_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = curated_tables(spark, root, **SUMMARY_COLUMNS)
    return reports.customer_summary(t["customers"], t["accounts"], t["loans"])


def customer_summary_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    t = curated_tables(spark, root, **SUMMARY_COLUMNS)
    return reports.customer_summary(t["customers"], t["accounts"], t["loans"], fanout=True)


def dashboard_summary_job(spark: SparkSession, root: str, as_of=BUSINESS_DATE) -> DataFrame:
    t = curated_tables(spark, root, customers=["id"], accounts=["status"], transactions=["transaction_date"])
    return reports.dashboard_summary(t["customers"], t["accounts"], t["transactions"], t["loans"], as_of)


def transactions_by_day_job(spark: SparkSession, root: str, as_of=BUSINESS_DATE) -> DataFrame:
    return reports.transactions_by_day(curated(spark, root, "transactions", "transaction_date"), as_of)


def loan_status_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_status_distribution(curated(spark, root, "loans"))


def loan_status_share_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_status_share(curated(spark, root, "loans"))


# --- joins and named queries ----------------------------------------------------

# What joins take from each parent, so that scans leave the other columns out.
OWNER_COLUMNS = ("id", "name", "email")
ACCOUNT_KEYS = ("id", "account_number", "customer_id")


def accounts_with_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return queries.accounts_with_customer(curated(spark, root, "accounts"), curated(spark, root, "customers", *OWNER_COLUMNS))


def loans_with_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return queries.loans_with_customer(curated(spark, root, "loans"), curated(spark, root, "customers", *OWNER_COLUMNS))


def transactions_with_account_job(spark: SparkSession, root: str) -> DataFrame:
    return queries.transactions_with_account(curated(spark, root, "transactions"), curated(spark, root, "accounts", *ACCOUNT_KEYS))


def transactions_with_customer_job(spark: SparkSession, root: str) -> DataFrame:
    t = curated_tables(spark, root, accounts=ACCOUNT_KEYS, customers=("id", "name"))
    return queries.transactions_with_customer(t["transactions"], t["accounts"], t["customers"])


def recent_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return queries.recent_transactions(curated(spark, root, "transactions"), curated(spark, root, "accounts", *ACCOUNT_KEYS))


def list_customers_job(spark: SparkSession, root: str, status=None, search=None, page=None, limit=None) -> DataFrame:
    return queries.list_customers(curated(spark, root, "customers"), status, search, page, limit)


def list_accounts_job(
    spark: SparkSession, root: str, customer_id=None, status=None, account_type=None, page=None, limit=None
) -> DataFrame:
    return queries.list_accounts(
        curated(spark, root, "accounts"), curated(spark, root, "customers", *OWNER_COLUMNS), customer_id, status, account_type, page, limit
    )


def list_transactions_job(spark: SparkSession, root: str, **filters) -> DataFrame:
    return queries.list_transactions(curated(spark, root, "transactions"), curated(spark, root, "accounts", *ACCOUNT_KEYS), **filters)


def page_totals_job(spark: SparkSession, root: str, **filters) -> DataFrame:
    return queries.transaction_page_totals(curated(spark, root, "transactions"), **filters)


def list_loans_job(
    spark: SparkSession, root: str, customer_id=None, status=None, loan_type=None, page=None, limit=None
) -> DataFrame:
    return queries.list_loans(
        curated(spark, root, "loans"), curated(spark, root, "customers", *OWNER_COLUMNS), customer_id, status, loan_type, page, limit
    )


def _requested_ids(spark: SparkSession, root: str, raw_table: str, ids) -> DataFrame | list:
    """Requested keys: the given ones, or by default every id landed in the raw table, or loaded."""
    if ids is not None:
        return ids
    if isinstance(root, Loaded):
        return curated(spark, root, "transactions" if raw_table == "account_txns" else raw_table, "id")
    return raw(spark, root, raw_table).select("id")


def account_detail_job(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return queries.account_detail(
        curated(spark, root, "accounts"), curated(spark, root, "customers", *OWNER_COLUMNS), _requested_ids(spark, root, "accounts", ids)
    )


def loan_detail_job(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return queries.loan_detail(
        curated(spark, root, "loans"), curated(spark, root, "customers", *OWNER_COLUMNS), _requested_ids(spark, root, "loans", ids)
    )


def transaction_detail_job(spark: SparkSession, root: str, ids=None) -> DataFrame:
    t = curated_tables(spark, root, accounts=ACCOUNT_KEYS, customers=("id", "name"))
    return queries.transaction_detail(
        t["transactions"], t["accounts"], t["customers"], _requested_ids(spark, root, "account_txns", ids)
    )


def customer_detail_job(spark: SparkSession, root: str, ids=None) -> DataFrame:
    t = curated_tables(spark, root)
    return queries.customer_detail(
        t["customers"], t["accounts"], t["transactions"], _requested_ids(spark, root, "customers", ids)
    )


# --- labels and derived columns -----------------------------------------------------

def signed_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.functions.finance import signed_amount

    t = curated(spark, root, "transactions", "id", "reference_id", "amount", "transaction_type")
    return t.select("id", "reference_id", signed_amount().alias("signed_amount"))


def kyc_labels_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.functions.labels import kyc_label

    return curated(spark, root, "customers", "id", "kyc_verified").select("id", kyc_label().alias("kyc_label"))


def account_type_labels_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.functions.labels import account_type_label

    return curated(spark, root, "accounts", "id", "account_type").select(
        "id", "account_type", account_type_label().alias("account_type_label")
    )


def flag_email_job(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    from ledgerflow.functions.cleanse import STRICT_EMAIL_PATTERN, flag_email

    c = curated(spark, root, "customers", "id", "email")
    return c.select("id", "email", flag_email("email", pattern or STRICT_EMAIL_PATTERN).alias("email_valid"))


def audit_stamp_job(spark: SparkSession, root: str, as_of=RUN_TIME) -> DataFrame:
    from ledgerflow.functions.cleanse import audit_stamp

    return audit_stamp(curated(spark, root, "loans").select("id"), as_of)


# --- data quality -----------------------------------------------------------------

def _suite_job(spark: SparkSession, root: str, suite: str) -> DataFrame:
    from ledgerflow.plans import quality

    table = quality.SUITE_TABLES[suite]
    return quality.evaluate_suite(curated_snapshot(spark, root, table)[table], quality.load_rules(raw(spark, root, "dq_rules"), suite))


def suite_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return _suite_job(spark, root, "customers")


def suite_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return _suite_job(spark, root, "accounts")


def suite_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return _suite_job(spark, root, "transactions")


def suite_loans_job(spark: SparkSession, root: str) -> DataFrame:
    return _suite_job(spark, root, "loans")


def suite_transactions_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """The transactions suite on the raw feed as landed: no trimming, every repeat counts."""
    from ledgerflow.plans import quality

    rules = quality.load_rules(raw(spark, root, "dq_rules"), "transactions")
    return quality.evaluate_suite(raw(spark, root, "account_txns"), rules)


def run_checkpoint_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import quality

    return quality.checkpoint_summary(quality.run_suites(curated_snapshot(spark, root), raw(spark, root, "dq_rules")))


def unexpected_rows_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import quality

    tables = curated_snapshot(spark, root)
    by_suite = quality.load_all_rules(raw(spark, root, "dq_rules"))
    parts = []
    for suite in quality.SUITES:
        part = quality.unexpected_rows_of_suite(tables[quality.SUITE_TABLES[suite]], by_suite.get(suite, []))
        if part is not None:
            parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_history_job(
    spark: SparkSession, root: str, history: str | None = None, run_name: str = "nightly", run_at=RUN_TIME
) -> DataFrame:
    from ledgerflow.plans import load
    from ledgerflow.session import shared_scratch

    target = history or shared_scratch(spark, "validation-history")
    return load.validation_history(spark, curated_snapshot(spark, root), raw(spark, root, "dq_rules"), target, run_name, run_at)


# --- integrity ---------------------------------------------------------------------

def key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import integrity

    return integrity.key_violations({n: raw(spark, root, n) for n in ("customers", "accounts", "account_txns", "loans")})


def required_violations_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import integrity

    return integrity.required_violations(curated_tables(spark, root, **integrity.REQUIRED_COLUMNS))


def check_violations_job(spark: SparkSession, root: str, as_of=RUN_TIME) -> DataFrame:
    from ledgerflow.plans import integrity

    return integrity.check_violations(curated_tables(spark, root), as_of)


def orphan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import integrity

    owned = ["id", "customer_id"]
    tables = curated_tables(spark, root, customers=["id"], accounts=owned, transactions=["id", "account_id"], loans=owned)
    return integrity.orphan_rows(tables)


def width_violations_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import integrity

    return integrity.width_violations(curated_tables(spark, root, **{t: ["id", *w] for t, w in integrity.TEXT_WIDTHS.items()}))


def integrity_report_job(spark: SparkSession, root: str, as_of=RUN_TIME) -> DataFrame:
    from ledgerflow.plans import integrity

    return integrity.integrity_report(curated_snapshot(spark, root), as_of)


def enforce_contract_job(
    spark: SparkSession, root: str, out: str | None = None, as_of=RUN_TIME, stop_on_reject: bool = False
) -> DataFrame:
    from ledgerflow.plans import load
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "enforced")
    return load.enforce_contract(spark, curated_snapshot(spark, root), target, as_of, stop_on_reject)


def cascade_delete_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ledgerflow.plans import load
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "cascade")
    return load.cascade_delete(spark, curated_snapshot(spark, root), target)


# --- loads ---------------------------------------------------------------------------

def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: raw(spark, root, n) for n in ("customers", "accounts", "account_txns", "loans")}


def load_all_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ledgerflow.plans import load
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "curated")
    return load.load_all(spark, _raw_tables(spark, root), target)


def curate_rejects_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ledgerflow.plans import load
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "quarantine")
    return load.curate_rejects(spark, _raw_tables(spark, root), target)


def dashboard_refresh_job(spark: SparkSession, root: str, out: str | None = None, as_of=BUSINESS_DATE) -> DataFrame:
    """Load the curated tables once, then rebuild the dashboards from that snapshot."""
    from ledgerflow.plans import load
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "dashboards")
    load.load_all(spark, _raw_tables(spark, root), f"{target}/snapshot")
    return load.dashboard_refresh(spark, load.read_loaded(spark, f"{target}/snapshot"), target, as_of)


def export_raw_csv_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write raw customers as raw-format CSV and read the files back as text."""
    from ledgerflow.sources.csv import read_csv_as_text, write_csv
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "customers-csv")
    customers = raw(spark, root, "customers")
    write_csv(customers, target)
    return read_csv_as_text(spark, target, customers.columns)


# --- analytics ---------------------------------------------------------------------

def customer_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import analytics

    return analytics.customer_identity_clusters(raw(spark, root, "customers"))


def loan_amortization_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import analytics

    return analytics.loan_amortization_schedule(curated(spark, root, "loans"))


def approx_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import analytics

    return analytics.approx_amount_quantiles(curated(spark, root, "transactions", "amount", "transaction_type"))


def approx_active_accounts_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import analytics

    return analytics.approx_active_accounts_by_day(curated(spark, root, "transactions", "account_id", "transaction_date"))


def loan_default_model_job(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    from ledgerflow.plans import analytics

    return analytics.loan_default_model(curated(spark, root, "loans"), seed)


def transaction_anomaly_flags_job(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.plans import analytics

    return analytics.transaction_anomaly_flags(
        curated(spark, root, "transactions", "id", "reference_id", "account_id", "amount", "transaction_date"),
        curated(spark, root, "accounts", "id"),
    )


def synthesize_tables_job(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Synthesize raw tables as large as the landed ones, write them, and report their key consistency.

    Returns per table the rows written, distinct ids and rows whose parent key
    matches no synthesized parent (zero by construction).
    """
    from ledgerflow.plans import synth
    from ledgerflow.session import shared_scratch
    from ledgerflow.sources.tables import write_table

    names = ("customers", "accounts", "account_txns", "loans")
    sizes = {n: raw(spark, root, n).count() for n in names}
    target = out or shared_scratch(spark, "synthetic")
    for name, df in synth.synthesize_tables(spark, sizes, seed, BUSINESS_DATE).items():
        write_table(df, f"{target}/{name}.parquet")
    made = {n: read_table(spark, target, n) for n in names}
    parents = {"accounts": ("customer_id", "customers"), "account_txns": ("account_id", "accounts"),
               "loans": ("customer_id", "customers")}
    stats, orphans = [], []
    for n in names:
        stats.append(made[n].agg(F.lit(n).alias("table"), F.count(F.lit(1)).alias("rows"),
                                 F.count_distinct("id").alias("distinct_ids")))
        if n in parents:
            col, parent = parents[n]
            orphans.append(made[n].join(made[parent].select(F.col("id").alias(col)), col, "left_anti").agg(
                F.lit(n).alias("table"), F.count(F.lit(1)).alias("orphan_rows")))
    all_stats, all_orphans = stats[0], orphans[0]
    for part in stats[1:]:
        all_stats = all_stats.unionByName(part)
    for part in orphans[1:]:
        all_orphans = all_orphans.unionByName(part)
    rows = all_stats.join(all_orphans, "table", "left").select(
        "table", F.col("rows").cast("bigint"), F.col("distinct_ids").cast("bigint"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )
    return rows


def incremental_transaction_load_job(
    spark: SparkSession, root: str, state: str | None = None, files_per_run: int = 1000
) -> DataFrame:
    """Merge the landed transaction files into the curated table, a bounded number of files per run."""
    from ledgerflow.session import shared_scratch
    from ledgerflow.streaming.incremental import incremental_load

    target = state or shared_scratch(spark, "incremental")
    return incremental_load(spark, raw(spark, root, "account_txns"), target, files_per_run)


def customer_accounts_job(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Every requested customer's accounts, newest opened first; by default all landed customers."""
    return queries.customer_accounts(curated(spark, root, "accounts"), _requested_ids(spark, root, "customers", ids))


def currency_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    accounts = curated(spark, root, "accounts", "currency", "balance")
    return reports.currency_exposure(accounts, curated(spark, root, "transactions", "currency", "amount"))


def defect_accounting_job(spark: SparkSession, root: str, as_of=BUSINESS_DATE) -> DataFrame:
    """Plant every raw defect kind in the landed tables and count the planted rows each check finds."""
    from ledgerflow.plans import defects

    return defects.defect_accounting(_raw_tables(spark, root), as_of)


# --- jobs over loads and their history ------------------------------------------------

def month_end_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    """Per month: transactions as known when it closed, and as known now."""
    from ledgerflow.plans import restatement

    return restatement.month_end_restatement(raw(spark, root, "account_txns"))


def merge_duplicate_customers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge customers that share an email and move their accounts and loans to the record that stays."""
    from ledgerflow.plans import merging
    from ledgerflow.session import shared_scratch

    children = {name: curated(spark, root, name) for name in merging.CHILDREN}
    target = out or shared_scratch(spark, "merged")
    return merging.merge_duplicate_customers(spark, raw(spark, root, "customers"), children, target)


def loan_arrears_job(spark: SparkSession, root: str, as_of=BUSINESS_DATE) -> DataFrame:
    """Active loans against their repayment schedule on a day."""
    from ledgerflow.plans import arrears

    return arrears.loan_arrears(curated(spark, root, "loans"), as_of)


def account_statements_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly statements of all accounts from loaded tables; a raw ``root`` is loaded first."""
    from ledgerflow.plans import load
    from ledgerflow.session import shared_scratch

    if not isinstance(root, Loaded):
        target = out or shared_scratch(spark, "curated")
        load.load_all(spark, _raw_tables(spark, root), target)
        root = Loaded(target)
    accounts = curated(spark, root, "accounts", *ACCOUNT_KEYS)
    activity = curated(spark, root, "transactions", "account_id", "amount", "transaction_type", "transaction_date")
    return reports.account_statements(accounts, activity)


def compare_validation_runs_job(spark: SparkSession, root: str, out: str | None = None, as_of=RUN_TIME) -> DataFrame:
    """Rule results before and after quarantining the rows that the declared schema rejects."""
    from ledgerflow.plans import load
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "compared")
    return load.compare_validation_runs(spark, curated_snapshot(spark, root), raw(spark, root, "dq_rules"), target, as_of)


def transaction_pages_job(spark: SparkSession, root: str, limit: int = 25, out: str | None = None) -> DataFrame:
    """The whole transaction list written as numbered pages."""
    from ledgerflow.plans import pages
    from ledgerflow.session import shared_scratch

    target = f"{out or shared_scratch(spark, 'pages')}/transactions"
    accounts = curated(spark, root, "accounts", *ACCOUNT_KEYS)
    pages.write_transaction_pages(curated(spark, root, "transactions"), accounts, target, limit)
    return spark.read.parquet(target)


def repair_raw_tables_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw tables written with their plain mistakes repaired; every change that was made."""
    from ledgerflow.plans import repair
    from ledgerflow.session import shared_scratch

    return repair.repair_raw_tables(spark, _raw_tables(spark, root), out or shared_scratch(spark, "repaired"))


def derive_rules_job(spark: SparkSession, root: str, out: str | None = None, as_of=RUN_TIME) -> DataFrame:
    """Rules learned from the rows that the declared schema accepts, tested on all curated rows."""
    from ledgerflow.plans import load, rule_learning
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "learned")
    tables = curated_snapshot(spark, root)
    load.enforce_contract(spark, tables, f"{target}/good", as_of)
    return rule_learning.derive_rules(spark, load.read_loaded(spark, f"{target}/good"), tables, target)


def masked_test_copy_job(
    spark: SparkSession, root: str, secret: str | None = None, out: str | None = None, as_of=BUSINESS_DATE
) -> DataFrame:
    """Raw tables copied with invented personal data; the copied customers.

    Without a ``secret`` a random one is used and forgotten, so no later copy will match this one.
    """
    import secrets

    from ledgerflow.plans import masking
    from ledgerflow.session import shared_scratch

    target = out or shared_scratch(spark, "masked")
    return masking.mask_raw_tables(spark, _raw_tables(spark, root), secret or secrets.token_hex(32), target, as_of)
