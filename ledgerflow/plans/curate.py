"""Curation pipelines: raw landing tables to the curated tables.

Step order matters and follows the load job: text is trimmed first, then
values are cleansed, filters run, and de-duplication comes last, so a key
whose lowest-id row is filtered out survives through its next row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.contracts import CURATED_COLUMNS, CURATED_SCHEMAS, CUSTOMER_STATUS_CODES, types_of
from ledgerflow.functions.cleanse import (
    conform_columns,
    decode_labels,
    fill_default,
    keep_positive,
    parse_date,
    trim_strings,
    uppercase,
)
from ledgerflow.functions.finance import loan_duration, loan_installment
from ledgerflow.operators.dedup import keep_first_per_key

# Survivor order of each natural-key de-duplication.
TRANSACTION_SURVIVOR_ORDER = ["id", "received_at", "source_file"]


def conform(df: DataFrame, table: str, renames: dict[str, str] | None = None) -> DataFrame:
    """The curated table's columns, in order, with their declared types."""
    return conform_columns(df, CURATED_COLUMNS[table], types_of(CURATED_SCHEMAS[table]), renames)


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Trim, upper-case names, parse birth dates and decode status codes (no dedup)."""
    df = uppercase(trim_strings(raw), "name")
    df = df.withColumns(
        {
            "date_of_birth": parse_date("date_of_birth"),
            "status_code": decode_labels("status_code", CUSTOMER_STATUS_CODES),
        }
    )
    return conform(df, "customers", {"status_code": "status"})


def curate_customers(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleansed customers, one row per trimmed email (lowest id wins; NULLs form one group).

    Like the other curated tables, it can be asked for some ``columns`` alone.
    """
    return keep_first_per_key(cleanse_customers(raw), "email", ["id"], columns=columns)


def cleanse_accounts(raw: DataFrame) -> DataFrame:
    """Trim and default the currency (no dedup)."""
    return conform(fill_default(trim_strings(raw), "currency", "USD"), "accounts")


def curate_accounts(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleansed accounts, one row per trimmed account number (lowest id wins)."""
    return keep_first_per_key(cleanse_accounts(raw), "account_number", ["id"], columns=columns)


def cleanse_transactions(raw: DataFrame) -> DataFrame:
    """Trim, keep positive amounts and default the currency; arrival columns kept."""
    return fill_default(keep_positive(trim_strings(raw), "amount"), "currency", "USD")


def curate_transactions(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleansed transactions, one row per trimmed reference.

    The survivor has the lowest id, then the earliest arrival, then the
    smallest landing file name. Arrival columns are dropped afterwards.
    """
    columns = columns or CURATED_COLUMNS["transactions"]
    return keep_first_per_key(cleanse_transactions(raw), "reference_id", TRANSACTION_SURVIVOR_ORDER, columns=columns)


def with_loan_measures(df: DataFrame) -> DataFrame:
    """Add loan_duration_days and emi_amount from typed start and end dates."""
    with_days = df.withColumn("loan_duration_days", loan_duration("start_date", "end_date"))
    return with_days.withColumn("emi_amount", loan_installment())


def curate_loans(raw: DataFrame) -> DataFrame:
    """Trim, parse both dates, derive duration and installment. No row dropped."""
    df = trim_strings(raw).withColumns(
        {"start_date": parse_date("start_date"), "end_date": parse_date("end_date")}
    )
    return conform(with_loan_measures(df), "loans")


def curate_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four curated tables from the raw ones (``account_txns`` feeds ``transactions``)."""
    return {
        "customers": curate_customers(raw["customers"]),
        "accounts": curate_accounts(raw["accounts"]),
        "transactions": curate_transactions(raw["account_txns"]),
        "loans": curate_loans(raw["loans"]),
    }


def dedup_losers(df: DataFrame, key: str, reason: str) -> DataFrame:
    """Rows that lose a lowest-id de-duplication, counted per id.

    Rows are first counted per (key, id), so a hot key is pre-aggregated before
    it meets the per-key winner; the winner's id keeps one of its rows.
    """
    per_id = df.groupBy(F.col(key).alias("_k"), "id").agg(F.count(F.lit(1)).alias("_n"))
    winners = per_id.groupBy("_k").agg(F.min("id").alias("_win"))
    joined = per_id.join(winners, per_id["_k"].eqNullSafe(winners["_k"])).select(per_id["id"], "_n", "_win")
    dropped = F.col("_n") - F.when(F.col("id") == F.col("_win"), 1).otherwise(0)
    return (
        joined.withColumn("_d", dropped)
        .filter(F.col("_d") > 0)
        .groupBy("id")
        .agg(F.sum("_d").alias("dropped_rows"))
        .withColumn("reason", F.lit(reason))
    )


def curation_rejects(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row the curation drops, with its reason, counted per (table, id, reason).

    For each table, raw rows equal curated rows plus the dropped rows.
    """
    customers = dedup_losers(cleanse_customers(raw["customers"]), "email", "duplicate_email")
    accounts = dedup_losers(cleanse_accounts(raw["accounts"]), "account_number", "duplicate_account_number")
    txns = trim_strings(raw["account_txns"])
    bad = (
        txns.filter(~F.coalesce(F.col("amount") > 0, F.lit(False)))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("dropped_rows"))
        .withColumn("reason", F.lit("non_positive_amount"))
    )
    dup_refs = dedup_losers(cleanse_transactions(raw["account_txns"]), "reference_id", "duplicate_reference")
    parts = [
        customers.withColumn("table", F.lit("customers")),
        accounts.withColumn("table", F.lit("accounts")),
        bad.withColumn("table", F.lit("transactions")),
        dup_refs.withColumn("table", F.lit("transactions")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "id", "reason", F.col("dropped_rows").cast("bigint"))


# The four curated tables in DuckDB SQL over the raw tables (views customers,
# accounts, account_txns and loans); queries' reference SQL builds on these.
CURATED_TABLES_SQL = """
WITH
cleansed_customers AS (
    SELECT id,
           upper(trim(name, ' ')) AS name,
           trim(email, ' ') AS email,
           trim(phone, ' ') AS phone,
           trim(address, ' ') AS address,
           CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(date_of_birth, ' '), '%d/%m/%Y') AS DATE) END AS date_of_birth,
           CASE status_code WHEN 1 THEN 'active' WHEN 2 THEN 'inactive' WHEN 3 THEN 'blocked'
                ELSE CAST(status_code AS VARCHAR) END AS status,
           created_date,
           kyc_verified
    FROM customers
),
curated_customers AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY id) AS _rn FROM cleansed_customers
    ) WHERE _rn = 1
),
cleansed_accounts AS (
    SELECT id, customer_id, trim(account_number, ' ') AS account_number,
           trim(account_type, ' ') AS account_type, balance,
           coalesce(trim(currency, ' '), 'USD') AS currency,
           trim(status, ' ') AS status, opened_date
    FROM accounts
),
curated_accounts AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY id) AS _rn FROM cleansed_accounts
    ) WHERE _rn = 1
),
cleansed_transactions AS (
    SELECT id, account_id, trim(transaction_type, ' ') AS transaction_type, amount,
           coalesce(trim(currency, ' '), 'USD') AS currency, transaction_date,
           trim(description, ' ') AS description, trim(status, ' ') AS status,
           trim(reference_id, ' ') AS reference_id,
           trim(source_file, ' ') AS source_file, received_at
    FROM account_txns
    WHERE amount > 0
),
curated_transactions AS (
    SELECT id, account_id, transaction_type, amount, currency, transaction_date, description, status, reference_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY reference_id ORDER BY id, received_at, source_file) AS _rn
        FROM cleansed_transactions
    ) WHERE _rn = 1
),
parsed_loans AS (
    SELECT id, customer_id, trim(loan_type, ' ') AS loan_type, principal_amount, outstanding_amount, interest_rate,
           CASE WHEN regexp_full_match(trim(start_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(start_date, ' '), '%d/%m/%Y') AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(trim(end_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(end_date, ' '), '%d/%m/%Y') AS DATE) END AS end_date,
           trim(status, ' ') AS status
    FROM loans
),
measured_loans AS (
    SELECT *, CAST(datediff('day', start_date, end_date) AS INTEGER) AS loan_duration_days,
           CAST(interest_rate AS DOUBLE) / 12 / 100 AS _r
    FROM parsed_loans
),
curated_loans AS (
    SELECT id, customer_id, loan_type, principal_amount, outstanding_amount, interest_rate, start_date, end_date,
           status, loan_duration_days,
           CASE WHEN loan_duration_days IS NULL OR trunc(loan_duration_days / 30.0) <= 0 THEN CAST(0 AS DECIMAL(15,2))
                WHEN _r = 0 THEN NULL
                ELSE CAST(round(CAST(principal_amount AS DOUBLE) * _r * pow(1 + _r, trunc(loan_duration_days / 30.0))
                          / (pow(1 + _r, trunc(loan_duration_days / 30.0)) - 1), 2) AS DECIMAL(15,2)) END AS emi_amount
    FROM measured_loans
)
"""

# Reference SQL of each curated table and of the raw-feed dedup (DuckDB).
CURATE_CUSTOMERS_SQL = CURATED_TABLES_SQL + "SELECT * FROM curated_customers"
CURATE_ACCOUNTS_SQL = CURATED_TABLES_SQL + "SELECT * FROM curated_accounts"
CURATE_TRANSACTIONS_SQL = CURATED_TABLES_SQL + "SELECT * FROM curated_transactions"
CURATE_LOANS_SQL = CURATED_TABLES_SQL + "SELECT * FROM curated_loans"
DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM account_txns"

CURATE_REJECTS_SQL = """
WITH
txn AS (SELECT *, trim(reference_id, ' ') AS ref FROM account_txns),
bad AS (
    SELECT 'transactions' AS "table", id, 'non_positive_amount' AS reason, count(*) AS dropped_rows
    FROM txn WHERE NOT coalesce(amount > 0, false) GROUP BY id
),
kept AS (
    SELECT id, ref, row_number() OVER (PARTITION BY ref ORDER BY id, received_at, trim(source_file, ' ')) AS rn
    FROM txn WHERE amount > 0
),
dup_ref AS (
    SELECT 'transactions' AS "table", id, 'duplicate_reference' AS reason, count(*) AS dropped_rows
    FROM kept WHERE rn > 1 GROUP BY id
),
cust AS (
    SELECT id, row_number() OVER (PARTITION BY trim(email, ' ') ORDER BY id) AS rn FROM customers
),
acct AS (
    SELECT id, row_number() OVER (PARTITION BY trim(account_number, ' ') ORDER BY id) AS rn FROM accounts
)
SELECT * FROM bad
UNION ALL SELECT * FROM dup_ref
UNION ALL SELECT 'customers', id, 'duplicate_email', count(*) FROM cust WHERE rn > 1 GROUP BY id
UNION ALL SELECT 'accounts', id, 'duplicate_account_number', count(*) FROM acct WHERE rn > 1 GROUP BY id
"""
