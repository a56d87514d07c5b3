"""Search, list and detail queries over the curated tables.

Each query is a function from curated tables and arguments to a lazy
DataFrame. Filters on a table's own columns are applied before joins so they
reach the Parquet scan; joins are left to adaptive execution, which broadcasts
a side only when its measured size is under the broadcast threshold and
otherwise sort-merges, splitting skewed partitions such as a clearing account
that holds a tenth of all transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.contracts import CURATED_COLUMNS
from ledgerflow.functions.finance import repayment_percentage
from ledgerflow.operators.paging import PageArgs, page_args, page_totals, paginate
from ledgerflow.operators.selection import (
    amount_range,
    date_range,
    filter_equals,
    key_lookup,
    text_search,
)
from ledgerflow.operators.topk import top_n_per_group

RECENT_LIMIT = 50


def _owners(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("_owner"), F.col("name").alias("customer_name"), F.col("email").alias("customer_email")
    )


def accounts_with_customer(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts with their owner's name and email; accounts without an existing owner drop out."""
    joined = accounts.join(_owners(customers), accounts["customer_id"] == F.col("_owner"), "inner")
    return joined.select(*CURATED_COLUMNS["accounts"], "customer_name", "customer_email")


def loans_with_customer(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Loans with their borrower's name and email; loans of missing borrowers drop out."""
    joined = loans.join(_owners(customers), loans["customer_id"] == F.col("_owner"), "inner")
    return joined.select(*CURATED_COLUMNS["loans"], "customer_name", "customer_email")


def _account_keys(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("_acct"), "account_number", "customer_id")


def transactions_with_account(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions with their account number and owner id; orphans drop out."""
    joined = transactions.join(_account_keys(accounts), transactions["account_id"] == F.col("_acct"), "inner")
    return joined.select(*CURATED_COLUMNS["transactions"], "account_number", "customer_id")


def transactions_with_customer(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions with account number, owner id and owner name (two inner joins)."""
    with_acct = transactions_with_account(transactions, accounts)
    names = customers.select(F.col("id").alias("_owner"), F.col("name").alias("customer_name"))
    joined = with_acct.join(names, with_acct["customer_id"] == F.col("_owner"), "inner")
    return joined.select(*CURATED_COLUMNS["transactions"], "account_number", "customer_id", "customer_name")


# Newest-first orders with NULL dates first and an id tie-break.
def customer_order() -> list[Column]:
    return [F.col("created_date").desc_nulls_first(), F.col("id").asc()]


def account_order() -> list[Column]:
    return [F.col("opened_date").desc_nulls_first(), F.col("id").asc()]


def transaction_order() -> list[Column]:
    return [
        F.col("transaction_date").desc_nulls_first(),
        F.col("id").asc(),
        F.col("reference_id").asc_nulls_first(),
    ]


def loan_order() -> list[Column]:
    return [F.col("start_date").desc_nulls_first(), F.col("id").asc()]


def list_customers(customers: DataFrame, status=None, search=None, page=None, limit=None) -> DataFrame:
    """One page of customers by status and a name-or-email search, newest first."""
    args = page_args(page, limit)
    df = text_search(filter_equals(customers, status=status), search, ("name", "email"))
    return paginate(df, customer_order(), args)


def list_accounts(
    accounts: DataFrame, customers: DataFrame, customer_id=None, status=None, account_type=None, page=None, limit=None
) -> DataFrame:
    """One page of accounts with owner name and email, newest opened first.

    ``status`` filters the account's own status.
    """
    args = page_args(page, limit)
    df = filter_equals(accounts, customer_id=customer_id, status=status, account_type=account_type)
    return paginate(accounts_with_customer(df, customers), account_order(), args)


def _filtered_transactions(
    transactions: DataFrame, account_id=None, transaction_type=None, status=None,
    from_date=None, to_date=None, min_amount=None, max_amount=None,
) -> DataFrame:
    df = filter_equals(transactions, account_id=account_id, transaction_type=transaction_type, status=status)
    df = date_range(df, "transaction_date", from_date, to_date)
    return amount_range(df, "amount", min_amount, max_amount)


def list_transactions(
    transactions: DataFrame, accounts: DataFrame, account_id=None, transaction_type=None, status=None,
    from_date=None, to_date=None, min_amount=None, max_amount=None, page=None, limit=None,
) -> DataFrame:
    """One page of filtered transactions with account number and owner id, newest first."""
    args = page_args(page, limit)
    df = _filtered_transactions(
        transactions, account_id, transaction_type, status, from_date, to_date, min_amount, max_amount
    )
    return paginate(transactions_with_account(df, accounts), transaction_order(), args)


def transaction_page_totals(
    transactions: DataFrame, account_id=None, transaction_type=None, status=None,
    from_date=None, to_date=None, min_amount=None, max_amount=None, page=None, limit=None,
) -> DataFrame:
    """Matching transactions and page count of a transaction list.

    The total is counted before the join with accounts, so orphan
    transactions count although no page shows them.
    """
    args: PageArgs = page_args(page, limit)
    df = _filtered_transactions(
        transactions, account_id, transaction_type, status, from_date, to_date, min_amount, max_amount
    )
    return page_totals(df, args)


def list_loans(
    loans: DataFrame, customers: DataFrame, customer_id=None, status=None, loan_type=None, page=None, limit=None
) -> DataFrame:
    """One page of loans with borrower name and email, latest start first."""
    args = page_args(page, limit)
    df = filter_equals(loans, customer_id=customer_id, status=status, loan_type=loan_type)
    return paginate(loans_with_customer(df, customers), loan_order(), args)


def account_detail(accounts: DataFrame, customers: DataFrame, ids) -> DataFrame:
    """Requested accounts with their owner's name and email."""
    return accounts_with_customer(key_lookup(accounts, ids), customers)


def loan_detail(loans: DataFrame, customers: DataFrame, ids) -> DataFrame:
    """Requested loans with borrower name and email and the percentage repaid."""
    df = loans_with_customer(key_lookup(loans, ids), customers)
    return df.withColumn("repayment_percentage", repayment_percentage())


def transaction_detail(transactions: DataFrame, accounts: DataFrame, customers: DataFrame, ids) -> DataFrame:
    """Requested transactions with account number, owner id and owner name."""
    return transactions_with_customer(key_lookup(transactions, ids), accounts, customers)


def recent_transactions(transactions: DataFrame, accounts: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    """The ``n`` latest transactions of every owner across all their accounts, ranked."""
    owned = transactions_with_account(transactions, accounts).filter(F.col("customer_id").isNotNull())
    ranked = top_n_per_group(owned, ["customer_id"], transaction_order(), n)
    return ranked.select(
        "customer_id", "rank", "id", "account_id", "account_number", "transaction_type",
        "amount", "currency", "transaction_date", "status", "description",
    )


ACCOUNT_FIELDS = ["id", "account_number", "account_type", "balance", "currency", "status", "opened_date"]
TRANSACTION_FIELDS = [
    "id", "account_id", "account_number", "transaction_type", "amount",
    "currency", "transaction_date", "status", "description",
]


def customer_accounts(accounts: DataFrame, ids) -> DataFrame:
    """All accounts of the requested customers, newest opened first (NULL dates first, then id)."""
    owned = key_lookup(accounts, ids, "customer_id")
    return owned.select("customer_id", *ACCOUNT_FIELDS).orderBy("customer_id", *account_order())


def _sorted_list(rows: DataFrame, key: str, sort_key: Column, fields: list[str], name: str) -> DataFrame:
    packed = F.struct(sort_key.alias("_s"), F.struct(*fields).alias("_v"))
    grouped = rows.groupBy(key).agg(F.sort_array(F.collect_list(packed)).alias("_l"))
    return grouped.select(F.col(key).alias("id"), F.transform("_l", lambda x: x["_v"]).alias(name))


def customer_detail(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, ids, n: int = RECENT_LIMIT
) -> DataFrame:
    """Customer documents: the customer, all their accounts and their ``n`` latest transactions.

    Accounts are ordered newest opened first (NULL dates first, then id); the
    transactions keep the rank order of ``recent_transactions``. Customers
    without accounts or transactions get empty arrays.
    """
    wanted = key_lookup(customers, ids)
    owned = accounts.join(wanted.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    account_sort = F.struct(
        (-F.unix_date("opened_date")).alias("d"), F.col("id").alias("i")
    )
    account_lists = _sorted_list(owned, "customer_id", account_sort, ACCOUNT_FIELDS, "accounts")
    recent = recent_transactions(transactions, owned, n)
    txn_lists = _sorted_list(recent, "customer_id", F.col("rank"), TRANSACTION_FIELDS, "recent_transactions")
    doc = (
        wanted.select("id", F.struct(*CURATED_COLUMNS["customers"]).alias("customer"))
        .join(account_lists, "id", "left")
        .join(txn_lists, "id", "left")
    )
    account_type = account_lists.schema["accounts"].dataType
    txn_type = txn_lists.schema["recent_transactions"].dataType
    return doc.select(
        "id",
        "customer",
        F.coalesce(F.col("accounts"), F.array().cast(account_type)).alias("accounts"),
        F.coalesce(F.col("recent_transactions"), F.array().cast(txn_type)).alias("recent_transactions"),
    )


# Reference SQL (DuckDB, over the curated tables of CURATED_TABLES_SQL), default arguments.
ACCOUNTS_WITH_CUSTOMER_SQL = """
SELECT a.*, c.name AS customer_name, c.email AS customer_email
FROM curated_accounts a JOIN curated_customers c ON a.customer_id = c.id
"""

LOANS_WITH_CUSTOMER_SQL = """
SELECT l.*, c.name AS customer_name, c.email AS customer_email
FROM curated_loans l JOIN curated_customers c ON l.customer_id = c.id
"""

TRANSACTIONS_WITH_ACCOUNT_SQL = """
SELECT t.*, a.account_number, a.customer_id
FROM curated_transactions t JOIN curated_accounts a ON t.account_id = a.id
"""

TRANSACTIONS_WITH_CUSTOMER_SQL = """
SELECT t.*, a.account_number, a.customer_id, c.name AS customer_name
FROM curated_transactions t JOIN curated_accounts a ON t.account_id = a.id
JOIN curated_customers c ON a.customer_id = c.id
"""

RECENT_TRANSACTIONS_SQL = """
SELECT customer_id, CAST(rank AS INTEGER) AS rank, id, account_id, account_number, transaction_type, amount,
       currency, transaction_date, status, description
FROM (
    SELECT t.*, a.account_number, a.customer_id,
           row_number() OVER (PARTITION BY a.customer_id
                              ORDER BY t.transaction_date DESC NULLS FIRST, t.id ASC, t.reference_id ASC NULLS FIRST) AS rank
    FROM curated_transactions t JOIN curated_accounts a ON t.account_id = a.id
    WHERE a.customer_id IS NOT NULL
) WHERE rank <= 50
"""

LIST_CUSTOMERS_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY created_date DESC NULLS FIRST, id ASC) AS row_no, * FROM curated_customers
) WHERE row_no <= 25
"""

LIST_ACCOUNTS_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY a.opened_date DESC NULLS FIRST, a.id ASC) AS row_no, a.*,
           c.name AS customer_name, c.email AS customer_email
    FROM curated_accounts a JOIN curated_customers c ON a.customer_id = c.id
) WHERE row_no <= 25
"""

LIST_TRANSACTIONS_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY t.transaction_date DESC NULLS FIRST, t.id ASC, t.reference_id ASC NULLS FIRST)
               AS row_no, t.*, a.account_number, a.customer_id
    FROM curated_transactions t JOIN curated_accounts a ON t.account_id = a.id
) WHERE row_no <= 25
"""

LIST_LOANS_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY l.start_date DESC NULLS FIRST, l.id ASC) AS row_no, l.*,
           c.name AS customer_name, c.email AS customer_email
    FROM curated_loans l JOIN curated_customers c ON l.customer_id = c.id
) WHERE row_no <= 25
"""

PAGE_TOTALS_SQL = """
SELECT count(*) AS total, 1 AS page, 25 AS "limit", CAST(ceil(count(*) / 25.0) AS BIGINT) AS total_pages
FROM curated_transactions
"""

ACCOUNT_DETAIL_SQL = ACCOUNTS_WITH_CUSTOMER_SQL + " WHERE a.id IN (SELECT id FROM accounts)"

LOAN_DETAIL_SQL = """
SELECT l.*, c.name AS customer_name, c.email AS customer_email,
       CAST(round((l.principal_amount - l.outstanding_amount) * 100 / nullif(l.principal_amount, 0), 2) AS DOUBLE)
           AS repayment_percentage
FROM curated_loans l JOIN curated_customers c ON l.customer_id = c.id
WHERE l.id IN (SELECT id FROM loans)
"""

TRANSACTION_DETAIL_SQL = TRANSACTIONS_WITH_CUSTOMER_SQL + " WHERE t.id IN (SELECT id FROM account_txns)"

SIGNED_AMOUNTS_SQL = """
SELECT id, reference_id, CASE WHEN transaction_type = 'credit' THEN amount ELSE -amount END AS signed_amount
FROM curated_transactions
"""

KYC_LABELS_SQL = """
SELECT id, CASE WHEN kyc_verified THEN 'Verified' ELSE 'Pending' END AS kyc_label FROM curated_customers
"""

FLAG_EMAIL_SQL = """
SELECT id, email, regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}(\\n)?$') AS email_valid
FROM curated_customers
"""

CUSTOMER_ACCOUNTS_SQL = """
SELECT customer_id, id, account_number, account_type, balance, currency, status, opened_date
FROM curated_accounts WHERE customer_id IN (SELECT id FROM customers)
"""
