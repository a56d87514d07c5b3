"""A whole transaction list laid out as numbered pages that open alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.ids import assign_ids
from ledgerflow.operators.paging import DEFAULT_LIMIT
from ledgerflow.plans.curate import CURATED_TABLES_SQL
from ledgerflow.plans.queries import transaction_order, transactions_with_account


def write_transaction_pages(transactions: DataFrame, accounts: DataFrame, path: str, limit: int = DEFAULT_LIMIT) -> None:
    """Write every listed transaction with its row number and page, newest first.

    Row numbers come from the row counts of sorted ranges, so no task sorts or
    numbers the whole list. Each file holds a run of pages in order, and its
    statistics tell a reader which pages those are.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    listed = transactions_with_account(transactions, accounts)
    numbered = assign_ids(listed, transaction_order(), column="row_no")
    page = F.ceil(F.col("row_no") / limit).cast("bigint").alias("page")
    numbered.select(page, *numbered.columns).write.mode("overwrite").parquet(path)


def open_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """The rows of one page in order; a page past the end is empty.

    The filter reaches the scan, which skips files and row groups of other pages,
    so page 100,000 costs as much as page 1.
    """
    if page < 1:
        raise ValueError("pages are numbered from 1")
    return spark.read.parquet(path).filter(F.col("page") == page).orderBy("row_no")


TRANSACTION_PAGES_SQL = CURATED_TABLES_SQL + """
, listed AS (
    SELECT row_number() OVER (ORDER BY t.transaction_date DESC NULLS FIRST, t.id, t.reference_id NULLS FIRST) AS row_no,
           t.*, a.account_number, a.customer_id
    FROM curated_transactions t JOIN curated_accounts a ON a.id = t.account_id
)
SELECT CAST(ceil(row_no / 25.0) AS BIGINT) AS page, * FROM listed
"""
