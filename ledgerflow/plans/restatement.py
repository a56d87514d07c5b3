"""How later arrivals change the figures of months that were already closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.plans.curate import CURATED_TABLES_SQL, TRANSACTION_SURVIVOR_ORDER, cleanse_transactions


def month_end_restatement(feed: DataFrame) -> DataFrame:
    """Each month's transactions as known when the month closed, and as known now.

    The table as curated at some moment holds, for every reference, the smallest row
    that had arrived by then. All those moments are covered at once: rows are first
    reduced to the smallest per reference and month of arrival, so a reference shared
    by a third of the feed shrinks before it is shuffled. A running minimum over the
    months then gives the row that stood from each arrival until the next. A row
    counts at close if it stood when the month of its own date ended.
    """
    fields = [*TRANSACTION_SURVIVOR_ORDER, "amount", "transaction_date"]
    arrived = F.trunc("received_at", "month")
    monthly = cleanse_transactions(feed).groupBy("reference_id", arrived.alias("since")).agg(F.min(F.struct(*fields)).alias("row"))
    by_reference = Window.partitionBy("reference_id").orderBy("since")
    standing = monthly.select(
        "since", F.lead("since").over(by_reference).alias("until"), F.min("row").over(by_reference).alias("row")
    ).select("since", "until", "row.amount", F.trunc("row.transaction_date", "month").alias("month"))
    now = F.col("until").isNull()
    at_close = (F.col("month") >= F.col("since")) & (now | (F.col("month") < F.col("until")))

    def total(counted):
        return F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0)).cast("decimal(25,2)")

    figures = standing.filter("month IS NOT NULL").filter(at_close | now).groupBy("month").agg(
        F.count_if(at_close).alias("count_at_close"), total(at_close).alias("total_at_close"),
        F.count_if(now).alias("count_now"), total(now).alias("total_now"),
    )
    return figures


# Reference SQL (DuckDB): every month's earlier arrivals curated separately.
MONTH_END_RESTATEMENT_SQL = CURATED_TABLES_SQL + """
, months AS (SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month
             FROM cleansed_transactions WHERE transaction_date IS NOT NULL),
known AS (
    SELECT m.month, t.amount, t.transaction_date,
           row_number() OVER (PARTITION BY m.month, t.reference_id ORDER BY t.id, t.received_at, t.source_file) AS place
    FROM months m JOIN cleansed_transactions t ON t.received_at < m.month + INTERVAL 1 MONTH
),
at_close AS (
    SELECT month, count(*) AS n, sum(amount) AS total FROM known
    WHERE place = 1 AND date_trunc('month', transaction_date) = month GROUP BY month
),
current AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS n, sum(amount) AS total
    FROM curated_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT month, coalesce(c.n, 0), coalesce(c.total, 0), coalesce(w.n, 0), coalesce(w.total, 0)
FROM at_close c FULL JOIN current w USING (month)
"""
