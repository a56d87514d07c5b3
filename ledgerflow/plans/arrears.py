"""How far active loans are behind their repayment schedule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.finance import installment_months, monthly_rate
from ledgerflow.plans.analytics import balance_after
from ledgerflow.plans.curate import CURATED_TABLES_SQL


def _months_paid(owed: Column, due: Column, balance) -> Column:
    """The last month up to ``due`` whose scheduled balance still covers what is owed, or 0.

    Balances never rise, so halving the range finds it in as many steps as the
    number of months has binary digits, without laying out the schedule.
    """
    def halve(span: Column, _) -> Column:
        middle = F.ceil((span["low"] + span["high"]) / 2).cast("int")
        covered = balance(middle) >= owed
        return F.struct(
            F.when(covered, middle).otherwise(span["low"]).alias("low"),
            F.when(covered, span["high"]).otherwise(F.greatest(middle - 1, span["low"])).alias("high"),
        )

    steps = F.sequence(F.lit(0), F.length(F.bin(due)).cast("int"))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), due.alias("high")), halve)["low"]


def loan_arrears(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Active loans with the balance due on a day, the amount owed beyond it and the months it takes back.

    ``months_behind`` counts the months due so far whose scheduled balance, in
    whole cents, is already under the outstanding amount. Loans without an
    installment or an outstanding amount are left out.
    """
    rated = loans.filter((F.col("status") == "active") & (F.col("emi_amount") > 0) & F.col("outstanding_amount").isNotNull())
    months = installment_months()
    passed = (F.datediff(F.lit(as_of), "start_date") / 30).cast("int")
    due = rated.withColumns({"_n": months, "_r": monthly_rate(), "months_due": F.greatest(F.lit(0), F.least(passed, months))})
    principal = F.col("principal_amount")

    def balance(month: Column) -> Column:
        cents = F.round(balance_after(month, principal.cast("double"), F.col("_r"), F.col("_n")), 2).cast("decimal(15,2)")
        return F.when(month == 0, principal).otherwise(cents)

    owed = F.col("outstanding_amount")
    measured = due.withColumns(
        {"scheduled_balance": balance(F.col("months_due")), "_paid": _months_paid(owed, F.col("months_due"), balance)}
    )
    late = F.greatest(owed - F.col("scheduled_balance"), F.lit(0)).cast("decimal(15,2)")
    return measured.select(
        "id", "customer_id", "outstanding_amount", "months_due", "scheduled_balance",
        late.alias("arrears_amount"), (F.col("months_due") - F.col("_paid")).alias("months_behind"),
    )


# Reference SQL (DuckDB) for 11 May 2026: counts over the whole schedule. The balance after month k is
# written as P * (1 - (g^k - 1) / (g^n - 1)), where g is the monthly growth.
LOAN_ARREARS_SQL = CURATED_TABLES_SQL + """
, due AS (
    SELECT id, customer_id, outstanding_amount AS owed, principal_amount, 1 + CAST(interest_rate AS DOUBLE) / 1200 AS g,
           CAST(trunc(loan_duration_days / 30.0) AS INTEGER) AS n,
           greatest(0, least(n, CAST(trunc(datediff('day', start_date, DATE '2026-05-11') / 30.0) AS INTEGER))) AS months_due
    FROM curated_loans WHERE status = 'active' AND emi_amount > 0 AND outstanding_amount IS NOT NULL
),
months AS (SELECT *, unnest(generate_series(0, months_due)) AS k FROM due),
schedule AS (
    SELECT *, CAST(round(principal_amount * (1 - (pow(g, k) - 1) / (pow(g, n) - 1)), 2) AS DECIMAL(15,2)) AS balance FROM months
)
SELECT id, customer_id, owed, months_due, min(balance) AS scheduled_balance,
       greatest(owed - min(balance), 0) AS arrears_amount, count(*) FILTER (k > 0 AND balance < owed) AS months_behind
FROM schedule GROUP BY id, customer_id, owed, months_due
"""
