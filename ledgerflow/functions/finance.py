"""Loan and transaction measures as Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loan_duration(start: str | Column = "start_date", end: str | Column = "end_date") -> Column:
    """Days from start to end; negative when the end precedes the start."""
    return F.datediff(_col(end), _col(start)).cast("int")


def installment_months(duration_days: str | Column = "loan_duration_days") -> Column:
    """Whole 30-day months of a duration, truncated toward zero."""
    return (_col(duration_days) / F.lit(30)).cast("int")


def monthly_rate(rate_percent: str | Column = "interest_rate") -> Column:
    """Monthly rate as a fraction, from an annual rate in percent."""
    return _col(rate_percent).cast("double") / 12.0 / 100.0


def level_payment(principal: Column, r: Column, n: Column) -> Column:
    """Unrounded level monthly payment P*r*(1+r)^n / ((1+r)^n - 1), in double."""
    growth = F.pow(F.lit(1.0) + r, n.cast("double"))
    return F.try_divide(principal.cast("double") * r * growth, growth - F.lit(1.0))


def loan_installment(
    principal: str | Column = "principal_amount",
    rate_percent: str | Column = "interest_rate",
    duration_days: str | Column = "loan_duration_days",
) -> Column:
    """Monthly installment in cents as DECIMAL(15,2).

    0.00 when the duration is NULL or shorter than one month, NULL for a zero
    rate, otherwise the level payment rounded half up to cents.
    """
    n = installment_months(duration_days)
    r = monthly_rate(rate_percent)
    payment = level_payment(_col(principal), r, n)
    return (
        F.when(_col(duration_days).isNull() | (n <= 0), F.lit(0).cast("decimal(15,2)"))
        .when(r == 0, F.lit(None).cast("decimal(15,2)"))
        .otherwise(F.round(payment, 2).try_cast("decimal(15,2)"))
    )


def repayment_percentage(
    principal: str | Column = "principal_amount", outstanding: str | Column = "outstanding_amount"
) -> Column:
    """Share of principal repaid, in percent, exact and rounded half up to 2 places.

    NULL when the outstanding amount is NULL or the principal is zero.
    """
    p, o = _col(principal), _col(outstanding)
    share = F.try_divide(p - o, p)
    return F.round(share * 100, 2).cast("double")


def signed_amount(amount: str | Column = "amount", kind: str | Column = "transaction_type") -> Column:
    """Credits positive; debits, transfers and any other type negative."""
    return F.when(_col(kind) == "credit", _col(amount)).otherwise(-_col(amount))
