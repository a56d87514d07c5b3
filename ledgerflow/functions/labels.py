"""Report labels shown next to customer and account rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kyc_label(column: str = "kyc_verified") -> Column:
    """'Verified' for a checked identity, 'Pending' when false or unknown."""
    return F.when(F.col(column), F.lit("Verified")).otherwise(F.lit("Pending"))


def account_type_label(column: str = "account_type") -> Column:
    """Underscores to spaces, then each word capitalised: fixed_deposit gives Fixed Deposit."""
    return F.initcap(F.regexp_replace(F.col(column), "_", " "))
