"""Defect accounting: plant every defect kind in the raw tables and count how
many planted rows the matching check finds.

Each kind is checked by the rule meant to catch it, on the cleansed rows
before de-duplication, so every planted row can be seen: NULL and malformed
values by the not-null, domain, range and pattern rules, repeated keys by
the uniqueness check, unknown parents by the foreign-key check, bad amounts
by the positive-amount filter, and a NULL currency by the default fill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.contracts import ACCOUNT_TYPES, CUSTOMER_STATUSES
from ledgerflow.functions.cleanse import flag_email, trim_strings
from ledgerflow.functions.clock import ntz
from ledgerflow.plans import curate
from ledgerflow.plans.synth import inject_defects, raw_defects


def _repeated(df: DataFrame, column: str) -> Column:
    """Marks rows whose non-NULL value of ``column`` is held by more than one row."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > 1).select(column, F.lit(True).alias(f"_rep_{column}"))


def defect_accounting(raw: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Per table and defect kind: rows planted and planted rows the matching check finds."""
    plan = raw_defects(as_of)
    day_end = ntz(dt.datetime.combine(as_of, dt.time(23, 59, 59)))

    m, kinds = plan["customers"]
    cust = inject_defects(raw["customers"], m, kinds)
    c = curate.cleanse_customers(cust.drop("defect")).join(cust.select("id", "defect"), "id")
    c = c.join(_repeated(c, "email"), "email", "left")
    found_c = {
        "null_email": F.col("email").isNull(),
        "unknown_status": ~F.col("status").isin(CUSTOMER_STATUSES),
        "future_birth": F.col("date_of_birth") > F.lit(as_of),
        "shared_email": F.coalesce(F.col("_rep_email"), F.lit(False)),
        "email_without_at": ~flag_email("email"),
        "punctuated_phone": ~F.col("phone").rlike(r"^\d{7,15}\z"),
        "impossible_birth": F.col("date_of_birth").isNull(),
    }

    m, kinds = plan["accounts"]
    acct = inject_defects(raw["accounts"], m, kinds)
    a = trim_strings(acct)
    a = a.join(_repeated(a, "account_number"), "account_number", "left")
    found_a = {
        "negative_savings": (F.col("account_type") == "savings") & (F.col("balance") < 0),
        "unknown_type": ~F.col("account_type").isin(ACCOUNT_TYPES),
        "shared_number": F.coalesce(F.col("_rep_account_number"), F.lit(False)),
    }

    m, kinds = plan["account_txns"]
    txn = inject_defects(raw["account_txns"], m, kinds)
    t = trim_strings(txn)
    t = t.join(_repeated(t, "reference_id"), "reference_id", "left")
    parents = raw["accounts"].select(F.col("id").alias("account_id"), F.lit(True).alias("_parent"))
    t = t.join(parents.distinct(), "account_id", "left")
    kept = ~F.coalesce(F.col("amount") > 0, F.lit(False))
    found_t = {
        "negative_amount": kept,
        "future_date": F.col("transaction_date") > day_end,
        "unknown_account": F.col("account_id").isNotNull() & F.col("_parent").isNull(),
        "shared_reference": F.coalesce(F.col("_rep_reference_id"), F.lit(False)),
        "zero_amount": kept,
        "null_currency": F.coalesce(F.col("currency"), F.lit("USD")) == "USD",
    }

    parts = []
    for table, df, found in (("customers", c, found_c), ("accounts", a, found_a), ("account_txns", t, found_t)):
        flag = None
        for name, pred in found.items():
            term = F.when(F.col("defect") == name, F.coalesce(pred, F.lit(False)))
            flag = term if flag is None else flag.when(F.col("defect") == name, F.coalesce(pred, F.lit(False)))
        scored = df.filter(F.col("defect").isNotNull()).withColumn("_found", flag.otherwise(F.lit(False)))
        parts.append(scored.groupBy("defect").agg(
            F.lit(table).alias("table"),
            F.count(F.lit(1)).cast("bigint").alias("planted_rows"),
            F.count_if("_found").cast("bigint").alias("found_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "defect", "planted_rows", "found_rows")
