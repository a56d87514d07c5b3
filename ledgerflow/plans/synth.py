"""Synthetic raw tables of any size, and planted defects for validation tests.

Tables are generated with ``spark.range`` so every task builds its own slice;
each random draw is a hash of (row id, seed, column name), so a table is the
same whatever its partitioning and any slice can be rebuilt on its own.
Children pick parents uniformly among existing ids, so the tables are
key-consistent by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import RAW_SCHEMAS, columns_of, types_of
from ledgerflow.functions.clock import ntz

_SCALE = float(1 << 53)


def uniform(seed: int, name: str, key: str = "id") -> Column:
    """A reproducible draw in [0, 1) per row, independent per column name."""
    h = F.xxhash64(F.col(key), F.lit(seed), F.lit(name))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def pick(u: Column, weighted: list[tuple[object, float]]) -> Column:
    """A categorical draw from (value, weight) pairs by cumulative weight."""
    total = sum(w for _, w in weighted)
    out, acc = None, 0.0
    for value, w in weighted[:-1]:
        acc += w / total
        lit = F.lit(value)
        out = F.when(u < acc, lit) if out is None else out.when(u < acc, lit)
    last = F.lit(weighted[-1][0])
    return last if out is None else out.otherwise(last)


def between(u: Column, lo: float, hi: float) -> Column:
    return F.lit(lo) + u * F.lit(hi - lo)


def _cast(df: DataFrame, table: str) -> DataFrame:
    types = types_of(RAW_SCHEMAS[table])
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns_of(RAW_SCHEMAS[table])])


def synth_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date, partitions: int | None = None) -> DataFrame:
    base = spark.range(1, n + 1, numPartitions=partitions)
    u = lambda name: uniform(seed, f"customers.{name}")
    age_days = between(u("age"), 18 * 365.25, 80 * 365.25).cast("int")
    df = base.select(
        "id",
        F.concat(F.lit("Customer "), F.col("id")).alias("name"),
        F.concat(F.lit("user"), F.col("id"), F.lit("@example.com")).alias("email"),
        F.lpad((u("phone") * F.lit(1e10)).cast("bigint").cast("string"), 10, "0").alias("phone"),
        F.concat(F.lit("Unit "), F.col("id"), F.lit(", Main Street")).alias("address"),
        F.date_format(F.date_sub(F.lit(as_of), age_days), "dd/MM/yyyy").alias("date_of_birth"),
        pick(u("status"), [(1, 80), (2, 15), (3, 5)]).alias("status_code"),
        (ntz(dt.datetime.combine(as_of, dt.time()))
         - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (u("created") * F.lit(5 * 365 * 86400)).cast("int"))
         ).alias("created_date"),
        (u("kyc") < 0.5).alias("kyc_verified"),
    )
    return _cast(df, "customers")


def synth_accounts(spark: SparkSession, n: int, customers: int, seed: int, as_of: dt.date,
                   partitions: int | None = None) -> DataFrame:
    base = spark.range(1, n + 1, numPartitions=partitions)
    u = lambda name: uniform(seed, f"accounts.{name}")
    kind = pick(u("type"), [("savings", 1), ("current", 1), ("fixed_deposit", 1)])
    r = u("balance")
    balance = (
        F.when(kind == "savings", between(r, 100, 50_000))
        .when(kind == "current", between(r, -10_000, 100_000))
        .otherwise(between(r, 10_000, 500_000))
    )
    df = base.select(
        "id",
        (F.lit(1) + (u("owner") * F.lit(customers)).cast("bigint")).alias("customer_id"),
        F.concat(F.lit("ACC"), F.lpad(F.col("id").cast("string"), 12, "0")).alias("account_number"),
        kind.alias("account_type"),
        F.round(balance, 2).alias("balance"),
        pick(u("currency"), [("USD", 85), ("EUR", 5), ("GBP", 5), (None, 5)]).alias("currency"),
        pick(u("status"), [("active", 75), ("dormant", 15), ("closed", 10)]).alias("status"),
        F.date_sub(F.lit(as_of), (u("opened") * F.lit(3650)).cast("int")).alias("opened_date"),
    )
    return _cast(df, "accounts")


def synth_transactions(spark: SparkSession, n: int, accounts: int, seed: int, as_of: dt.date,
                       partitions: int | None = None) -> DataFrame:
    base = spark.range(1, n + 1, numPartitions=partitions)
    u = lambda name: uniform(seed, f"txns.{name}")
    end = ntz(dt.datetime.combine(as_of, dt.time(23, 59, 59)))
    when = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (u("date") * F.lit(730 * 86400)).cast("int"))
    received = when + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (u("lag") * F.lit(6 * 3600)).cast("int"))
    window_start = F.date_trunc("hour", received) - F.make_dt_interval(
        F.lit(0), F.pmod(F.hour(received), F.lit(6)), F.lit(0), F.lit(0)
    )
    df = base.select(
        "id",
        (F.lit(1) + (u("account") * F.lit(accounts)).cast("bigint")).alias("account_id"),
        pick(u("type"), [("credit", 1), ("debit", 1), ("transfer", 1)]).alias("transaction_type"),
        F.round(between(u("amount") * u("amount2"), 10, 10_000), 2).alias("amount"),
        pick(u("currency"), [("USD", 90), ("EUR", 5), ("GBP", 5)]).alias("currency"),
        when.alias("transaction_date"),
        F.concat(F.lit("Payment "), F.col("id")).alias("description"),
        pick(u("status"), [("completed", 85), ("pending", 8), ("failed", 5), ("reversed", 2)]).alias("status"),
        F.concat(F.lit("TXN"), F.lpad(F.col("id").cast("string"), 15, "0")).alias("reference_id"),
        F.concat(F.lit("landing/txn_"), F.date_format(window_start, "yyyyMMdd_HH"), F.lit(".csv")).alias("source_file"),
        received.alias("received_at"),
    )
    return _cast(df, "account_txns")


LOAN_PRINCIPALS = {"home": (100_000, 500_000), "personal": (1_000, 50_000), "auto": (10_000, 50_000),
                   "education": (5_000, 100_000)}


def synth_loans(spark: SparkSession, n: int, customers: int, seed: int, as_of: dt.date,
                partitions: int | None = None) -> DataFrame:
    base = spark.range(1, n + 1, numPartitions=partitions)
    u = lambda name: uniform(seed, f"loans.{name}")
    kind = pick(u("type"), [(k, 1) for k in LOAN_PRINCIPALS])
    r = u("principal")
    principal = None
    for k, (lo, hi) in LOAN_PRINCIPALS.items():
        principal = F.when(kind == k, between(r, lo, hi)) if principal is None else principal.when(kind == k, between(r, lo, hi))
    principal = F.round(principal, 2)
    start = F.date_sub(F.lit(as_of), (u("start") * F.lit(3650)).cast("int"))
    end = F.date_add(start, F.lit(365) * (F.lit(5) + (u("term") * F.lit(26)).cast("int")))
    df = base.select(
        "id",
        (F.lit(1) + (u("owner") * F.lit(customers)).cast("bigint")).alias("customer_id"),
        kind.alias("loan_type"),
        principal.alias("principal_amount"),
        F.round(principal * u("outstanding"), 2).alias("outstanding_amount"),
        F.round(between(u("rate"), 3, 15), 2).alias("interest_rate"),
        F.date_format(start, "dd/MM/yyyy").alias("start_date"),
        F.date_format(end, "dd/MM/yyyy").alias("end_date"),
        pick(u("status"), [("active", 70), ("closed", 20), ("defaulted", 5), ("restructured", 5)]).alias("status"),
    )
    return _cast(df, "loans")


def synthesize_tables(
    spark: SparkSession, sizes: dict[str, int], seed: int = 42, as_of: dt.date = dt.date(2026, 5, 11),
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """Key-consistent raw customers, accounts, account_txns and loans of the given sizes."""
    c, a = sizes["customers"], sizes["accounts"]
    return {
        "customers": synth_customers(spark, c, seed, as_of, partitions),
        "accounts": synth_accounts(spark, a, c, seed, as_of, partitions),
        "account_txns": synth_transactions(spark, sizes["account_txns"], a, seed, as_of, partitions),
        "loans": synth_loans(spark, sizes["loans"], c, seed, as_of, partitions),
    }


# Planted loan defects by id modulo 103: rate 97.50, end 100 days before start,
# NULL outstanding amount, zero rate.
LOAN_DEFECT_MODULUS = 103


def inject_loan_defects(loans: DataFrame, modulus: int = LOAN_DEFECT_MODULUS) -> DataFrame:
    """Corrupt selected loans so each validation rule has rows to find; nothing added or removed."""
    rem = F.pmod(F.col("id"), F.lit(modulus))
    return loans.withColumns({
        "interest_rate": F.when(rem == 1, F.lit(97.50).cast("decimal(5,2)"))
        .when(rem == 4, F.lit(0).cast("decimal(5,2)"))
        .otherwise(F.col("interest_rate")),
        "end_date": F.when(rem == 2, F.date_sub("start_date", 100)).otherwise(F.col("end_date")),
        "outstanding_amount": F.when(rem == 3, F.lit(None).cast("decimal(15,2)")).otherwise(F.col("outstanding_amount")),
    })


# Planted defects of the raw tables, selected by id modulo a per-table constant so
# defects grow with the data. Each entry: remainder, defect name, column, new
# value, and an optional condition a row must meet to carry the defect.
Defect = tuple[int, str, str, Column, "Column | None"]


def raw_defects(as_of: dt.date) -> dict[str, tuple[int, list[Defect]]]:
    """Defect kinds per raw table: (modulus, [(remainder, name, column, corrupted value, condition)])."""
    future = (as_of + dt.timedelta(days=365)).strftime("%d/%m/%Y")
    future_ts = ntz(dt.datetime.combine(as_of + dt.timedelta(days=30), dt.time(12)))
    return {
        "customers": (100, [
            (1, "null_email", "email", F.lit(None).cast("string"), None),
            (2, "unknown_status", "status_code", F.lit(99), None),
            (3, "future_birth", "date_of_birth", F.lit(future), None),
            (4, "shared_email", "email", F.lit("shared.customer@example.com"), None),
            (5, "email_without_at", "email", F.lit("no-at-sign.example.com"), None),
            (6, "punctuated_phone", "phone", F.lit("+1 (555) 010-9999"), None),
            (7, "impossible_birth", "date_of_birth", F.lit("31/02/1980"), None),
        ]),
        "accounts": (300, [
            (1, "negative_savings", "balance", -F.abs(F.col("balance")) - F.lit(1),
             F.trim(F.col("account_type")) == "savings"),
            (2, "unknown_type", "account_type", F.lit("checking"), None),
            (3, "shared_number", "account_number", F.lit("ACC-SHARED"), None),
        ]),
        "account_txns": (997, [
            (1, "negative_amount", "amount", -F.abs(F.coalesce(F.col("amount"), F.lit(1))) - F.lit(1), None),
            (2, "future_date", "transaction_date", future_ts, None),
            (3, "unknown_account", "account_id", F.lit(-1).cast("bigint"), None),
            (4, "shared_reference", "reference_id", F.lit("TXN-SHARED"), None),
            (5, "zero_amount", "amount", F.lit(0), None),
            (6, "null_currency", "currency", F.lit(None).cast("string"), None),
        ]),
    }


def inject_defects(df: DataFrame, modulus: int, defects: list[Defect]) -> DataFrame:
    """Corrupt rows whose id modulo ``modulus`` selects a defect; other rows and columns unchanged.

    Adds ``defect``, the planted defect's name (NULL on untouched rows), so checks
    can be scored against what was planted.
    """
    rem = F.pmod(F.col("id"), F.lit(modulus))
    hit = {name: (rem == r) & (cond if cond is not None else F.lit(True)) for r, name, _c, _v, cond in defects}
    updates: dict[str, Column] = {}
    for _r, name, column, value, _cond in defects:
        base = updates.get(column, F.col(column))
        updates[column] = F.when(hit[name], value.cast(df.schema[column].dataType)).otherwise(base)
    label = None
    for _r, name, _c, _v, _cond in defects:
        label = F.when(hit[name], F.lit(name)) if label is None else label.when(hit[name], F.lit(name))
    return df.withColumn("defect", label).withColumns(updates)
