"""Declared contracts of the four banking tables.

One place holds what the load job, the integrity checks and the queries agree on:
the raw landing schemas, the curated schemas and their column order, required
columns, text widths, CHECK constraints, keys, foreign keys and column defaults.
Everything is plain data or Column builders, so operators stay generic and take
column names as arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.clock import ntz

# Raw landing schemas, as the load job receives the tables (Spark DDL strings).
RAW_SCHEMAS: dict[str, str] = {
    "customers": (
        "id BIGINT, name STRING, email STRING, phone STRING, address STRING, "
        "date_of_birth STRING, status_code INT, created_date TIMESTAMP_NTZ, kyc_verified BOOLEAN"
    ),
    "accounts": (
        "id BIGINT, customer_id BIGINT, account_number STRING, account_type STRING, "
        "balance DECIMAL(15,2), currency STRING, status STRING, opened_date DATE"
    ),
    "account_txns": (
        "id BIGINT, account_id BIGINT, transaction_type STRING, amount DECIMAL(15,2), "
        "currency STRING, transaction_date TIMESTAMP_NTZ, description STRING, status STRING, "
        "reference_id STRING, source_file STRING, received_at TIMESTAMP_NTZ"
    ),
    "loans": (
        "id BIGINT, customer_id BIGINT, loan_type STRING, principal_amount DECIMAL(15,2), "
        "outstanding_amount DECIMAL(15,2), interest_rate DECIMAL(5,2), start_date STRING, "
        "end_date STRING, status STRING"
    ),
    "dq_rules": (
        "rule_id BIGINT, suite STRING, position INT, expectation_type STRING, column_name STRING, "
        "column_b STRING, min_value STRING, max_value STRING, value_set ARRAY<STRING>, "
        "regex STRING, category STRING"
    ),
}

# Curated schemas, in the column order of the loaded tables.
CURATED_SCHEMAS: dict[str, str] = {
    "customers": (
        "id BIGINT, name STRING, email STRING, phone STRING, address STRING, "
        "date_of_birth DATE, status STRING, created_date TIMESTAMP_NTZ, kyc_verified BOOLEAN"
    ),
    "accounts": RAW_SCHEMAS["accounts"],
    "transactions": (
        "id BIGINT, account_id BIGINT, transaction_type STRING, amount DECIMAL(15,2), "
        "currency STRING, transaction_date TIMESTAMP_NTZ, description STRING, status STRING, "
        "reference_id STRING"
    ),
    "loans": (
        "id BIGINT, customer_id BIGINT, loan_type STRING, principal_amount DECIMAL(15,2), "
        "outstanding_amount DECIMAL(15,2), interest_rate DECIMAL(5,2), start_date DATE, "
        "end_date DATE, status STRING, loan_duration_days INT, emi_amount DECIMAL(15,2)"
    ),
}


def columns_of(schema_ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [part.strip().split(" ", 1)[0] for part in _split_top_level(schema_ddl)]


def types_of(schema_ddl: str) -> dict[str, str]:
    """Column name to Spark SQL type of a DDL schema string."""
    out = {}
    for part in _split_top_level(schema_ddl):
        name, typ = part.strip().split(" ", 1)
        out[name] = typ.strip()
    return out


def _split_top_level(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p for p in parts if p.strip()]


CURATED_COLUMNS: dict[str, list[str]] = {t: columns_of(s) for t, s in CURATED_SCHEMAS.items()}

# Status code to label of the raw customers feed.
CUSTOMER_STATUS_CODES: dict[int, str] = {1: "active", 2: "inactive", 3: "blocked"}

# Natural key each curation de-duplicates on.
NATURAL_KEYS: dict[str, str] = {
    "customers": "email",
    "accounts": "account_number",
    "transactions": "reference_id",
}

# Columns declared NOT NULL in the curated tables (24 in all).
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "customers": ["name", "email", "phone", "date_of_birth", "status"],
    "accounts": ["customer_id", "account_number", "account_type", "balance", "status", "opened_date"],
    "transactions": ["account_id", "transaction_type", "amount", "transaction_date", "status"],
    "loans": [
        "customer_id", "loan_type", "principal_amount", "outstanding_amount",
        "interest_rate", "start_date", "end_date", "status",
    ],
}

# Declared VARCHAR widths in characters (15 in all).
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {"name": 100, "email": 150, "phone": 20, "status": 20},
    "accounts": {"account_number": 20, "account_type": 20, "currency": 3, "status": 20},
    "transactions": {
        "transaction_type": 20, "currency": 3, "description": 255, "status": 20, "reference_id": 50,
    },
    "loans": {"loan_type": 30, "status": 20},
}

# Declared value domains.
CUSTOMER_STATUSES = ["active", "inactive", "blocked"]
ACCOUNT_TYPES = ["savings", "current", "fixed_deposit"]
ACCOUNT_STATUSES = ["active", "dormant", "closed"]
TRANSACTION_TYPES = ["credit", "debit", "transfer"]
TRANSACTION_STATUSES = ["completed", "pending", "failed", "reversed"]
LOAN_TYPES = ["home", "personal", "auto", "education"]
LOAN_STATUSES = ["active", "closed", "defaulted", "restructured"]


@dataclass(frozen=True)
class Check:
    """A CHECK constraint: a predicate that must not be false (NULL passes)."""

    table: str
    name: str
    predicate: Callable[[dt.datetime], Column]


def _as_of_lit(as_of: dt.datetime) -> Column:
    return ntz(as_of)


# The 15 declared CHECK constraints, each a function of the clock.
CHECKS: list[Check] = [
    Check("customers", "c_birth", lambda a: F.col("date_of_birth") < F.to_date(_as_of_lit(a))),
    Check("customers", "c_status", lambda a: F.col("status").isin(CUSTOMER_STATUSES)),
    Check("accounts", "a_type", lambda a: F.col("account_type").isin(ACCOUNT_TYPES)),
    Check("accounts", "a_status", lambda a: F.col("status").isin(ACCOUNT_STATUSES)),
    Check(
        "accounts", "a_savings",
        lambda a: (F.col("account_type") != "savings") | (F.col("balance") >= 0),
    ),
    Check("transactions", "t_type", lambda a: F.col("transaction_type").isin(TRANSACTION_TYPES)),
    Check("transactions", "t_amount", lambda a: F.col("amount") > 0),
    Check("transactions", "t_date", lambda a: F.col("transaction_date") <= _as_of_lit(a)),
    Check("transactions", "t_status", lambda a: F.col("status").isin(TRANSACTION_STATUSES)),
    Check("loans", "l_type", lambda a: F.col("loan_type").isin(LOAN_TYPES)),
    Check("loans", "l_principal", lambda a: F.col("principal_amount") > 0),
    Check("loans", "l_outstanding", lambda a: F.col("outstanding_amount") >= 0),
    Check("loans", "l_rate", lambda a: F.col("interest_rate").between(1, 30)),
    Check("loans", "l_dates", lambda a: F.col("end_date") > F.col("start_date")),
    Check("loans", "l_status", lambda a: F.col("status").isin(LOAN_STATUSES)),
]


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str


# Declared foreign keys; parents are referenced by their id.
FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("accounts", "customer_id", "customers"),
    ForeignKey("transactions", "account_id", "accounts"),
    ForeignKey("loans", "customer_id", "customers"),
]

# Declared UNIQUE columns besides the id primary keys.
UNIQUE_COLUMNS: dict[str, list[str]] = {
    "customers": ["id", "email"],
    "accounts": ["id", "account_number"],
    "transactions": ["id", "reference_id"],
    "loans": ["id"],
}


def column_defaults(table: str, as_of: dt.datetime) -> dict[str, Column]:
    """Declared defaults of a table's columns, for columns an input lacks."""
    defaults = {
        "customers": {
            "created_date": ntz(as_of),
            "kyc_verified": F.lit(False),
        },
        "accounts": {"currency": F.lit("USD")},
        "transactions": {"currency": F.lit("USD")},
        "loans": {},
    }
    return defaults[table]


# Parent-first order in which the curated tables are written and enforced.
LOAD_ORDER = ["customers", "accounts", "transactions", "loans"]
