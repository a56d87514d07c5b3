"""Declared constraints checked as set-based jobs over whole tables.

Primary and unique keys, NOT NULL columns, CHECK constraints, text widths and
foreign keys are evaluated with aggregates and anti-joins instead of row-by-row
inserts, so a load can be judged (or split into accepted and rejected rows)
before anything is written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.contracts import (
    CHECKS,
    CURATED_COLUMNS,
    FOREIGN_KEYS,
    LOAD_ORDER,
    REQUIRED_COLUMNS,
    TEXT_WIDTHS,
    UNIQUE_COLUMNS,
    column_defaults,
)

# Keys checked on the raw tables before loading: (raw table, column, is natural key).
RAW_KEYS = [
    ("customers", "id", False),
    ("customers", "email", True),
    ("accounts", "id", False),
    ("accounts", "account_number", True),
    ("account_txns", "id", False),
    ("account_txns", "reference_id", True),
    ("loans", "id", False),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_of(as_of) -> dt.datetime:
    if as_of is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime.combine(as_of, dt.time())
    return dt.datetime.fromisoformat(str(as_of))


def key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary and natural keys of the raw tables, with their row counts.

    Natural keys are compared after trimming spaces; NULL keys are never reported.
    """
    parts = []
    for table, column, natural in RAW_KEYS:
        value = F.trim(F.col(column)) if natural else F.col(column).cast("string")
        counted = (
            raw[table]
            .select(value.alias("value"))
            .filter(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
        )
        parts.append(counted.select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value",
                                    F.col("rows").cast("bigint")))
    return _union(parts)


def required_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every NOT NULL column, one row per column (zero when none)."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = [F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                         F.col(c).cast("bigint").alias("null_rows")) for c in cols]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return _union(parts)


def check_violations(tables: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Rows breaking each CHECK constraint; a NULL result passes."""
    when = _as_of(as_of)
    parts = []
    for table in LOAD_ORDER:
        checks = [c for c in CHECKS if c.table == table]
        counts = tables[table].agg(
            *[F.count_if(~F.coalesce(c.predicate(when), F.lit(True))).alias(c.name) for c in checks]
        )
        rows = [F.struct(F.lit(table).alias("table"), F.lit(c.name).alias("check"),
                         F.col(c.name).cast("bigint").alias("violating_rows")) for c in checks]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return _union(parts)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent id."""
    parts = []
    for fk in FOREIGN_KEYS:
        child = tables[fk.table].filter(F.col(fk.column).isNotNull())
        parents = tables[fk.parent].select(F.col("id").alias(fk.column))
        missing = child.join(parents, fk.column, "left_anti")
        parts.append(missing.select(
            F.lit(fk.table).alias("table"), F.col("id").cast("bigint"),
            F.lit(fk.column).alias("fk_column"), F.col(fk.column).cast("bigint").alias("fk_value"),
        ))
    return _union(parts)


def width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared width, counted in code points."""
    parts = []
    for table, widths in TEXT_WIDTHS.items():
        df = tables[table]
        checks = F.array(*[
            F.when(F.length(c) > w, F.struct(F.lit(c).alias("column"), F.length(c).cast("int").alias("length")))
            for c, w in widths.items()
        ])
        parts.append(
            df.select(F.col("id").cast("bigint"), F.explode(F.array_compact(checks)).alias("_v")).select(
                F.lit(table).alias("table"), "id", "_v.column", "_v.length"
            )
        )
    return _union(parts)


def apply_defaults(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """Fill declared defaults for columns the input lacks; present columns keep their NULLs."""
    defaults = column_defaults(table, _as_of(as_of))
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    filled = df.withColumns(missing) if missing else df
    return filled.select(*CURATED_COLUMNS[table])


def integrity_report(tables: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Every declared constraint with its count of violating rows (64 rows).

    Per table, the NOT NULL, CHECK and width counts come from one ungrouped
    aggregate. Each unique column adds a pass that shuffles only that column and a
    count, and each foreign key an anti-join.
    """
    when = _as_of(as_of)
    parts = []
    for table in LOAD_ORDER:
        df = tables[table]
        named = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[table]]
        named += [(f"check:{c.name}", ~F.coalesce(c.predicate(when), F.lit(True))) for c in CHECKS if c.table == table]
        named += [(f"width:{c}", F.length(c) > w) for c, w in TEXT_WIDTHS[table].items()]
        counts = df.agg(*[F.count_if(p).cast("bigint").alias(f"_c{i}") for i, (_, p) in enumerate(named)])
        rows = [
            F.struct(F.lit(table).alias("table"), F.lit(name).alias("constraint"),
                     F.col(f"_c{i}").alias("violating_rows"))
            for i, (name, _) in enumerate(named)
        ]
        parts.append(counts.select(F.inline(F.array(*rows))))
        for c in UNIQUE_COLUMNS[table]:
            n = (
                df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violating_rows"))
            )
            parts.append(n.select(F.lit(table).alias("table"), F.lit(f"unique:{c}").alias("constraint"),
                                  "violating_rows"))
    for fk in FOREIGN_KEYS:
        child = tables[fk.table].filter(F.col(fk.column).isNotNull())
        parents = tables[fk.parent].select(F.col("id").alias(fk.column))
        n = child.join(parents, fk.column, "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("violating_rows"))
        parts.append(n.select(F.lit(fk.table).alias("table"),
                              F.lit(f"foreign_key:{fk.column}").alias("constraint"), "violating_rows"))
    return _union(parts)


def repeated_ids(df: DataFrame) -> DataFrame:
    """Ids held by more than one row."""
    return df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("id")


def unmatched_keys(df: DataFrame, column: str, accepted_parents: DataFrame) -> DataFrame:
    """Distinct non-NULL values of a foreign key that match no accepted parent id."""
    keys = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return keys.join(accepted_parents.select(F.col("id").alias(column)), column, "left_anti")


def row_reasons(df: DataFrame, table: str, as_of, repeated: DataFrame | None = None) -> DataFrame:
    """The table's rows with an array of the reasons each breaks (no foreign keys yet).

    ``repeated`` gives the table's ``repeated_ids``, if they were computed before.
    """
    when = _as_of(as_of)
    broken = {f"not_null:{c}": F.col(c).isNull() for c in REQUIRED_COLUMNS[table]}
    broken |= {f"check:{c.name}": ~F.coalesce(c.predicate(when), F.lit(True)) for c in CHECKS if c.table == table}
    broken |= {f"width:{c}": F.length(c) > w for c, w in TEXT_WIDTHS[table].items()}
    broken["duplicate:id"] = F.col("_dup")
    repeated = repeated_ids(df) if repeated is None else repeated
    with_dup = df.join(repeated.select("id", F.lit(True).alias("_dup")), "id", "left")
    # most rows break nothing, and only the others need a list put together
    named = F.array_remove(F.array(*[F.when(is_broken, F.lit(name)).otherwise(F.lit("")) for name, is_broken in broken.items()]), "")
    reasons = F.when(reduce(or_, broken.values()), named).otherwise(F.array().cast("array<string>"))
    return with_dup.withColumn("_reasons", reasons).drop("_dup")


def with_orphan_reason(df: DataFrame, column: str, unmatched: DataFrame) -> DataFrame:
    """Add 'orphan:<column>' to rows whose key is among the ``unmatched_keys``."""
    keys = unmatched.select(F.col(column).alias("_key"), F.lit(True).alias("_orphan"))
    joined = df.join(keys, df[column] == F.col("_key"), "left")
    return joined.withColumn(
        "_reasons", F.when(F.col("_orphan"), F.array_append("_reasons", F.lit(f"orphan:{column}"))).otherwise(F.col("_reasons"))
    ).drop("_key", "_orphan")


def split_accepted(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with sorted distinct reasons)."""
    accepted = df.filter(F.size("_reasons") == 0).drop("_reasons")
    rejected = df.filter(F.size("_reasons") > 0).select(
        F.col("id").cast("bigint"), F.array_sort(F.array_distinct("_reasons")).alias("reasons")
    )
    return accepted, rejected


def cascade_parents(tables: dict[str, DataFrame], status: str = "blocked") -> dict[str, DataFrame]:
    """Ids of the customers of a status and of their accounts, whose rows and children a cascading delete removes."""
    doomed_customers = tables["customers"].filter(F.col("status") == status).select("id")
    owner = doomed_customers.select(F.col("id").alias("customer_id"))
    return {"customers": doomed_customers, "accounts": tables["accounts"].join(owner, "customer_id", "left_semi").select("id")}


def cascade_targets(
    tables: dict[str, DataFrame], status: str = "blocked", parents: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Ids to delete per table: customers of a status, their accounts and loans, those accounts' transactions."""
    parents = parents or cascade_parents(tables, status)
    owner = parents["customers"].select(F.col("id").alias("customer_id"))
    acct = parents["accounts"].select(F.col("id").alias("account_id"))
    return {**parents, "transactions": tables["transactions"].join(acct, "account_id", "left_semi").select("id"),
            "loans": tables["loans"].join(owner, "customer_id", "left_semi").select("id")}


def cascade_remaining(
    tables: dict[str, DataFrame], status: str = "blocked", parents: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The tables without the rows a cascading delete of those customers removes."""
    parents = parents or cascade_parents(tables, status)
    doomed = parents["customers"].select(F.col("id").alias("customer_id"))
    doomed_acct = parents["accounts"].select(F.col("id").alias("account_id"))
    remaining = {
        "customers": tables["customers"].filter(~F.coalesce(F.col("status") == status, F.lit(False))),
        "accounts": tables["accounts"].join(doomed, "customer_id", "left_anti"),
        "transactions": tables["transactions"].join(doomed_acct, "account_id", "left_anti"),
        "loans": tables["loans"].join(doomed, "customer_id", "left_anti"),
    }
    return {t: df.select(*tables[t].columns) for t, df in remaining.items()}


def deleted_rows(targets: dict[str, DataFrame]) -> DataFrame:
    """(table, id) of every deleted row."""
    return _union([targets[t].select(F.lit(t).alias("table"), F.col("id").cast("bigint")) for t in LOAD_ORDER])


# Reference SQL (DuckDB). Raw-key checks read the raw tables; the others read the
# curated tables of CURATED_TABLES_SQL, with the clock at 2026-05-12 00:00:00.
KEY_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT 'customers' AS "table", 'id' AS "column", CAST(id AS VARCHAR) AS value, count(*) AS rows FROM customers GROUP BY id
    UNION ALL SELECT 'customers', 'email', trim(email, ' '), count(*) FROM customers WHERE email IS NOT NULL GROUP BY 3
    UNION ALL SELECT 'accounts', 'id', CAST(id AS VARCHAR), count(*) FROM accounts GROUP BY id
    UNION ALL SELECT 'accounts', 'account_number', trim(account_number, ' '), count(*) FROM accounts
              WHERE account_number IS NOT NULL GROUP BY 3
    UNION ALL SELECT 'account_txns', 'id', CAST(id AS VARCHAR), count(*) FROM account_txns GROUP BY id
    UNION ALL SELECT 'account_txns', 'reference_id', trim(reference_id, ' '), count(*) FROM account_txns
              WHERE reference_id IS NOT NULL GROUP BY 3
    UNION ALL SELECT 'loans', 'id', CAST(id AS VARCHAR), count(*) FROM loans GROUP BY id
) WHERE rows > 1
"""

REQUIRED_VIOLATIONS_SQL = """
SELECT 'customers' AS "table", c AS "column", n AS null_rows FROM (
    SELECT unnest(['name','email','phone','date_of_birth','status']) AS c,
           unnest([count(*) - count(name), count(*) - count(email), count(*) - count(phone),
                   count(*) - count(date_of_birth), count(*) - count(status)]) AS n FROM curated_customers)
UNION ALL SELECT 'accounts', c, n FROM (
    SELECT unnest(['customer_id','account_number','account_type','balance','status','opened_date']) AS c,
           unnest([count(*) - count(customer_id), count(*) - count(account_number), count(*) - count(account_type),
                   count(*) - count(balance), count(*) - count(status), count(*) - count(opened_date)]) AS n
    FROM curated_accounts)
UNION ALL SELECT 'transactions', c, n FROM (
    SELECT unnest(['account_id','transaction_type','amount','transaction_date','status']) AS c,
           unnest([count(*) - count(account_id), count(*) - count(transaction_type), count(*) - count(amount),
                   count(*) - count(transaction_date), count(*) - count(status)]) AS n FROM curated_transactions)
UNION ALL SELECT 'loans', c, n FROM (
    SELECT unnest(['customer_id','loan_type','principal_amount','outstanding_amount','interest_rate','start_date',
                   'end_date','status']) AS c,
           unnest([count(*) - count(customer_id), count(*) - count(loan_type), count(*) - count(principal_amount),
                   count(*) - count(outstanding_amount), count(*) - count(interest_rate), count(*) - count(start_date),
                   count(*) - count(end_date), count(*) - count(status)]) AS n FROM curated_loans)
"""

CHECK_VIOLATIONS_SQL = """
SELECT 'customers' AS "table", c AS "check", n AS violating_rows FROM (
    SELECT unnest(['c_birth','c_status']) AS c,
           unnest([count(*) FILTER (WHERE NOT coalesce(date_of_birth < DATE '2026-05-12', true)),
                   count(*) FILTER (WHERE NOT coalesce(status IN ('active','inactive','blocked'), true))]) AS n
    FROM curated_customers)
UNION ALL SELECT 'accounts', c, n FROM (
    SELECT unnest(['a_type','a_status','a_savings']) AS c,
           unnest([count(*) FILTER (WHERE NOT coalesce(account_type IN ('savings','current','fixed_deposit'), true)),
                   count(*) FILTER (WHERE NOT coalesce(status IN ('active','dormant','closed'), true)),
                   count(*) FILTER (WHERE NOT coalesce(account_type <> 'savings' OR balance >= 0, true))]) AS n
    FROM curated_accounts)
UNION ALL SELECT 'transactions', c, n FROM (
    SELECT unnest(['t_type','t_amount','t_date','t_status']) AS c,
           unnest([count(*) FILTER (WHERE NOT coalesce(transaction_type IN ('credit','debit','transfer'), true)),
                   count(*) FILTER (WHERE NOT coalesce(amount > 0, true)),
                   count(*) FILTER (WHERE NOT coalesce(transaction_date <= TIMESTAMP '2026-05-12 00:00:00', true)),
                   count(*) FILTER (WHERE NOT coalesce(status IN ('completed','pending','failed','reversed'), true))]) AS n
    FROM curated_transactions)
UNION ALL SELECT 'loans', c, n FROM (
    SELECT unnest(['l_type','l_principal','l_outstanding','l_rate','l_dates','l_status']) AS c,
           unnest([count(*) FILTER (WHERE NOT coalesce(loan_type IN ('home','personal','auto','education'), true)),
                   count(*) FILTER (WHERE NOT coalesce(principal_amount > 0, true)),
                   count(*) FILTER (WHERE NOT coalesce(outstanding_amount >= 0, true)),
                   count(*) FILTER (WHERE NOT coalesce(interest_rate BETWEEN 1 AND 30, true)),
                   count(*) FILTER (WHERE NOT coalesce(end_date > start_date, true)),
                   count(*) FILTER (WHERE NOT coalesce(status IN ('active','closed','defaulted','restructured'), true))])
               AS n
    FROM curated_loans)
"""

ORPHAN_ROWS_SQL = """
SELECT 'accounts' AS "table", id, 'customer_id' AS fk_column, customer_id AS fk_value FROM curated_accounts
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM curated_customers)
UNION ALL
SELECT 'transactions', id, 'account_id', account_id FROM curated_transactions
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM curated_accounts)
UNION ALL
SELECT 'loans', id, 'customer_id', customer_id FROM curated_loans
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM curated_customers)
"""

WIDTH_VIOLATIONS_SQL = """
SELECT "table", id, "column", length FROM (
    SELECT 'customers' AS "table", id, unnest(['name','email','phone','status']) AS "column",
           CAST(unnest([length(name), length(email), length(phone), length(status)]) AS INTEGER) AS length,
           unnest([100, 150, 20, 20]) AS width FROM curated_customers
    UNION ALL
    SELECT 'accounts', id, unnest(['account_number','account_type','currency','status']),
           unnest([length(account_number), length(account_type), length(currency), length(status)]),
           unnest([20, 20, 3, 20]) FROM curated_accounts
    UNION ALL
    SELECT 'transactions', id, unnest(['transaction_type','currency','description','status','reference_id']),
           unnest([length(transaction_type), length(currency), length(description), length(status),
                   length(reference_id)]),
           unnest([20, 3, 255, 20, 50]) FROM curated_transactions
    UNION ALL
    SELECT 'loans', id, unnest(['loan_type','status']), unnest([length(loan_type), length(status)]),
           unnest([30, 20]) FROM curated_loans
) WHERE length > width
"""

CASCADE_DELETE_SQL = """
, doomed AS (SELECT id FROM curated_customers WHERE status = 'blocked'),
     doomed_accounts AS (SELECT id FROM curated_accounts WHERE customer_id IN (SELECT id FROM doomed))
SELECT 'customers' AS "table", id FROM doomed
UNION ALL SELECT 'accounts', id FROM doomed_accounts
UNION ALL SELECT 'transactions', id FROM curated_transactions WHERE account_id IN (SELECT id FROM doomed_accounts)
UNION ALL SELECT 'loans', id FROM curated_loans WHERE customer_id IN (SELECT id FROM doomed)
"""
