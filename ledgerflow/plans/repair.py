"""Repair of raw values whose meaning is plain, before a load loses or rejects them.

Three kinds of value are repaired: codes written in another case or with stray
blanks, dates in ISO form or without leading zeros, and punctuated phone numbers.
Anything that could be read in two ways stays as it is.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import (
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    LOAN_STATUSES,
    LOAN_TYPES,
    TRANSACTION_STATUSES,
    TRANSACTION_TYPES,
)
from ledgerflow.functions.cleanse import parse_date
from ledgerflow.sources.tables import table_path, write_table

CURRENCIES = ["USD", "EUR", "GBP"]
BLANKS = " \t"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
SHORT_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
PUNCTUATED_PHONE = r"^[0-9 +().-]*\z"


def _ascii_lower(value: Column) -> Column:
    """Lower case of A-Z alone, so that no letter of another script turns into one of them."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def repaired_code(column: str, allowed: list[str]) -> Column:
    """The allowed value that a code equals apart from case and surrounding blanks, else the code itself."""
    plain = _ascii_lower(F.btrim(F.col(column), F.lit(BLANKS)))
    return F.coalesce(*[F.when(plain == value.lower(), F.lit(value)) for value in allowed], F.col(column))


def repaired_date(column: str | Column) -> Column:
    """A real date in ISO form or with one-digit day or month as dd/MM/yyyy, else the text itself."""
    value = F.col(column) if isinstance(column, str) else column
    text = F.btrim(value, F.lit(BLANKS))

    def rewritten(pattern: str, day: int, month: int, year: int) -> Column:
        part = lambda group, width: F.lpad(F.regexp_extract(text, pattern, group), width, "0")
        return F.when(text.rlike(pattern), F.concat_ws("/", part(day, 2), part(month, 2), part(year, 4)))

    found = F.coalesce(rewritten(ISO_DATE, 3, 2, 1), rewritten(SHORT_DATE, 1, 2, 3))
    return F.when(parse_date(found).isNotNull(), found).otherwise(value)


def repaired_phone(column: str) -> Column:
    """The digits of a punctuated phone number of 7 to 15 digits, else the text itself."""
    digits = F.regexp_replace(F.col(column), "[^0-9]", "")
    plain = F.col(column).rlike(PUNCTUATED_PHONE) & F.length(digits).between(7, 15)
    return F.when(plain, digits).otherwise(F.col(column))


def repairs_of(table: str) -> dict[str, Column]:
    """Repaired value of every column of a raw table that has repairs."""
    return {
        "customers": {"phone": repaired_phone("phone"), "date_of_birth": repaired_date("date_of_birth")},
        "accounts": {
            "account_type": repaired_code("account_type", ACCOUNT_TYPES),
            "currency": repaired_code("currency", CURRENCIES),
            "status": repaired_code("status", ACCOUNT_STATUSES),
        },
        "account_txns": {
            "transaction_type": repaired_code("transaction_type", TRANSACTION_TYPES),
            "currency": repaired_code("currency", CURRENCIES),
            "status": repaired_code("status", TRANSACTION_STATUSES),
        },
        "loans": {
            "loan_type": repaired_code("loan_type", LOAN_TYPES),
            "start_date": repaired_date("start_date"),
            "end_date": repaired_date("end_date"),
            "status": repaired_code("status", LOAN_STATUSES),
        },
    }[table]


def repair_changes(table: DataFrame, repairs: dict[str, Column]) -> DataFrame:
    """One row per distinct change of a raw table: id, column_name, old_value, new_value."""
    changes = F.array_compact(F.array(*[
        F.when(F.col(name) != value, F.struct(
            F.lit(name).alias("column_name"), F.col(name).alias("old_value"), value.alias("new_value")))
        for name, value in repairs.items()
    ]))
    return table.select("id", F.inline(changes)).distinct()


def repair_raw_tables(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the repaired raw tables under ``out``, ready to load, and return every distinct change.

    No row is added or lost and the source tables are only read. Repairing the
    written tables again changes nothing. The changes have columns table (named as
    the load names it), id, column_name, old_value and new_value.
    """
    changes = []
    for name, source in raw.items():
        repairs = repairs_of(name)
        write_table(source.withColumns(repairs), table_path(out, name))
        loaded_as = "transactions" if name == "account_txns" else name
        changes.append(repair_changes(source, repairs).select(F.lit(loaded_as).alias("table"), "*"))
    found = changes[0]
    for more in changes[1:]:
        found = found.unionByName(more)
    return found


def _codes_sql(table: str, name: str, column: str, allowed: list[str]) -> str:
    pairs = ", ".join(f"('{value}')" for value in allowed)
    return f"""
SELECT DISTINCT '{name}' AS "table", t.id, '{column}' AS column_name, t.{column} AS old_value, a.v AS new_value
FROM {table} t JOIN (VALUES {pairs}) a(v)
  ON translate(trim(t.{column}, ' ' || chr(9)), '{string.ascii_uppercase}', '{string.ascii_lowercase}') = lower(a.v)
WHERE t.{column} <> a.v"""


def _dates_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}', id, '{column}', {column}, strftime(d, '%d/%m/%Y')
FROM (SELECT id, {column}, CASE
        WHEN regexp_full_match(trim({column}, ' ' || chr(9)), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(trim({column}, ' ' || chr(9)), '%Y-%m-%d')
        WHEN regexp_full_match(trim({column}, ' ' || chr(9)), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN try_strptime(trim({column}, ' ' || chr(9)), '%d/%m/%Y') END AS d FROM {table})
WHERE d IS NOT NULL AND {column} <> strftime(d, '%d/%m/%Y')"""


# Reference SQL (DuckDB) of the returned changes.
REPAIR_CHANGES_SQL = " UNION ALL ".join([
    _codes_sql("accounts", "accounts", "account_type", ACCOUNT_TYPES),
    _codes_sql("accounts", "accounts", "currency", CURRENCIES),
    _codes_sql("accounts", "accounts", "status", ACCOUNT_STATUSES),
    _codes_sql("account_txns", "transactions", "transaction_type", TRANSACTION_TYPES),
    _codes_sql("account_txns", "transactions", "currency", CURRENCIES),
    _codes_sql("account_txns", "transactions", "status", TRANSACTION_STATUSES),
    _codes_sql("loans", "loans", "loan_type", LOAN_TYPES),
    _codes_sql("loans", "loans", "status", LOAN_STATUSES),
    _dates_sql("customers", "date_of_birth"),
    _dates_sql("loans", "start_date"),
    _dates_sql("loans", "end_date"),
    r"""
SELECT 'customers', id, 'phone', phone, regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
WHERE regexp_full_match(phone, '[0-9 +().-]*') AND phone <> regexp_replace(phone, '[^0-9]', '', 'g')
  AND length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 7 AND 15""",
])
