"""Column-level cleansing functions used by the curation pipelines.

Each function is a DataFrame-to-DataFrame step (usable with ``df.transform``)
or a Column builder, made of Spark's own expressions so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType

from ledgerflow.functions.clock import ntz

# Address pattern of the load job's email check.
STRICT_EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
# Looser pattern of the request check: something@something.something.
LOOSE_EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) of every top-level string column."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not names:
        return df
    return df.withColumns({n: F.trim(F.col(n)) for n in names})


def uppercase(df: DataFrame, column: str) -> DataFrame:
    """Upper-case a column in place with full Unicode case mapping."""
    return df.withColumn(column, F.upper(F.col(column)))


def parse_date(column: str | Column, pattern: str = "dd/MM/yyyy") -> Column:
    """Text to date with a strict pattern; other text and impossible dates give NULL.

    For the default pattern, day and month must have two digits and the year
    four, so ``1/6/1985`` and ISO text are rejected rather than guessed.
    """
    c = F.col(column) if isinstance(column, str) else column
    parsed = F.try_to_date(c, pattern)
    if pattern == "dd/MM/yyyy":
        return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), parsed)
    return parsed


def decode_labels(column: str | Column, mapping: Mapping[int, str]) -> Column:
    """Code to label; unmapped codes become their decimal text and NULL stays NULL."""
    c = F.col(column) if isinstance(column, str) else column
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    fallback = c.cast("string")
    return fallback if out is None else out.otherwise(fallback)


def fill_default(df: DataFrame, column: str = "currency", value: str = "USD") -> DataFrame:
    """Replace NULL in a column by a default; empty strings stay."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def keep_positive(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows whose column is above zero; zero, negative and NULL are dropped."""
    return df.filter(F.col(column) > 0)


def flag_email(column: str | Column = "email", pattern: str = STRICT_EMAIL_PATTERN) -> Column:
    """True when the pattern finds a match in the address, NULL for a NULL address.

    Java regular expressions are used, so ``$`` also matches just before a
    final line break.
    """
    c = F.col(column) if isinstance(column, str) else column
    return c.rlike(pattern)


def audit_stamp(df: DataFrame, as_of: dt.datetime | None = None, column: str = "loaded_at") -> DataFrame:
    """Stamp every row with one load time for the whole run.

    With ``as_of`` given, the value is a literal; otherwise Spark's
    ``current_timestamp`` is fixed once per query, so all partitions agree.
    """
    stamp = ntz(as_of) if as_of is not None else F.localtimestamp()
    return df.withColumn(column, stamp)


def conform_columns(df: DataFrame, columns: list[str], types: dict[str, str],
                    renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns, keep the declared ones in order and cast each to its declared type.

    Casts use ``try_cast``, so a value that does not fit its declared type
    becomes NULL instead of failing the whole load.
    """
    renamed = df.withColumnsRenamed(dict(renames)) if renames else df
    return renamed.select(*[F.col(c).try_cast(types[c]).alias(c) for c in columns])
