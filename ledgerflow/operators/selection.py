"""Filters and key lookups built from optional arguments.

Arguments that are ``None`` or the empty string are skipped; everything else,
including the text ``"0"``, is a real filter value. Bounds are validated before
any plan is built and raise ``ValueError``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.clock import ntz


def is_given(value) -> bool:
    """True unless the argument is absent (None or the empty string)."""
    return value is not None and value != ""


def equals_predicate(**filters) -> Column | None:
    """AND of ``column == value`` over the given filters; None when none is given."""
    pred = None
    for column, value in filters.items():
        if not is_given(value):
            continue
        term = F.col(column) == F.lit(value)
        pred = term if pred is None else pred & term
    return pred


def filter_equals(df: DataFrame, **filters) -> DataFrame:
    """Keep rows equal to every given filter value."""
    pred = equals_predicate(**filters)
    return df if pred is None else df.filter(pred)


def like_pattern(term: str) -> str:
    """Contains-pattern of a search term: % and _ stay wildcards.

    A backslash escapes only %, _ or another backslash; before any other
    character, or at the end, it is dropped.
    """
    cleaned = re.sub(r"\\([%_\\]?)", lambda escape: escape[0] if escape[1] else "", term)
    return f"%{cleaned}%"


def text_search(df: DataFrame, term: str | None, columns: Iterable[str] = ("name", "email")) -> DataFrame:
    """Keep rows where any of the columns contains the term, ignoring case."""
    if not is_given(term):
        return df
    pattern = like_pattern(term)
    pred = None
    for c in columns:
        term_pred = F.col(c).ilike(pattern)
        pred = term_pred if pred is None else pred | term_pred
    return df.filter(pred)


def parse_day(value, name: str) -> dt.date:
    """A date argument given as a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        pass
    try:
        return dt.datetime.fromisoformat(text).date()
    except ValueError as exc:
        raise ValueError(f"{name} is not a valid date: {value!r}") from exc


def date_range(df: DataFrame, column: str, from_date=None, to_date=None) -> DataFrame:
    """Inclusive bounds at midnight: ``to_date`` excludes the rest of its day."""
    lo = parse_day(from_date, "from_date") if is_given(from_date) else None
    hi = parse_day(to_date, "to_date") if is_given(to_date) else None
    if lo is not None and hi is not None and lo > hi:
        raise ValueError("from_date is after to_date")
    out = df
    if lo is not None:
        out = out.filter(F.col(column) >= ntz(dt.datetime.combine(lo, dt.time())))
    if hi is not None:
        out = out.filter(F.col(column) <= ntz(dt.datetime.combine(hi, dt.time())))
    return out


def parse_amount(value, name: str) -> Decimal:
    """A non-negative amount argument."""
    try:
        amount = Decimal(str(value).strip())
    except (InvalidOperation, ValueError) as exc:
        raise ValueError(f"{name} is not a number: {value!r}") from exc
    if not amount.is_finite() or amount < 0:
        raise ValueError(f"{name} must be a non-negative number: {value!r}")
    return amount


def amount_range(df: DataFrame, column: str, min_amount=None, max_amount=None) -> DataFrame:
    """Inclusive amount bounds compared as decimals."""
    lo = parse_amount(min_amount, "min_amount") if is_given(min_amount) else None
    hi = parse_amount(max_amount, "max_amount") if is_given(max_amount) else None
    if lo is not None and hi is not None and lo > hi:
        raise ValueError("min_amount is above max_amount")
    out = df
    if lo is not None:
        out = out.filter(F.col(column) >= F.lit(lo))
    if hi is not None:
        out = out.filter(F.col(column) <= F.lit(hi))
    return out


def key_lookup(df: DataFrame, ids, column: str = "id") -> DataFrame:
    """Rows whose key is requested; a miss is simply absent.

    ``ids`` is a list of keys or a one-column DataFrame of keys; the latter is
    applied as a left-semi join, so any number of keys can be requested.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias(column)).distinct()
        return df.join(wanted, on=column, how="left_semi")
    return df.filter(F.col(column).isin(list(ids)))
