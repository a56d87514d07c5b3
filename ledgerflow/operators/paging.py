"""Paging of sorted results and page totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PAGE = 1
DEFAULT_LIMIT = 25
MAX_LIMIT = 100


@dataclass(frozen=True)
class PageArgs:
    page: int
    limit: int

    @property
    def offset(self) -> int:
        return (self.page - 1) * self.limit


def _as_int(value) -> int | None:
    if value is None or value == "":
        return None
    try:
        return int(str(value).strip())
    except ValueError:
        return None


def page_args(page=None, limit=None, default_limit: int = DEFAULT_LIMIT, max_limit: int = MAX_LIMIT) -> PageArgs:
    """Validate paging arguments.

    Missing, zero or non-numeric values fall back to the defaults; a negative
    page, or a limit below zero or above ``max_limit``, raises ``ValueError``.
    """
    p, n = _as_int(page), _as_int(limit)
    if p is not None and p < 0:
        raise ValueError("page must not be negative")
    if n is not None and (n < 0 or n > max_limit):
        raise ValueError(f"limit must be between 1 and {max_limit}")
    return PageArgs(page=p or DEFAULT_PAGE, limit=n or default_limit)


def paginate(df: DataFrame, order: Sequence[Column], args: PageArgs, row_no: str = "row_no") -> DataFrame:
    """Rows at positions offset+1 .. offset+limit of the ordered result, numbered.

    Spark plans the sort, offset and limit as one top-k operator that keeps only
    ``offset + limit`` rows per partition, so a page never sorts the whole table.
    The page itself (at most ``limit`` rows) is numbered afterwards.
    """
    page = df.orderBy(*order).offset(args.offset).limit(args.limit)
    numbered = page.withColumn(row_no, (F.row_number().over(Window.orderBy(*order)) + F.lit(args.offset)).cast("bigint"))
    return numbered.select(row_no, *df.columns)


def page_totals(df: DataFrame, args: PageArgs) -> DataFrame:
    """One row: total rows, page, limit and total_pages = ceil(total / limit)."""
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.col("total").cast("bigint").alias("total"),
        F.lit(args.page).cast("int").alias("page"),
        F.lit(args.limit).cast("int").alias("limit"),
        F.ceil(F.col("total") / F.lit(args.limit)).cast("bigint").alias("total_pages"),
    )
