"""De-duplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first_per_key(
    df: DataFrame,
    key: str | Column,
    order_by: Sequence[str],
    key_name: str = "_key",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that is smallest by ``order_by``, then by the rest.

    ``columns`` names the columns to return (all by default). Only those, the key
    and the order columns are shuffled and read, and only they settle ties.

    All NULL keys form one group. The survivor is chosen with a ``min`` over a
    struct whose leading fields are the order columns, which Spark aggregates
    partially on the map side: a key held by a third of all rows reaches the
    final aggregation as at most one row per input partition, so a hot key
    never lands whole in one task.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in order_by]
    keyed = df.withColumn(key_name, F.col(key) if isinstance(key, str) else key)
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest]).alias("_row")
    # rows are sorted by group; hashes differ in their first bytes, where long keys are often alike
    best = keyed.groupBy(F.xxhash64(key_name), key_name).agg(F.min(packed).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal to each other."""
    return df.distinct()


def dedup_by_key(df: DataFrame, subset: Sequence[str] | None, order_by: Sequence[str] = ("id",)) -> DataFrame:
    """Keep one row per ``subset`` (lowest ``order_by``), or whole-row distinct when empty."""
    if not subset:
        return drop_duplicate_rows(df)
    if len(subset) == 1:
        return keep_first_per_key(df, subset[0], order_by)
    return keep_first_per_key(df, F.struct(*subset), order_by)
