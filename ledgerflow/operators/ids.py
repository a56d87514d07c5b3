"""Consecutive surrogate ids in a fixed order, without a global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage

_ROW_BITS = 33


def assign_ids(df: DataFrame, order: Sequence[Column], start: int = 1, column: str = "new_id") -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in ``order``.

    The frame is range-partitioned and sorted, each row gets its position
    inside its partition from ``monotonically_increasing_id`` and the sorted
    frame is checkpointed so positions survive recomputation. Per-partition row
    counts (one row per partition, a size bounded by the partition count) give
    each partition its starting offset. No step moves all rows into one task.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    stable = cut_lineage(sorted_df)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = stable.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    local = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    numbered = stable.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    new_id = (F.lit(start).cast("bigint") + F.col("_before") + local).cast("bigint")
    return numbered.select(new_id.alias(column), *df.columns)
