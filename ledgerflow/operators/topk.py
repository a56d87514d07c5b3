"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, with their 1-based rank.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per group and a very
    busy group costs no more than a quiet one after the exchange.
    """
    w = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= n)
