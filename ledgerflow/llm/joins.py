"""Joins with derived tables whose size is only known once they are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage

#: Rows up to which a narrow table is sent to every executor, about 10 MB.
BROADCAST_ROWS = 50_000


def settled(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A narrow table computed once, broadcast in joins if it has at most ``most`` rows.

    Larger tables join by shuffle, where adaptive execution splits skewed partitions.
    """
    done = cut_lineage(df)
    return F.broadcast(done) if done.limit(most + 1).count() <= most else done
