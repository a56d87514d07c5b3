"""Row-by-row comparison of two loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import LOAD_ORDER, NATURAL_KEYS
from ledgerflow.plans.load import read_loaded


def compare_tables(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two versions of a table: row_key, change, changed_columns.

    ``key`` is unique in each version, and a NULL key corresponds to a NULL key. Values
    are compared exactly, NULL being equal to NULL alone. A column that one version
    lacks counts as NULL there.
    """
    columns = list(dict.fromkeys([*previous.columns, *current.columns]))

    def version(table: DataFrame, name: str) -> DataFrame:
        values = [F.col(c) if c in table.columns else F.lit(None).alias(c) for c in columns if c != key]
        return table.select(F.col(key).alias(f"{name}_key"), F.struct(*values).alias(name))

    pairs = version(previous, "old").join(version(current, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in sorted(columns) if c != key
    ]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.select(
        F.coalesce("old_key", "new_key").cast("string").alias("row_key"),
        change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def compare_loads(spark: SparkSession, previous: str, current: str) -> DataFrame:
    """What the load in folder ``current`` changed against the one in folder ``previous``.

    One row per key that was added, removed or changed: table, row_key, change and
    changed_columns. Customers correspond by email, accounts by number, transactions by
    reference and loans by id, so a row that only got a new id shows as changed.
    """
    old, new = read_loaded(spark, previous), read_loaded(spark, current)
    found = None
    for table in LOAD_ORDER:
        rows = compare_tables(old[table], new[table], NATURAL_KEYS.get(table, "id")).select(F.lit(table).alias("table"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found
