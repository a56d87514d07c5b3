"""Data-quality rules learned from rows known to be good.

The learned rules have the form of the rule table, so any later load can be tested
with them through the rule suites.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, TimestampNTZType, TimestampType

from ledgerflow.contracts import LOAD_ORDER, RAW_SCHEMAS
from ledgerflow.plans import quality
from ledgerflow.sources.tables import read_table, table_path, write_table

MAX_SET_SIZE = 10
RULE_NAMES = {
    quality.NOT_NULL: "not_null", quality.UNIQUE: "unique", quality.IN_SET: "in_set", quality.BETWEEN: "between",
}
RANGED = (DecimalType, IntegerType, DateType, TimestampNTZType, TimestampType)
CATEGORY = "learned"


def _bound_text(column: str, kind, highest: bool) -> Column:
    """Lowest or highest value as text. Timestamps are whole seconds; the highest is rounded up to stay inclusive."""
    value = F.max(column) if highest else F.min(column)
    if isinstance(kind, (TimestampNTZType, TimestampType)):
        return F.date_format(value + F.expr("INTERVAL '0.999999' SECOND") if highest else value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def _value_counts(good: DataFrame) -> dict[str, tuple[int, int]]:
    """Per column with a value: the row count of its most frequent value, and the number of its values.

    Each column is grouped by itself and in its own type, so a task holds one column's values at a time.
    """
    parts = [
        good.select(F.col(c).alias("value")).filter("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("rows"))
        .agg(F.lit(c).alias("column_name"), F.max("rows").alias("most_rows"), F.count("*").alias("values"))
        for c in good.columns
    ]
    sizes = reduce(DataFrame.unionByName, parts).filter("values > 0").collect()
    return {r["column_name"]: (r["most_rows"], r["values"]) for r in sizes}


def column_profiles(good: DataFrame) -> DataFrame:
    """One row per column with a value: column_name, nulls, lowest, highest, most_rows, value_set.

    ``most_rows`` is the row count of the most frequent value. ``value_set`` is NULL for
    more than ``MAX_SET_SIZE`` values. Rows are counted per value before anything
    is gathered, so neither a frequent value nor a column of many values meets in one task.
    """
    counts = _value_counts(good)
    none, no_set = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    profiles = []
    for f in good.schema.fields:
        if f.name not in counts:
            continue
        most_rows, values = counts[f.name]
        ranged, listed = isinstance(f.dataType, RANGED), isinstance(f.dataType, StringType) and values <= MAX_SET_SIZE
        profiles.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.count_if(F.col(f.name).isNull()).alias("nulls"),
            (_bound_text(f.name, f.dataType, False) if ranged else none).alias("lowest"),
            (_bound_text(f.name, f.dataType, True) if ranged else none).alias("highest"),
            F.lit(most_rows).cast("bigint").alias("most_rows"),
            (F.sort_array(F.collect_set(f.name)) if listed else no_set).alias("value_set"),
        ).alias(f"_{len(profiles)}"))
    if not profiles:
        schema = "column_name STRING, nulls BIGINT, lowest STRING, highest STRING, most_rows BIGINT, value_set ARRAY<STRING>"
        return good.sparkSession.createDataFrame([], schema)
    return good.agg(*profiles).select(F.inline(F.array(*[f"_{i}" for i in range(len(profiles))])))


def learn_rules(good: DataFrame, suite: str) -> list[tuple]:
    """Rules that all good rows of a table keep, as rows of the rule table without their ids.

    A column gets not-null if it has no NULL, unique if no value repeats, in-set if it is text of
    at most ``MAX_SET_SIZE`` values, and between if it is an amount, a count, a date or a time.
    Columns without any value get no rule. Only one profile row per column reaches the Spark driver.
    """
    profiles = {p["column_name"]: p for p in column_profiles(good).collect()}
    rules = []
    for column in good.columns:
        p = profiles.get(column)
        if p is None:
            continue
        kinds = [
            (quality.NOT_NULL, p["nulls"] == 0, None, None, None),
            (quality.UNIQUE, p["most_rows"] == 1, None, None, None),
            (quality.IN_SET, p["value_set"] is not None, None, None, p["value_set"]),
            (quality.BETWEEN, p["lowest"] is not None, p["lowest"], p["highest"], None),
        ]
        for kind, holds, low, high, values in kinds:
            if holds:
                rules.append((suite, len(rules) + 1, kind, column, None, low, high, values, None, CATEGORY))
    return rules


def derive_rules(spark: SparkSession, good: dict[str, DataFrame], tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Learn rules from the ``good`` tables, write them under ``out`` as ``dq_rules``, and test ``tables`` with them.

    Returns one row per rule: table, column_name, rule, value_set, min_value, max_value and
    unexpected_count, the rows of ``tables`` that break it. Over the good rows alone every count is 0.
    """
    rows = [rule for table in LOAD_ORDER for rule in learn_rules(good[table], table)]
    numbered = [(number, *rule) for number, rule in enumerate(rows, 1)]
    write_table(spark.createDataFrame(numbered, RAW_SCHEMAS["dq_rules"]), table_path(out, "dq_rules"))
    rules = read_table(spark, out, "dq_rules")
    counts = quality.run_suites(tables, rules).select("suite", "position", "unexpected_count")
    name = F.create_map(*[F.lit(x) for pair in RULE_NAMES.items() for x in pair])
    return rules.join(counts, ["suite", "position"]).select(
        F.col("suite").alias("table"), "column_name", name[F.col("expectation_type")].alias("rule"),
        "value_set", "min_value", "max_value", "unexpected_count",
    )
