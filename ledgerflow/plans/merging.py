"""Merging customers that registered repeatedly under one email.

De-duplicating customers by email removes records that accounts and loans still
refer to. Here those children move to the record that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.curate import CURATED_TABLES_SQL, cleanse_customers
from ledgerflow.sources.tables import write_table

CHILDREN = ("accounts", "loans")


def merged_ids(customers: DataFrame) -> DataFrame:
    """Every customer record that another one replaces, with the id of that one: merged_id, survivor_id.

    Records whose emails are equal without surrounding spaces are one customer and
    the lowest id stays. Records without an email are never merged.
    """
    known = customers.select("id", F.trim("email").alias("email")).filter(F.col("email") != "")
    first = known.groupBy("email").agg(F.min("id").alias("survivor_id"))
    return known.join(first, "email").filter("id > survivor_id").select(F.col("id").alias("merged_id"), "survivor_id")


def with_survivor(children: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows under their surviving customer; ``old_customer_id`` keeps the one they came with."""
    moved = children.join(merged, F.col("customer_id") == F.col("merged_id"), "left")
    return moved.withColumns(
        {"old_customer_id": F.col("customer_id"), "customer_id": F.coalesce("survivor_id", "customer_id")}
    ).select(*children.columns, "old_customer_id")


def merge_duplicate_customers(spark: SparkSession, customers: DataFrame, children: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the surviving customers, and accounts and loans with their new owners, under ``out``.

    Returns one row per account and loan: table, id, old_customer_id, customer_id.
    Merging the written tables again changes nothing.
    """
    write_table(merged_ids(customers), f"{out}/merged_customers")
    merged = spark.read.parquet(f"{out}/merged_customers")
    staying = customers.join(merged, F.col("id") == F.col("merged_id"), "left_anti")
    write_table(cleanse_customers(staying) if "status_code" in staying.columns else staying, f"{out}/customers")
    owners = []
    for name in CHILDREN:
        moved = with_survivor(children[name], merged)
        write_table(moved.drop("old_customer_id"), f"{out}/{name}")
        owners.append(moved.select(F.lit(name).alias("table"), "id", "old_customer_id", "customer_id"))
    return owners[0].union(owners[1])


# Reference SQL (DuckDB) of the returned owners.
MERGE_DUPLICATE_CUSTOMERS_SQL = CURATED_TABLES_SQL + """
, survivors AS (
    SELECT id, CASE WHEN trim(email, ' ') <> '' THEN min(id) OVER (PARTITION BY trim(email, ' ')) ELSE id END AS survivor
    FROM customers
),
children AS (
    SELECT 'accounts' AS kind, id, customer_id FROM curated_accounts
    UNION ALL SELECT 'loans', id, customer_id FROM curated_loans
)
SELECT kind, c.id, c.customer_id, coalesce(s.survivor, c.customer_id)
FROM children c LEFT JOIN survivors s ON s.id = c.customer_id
"""
