"""Publishing of deliveries: four tables replace the live ones together, or not at all.

Each delivery is written to a folder of its own beside the live tables. A log of
published deliveries says which folder is live, and publishing adds one row to it in
one file, so readers see the earlier tables or the new ones, never a mixture. A run
that stops midway leaves the log, and thus the live tables, as they were; run it again.
One publisher may work on a folder at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import LOAD_ORDER
from ledgerflow.plans import load, quality
from ledgerflow.sources.tables import path_exists, write_table

LOG_SCHEMA = "published BIGINT, folder STRING, " + ", ".join(f"{t} BIGINT" for t in LOAD_ORDER)
OUTCOME_SCHEMA = "delivery INT, published BOOLEAN, newly_failing ARRAY<STRING>, " + ", ".join(f"{t} BIGINT" for t in LOAD_ORDER)


def live_delivery(spark: SparkSession, root: str) -> Row | None:
    """The log's latest row: the folder of the live tables and their row counts. None before the first delivery."""
    if not path_exists(spark, f"{root}/published"):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/published").orderBy(F.desc("published")).first()


def read_live(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four live tables, all of one delivery."""
    live = live_delivery(spark, root)
    if live is None:
        raise LookupError(f"nothing has been published under {root}")
    return load.read_loaded(spark, f"{root}/deliveries/{live.folder}")


def _passing(spark: SparkSession, root: str, folder: str, rules: DataFrame, run_at: dt.datetime) -> dict[str, bool]:
    """Whether a delivery keeps each rule, by suite:position.

    Results are kept under the delivery's and the rules' names, so the live tables are judged
    again only after the rules have changed.
    """
    wording = sorted(r[0] for r in rules.select(F.to_json(F.struct("*"))).collect())
    run = f"{folder}-{hashlib.sha256(repr(wording).encode()).hexdigest()[:16]}"
    history = f"{root}/results"
    found = []
    if path_exists(spark, history):
        known = spark.read.schema(f"{quality.RESULT_SCHEMA}, run_name STRING").parquet(history).filter(F.col("run_name") == run)
        found = known.select("suite", "position", "success").collect()
    if not found:
        tables = load.read_loaded(spark, f"{root}/deliveries/{folder}")
        found = load.validation_history(spark, tables, rules, history, run, run_at).select("suite", "position", "success").collect()
    return {f"{r.suite}:{r.position}": bool(r.success) for r in found}


def publish_if_valid(
    spark: SparkSession, tables: dict[str, DataFrame], rules: DataFrame, root: str, delivery: int,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Publish a delivery of the four curated tables unless a rule that the live tables keep fails on it.

    The first delivery is published whatever its results. Returns one row: delivery, published,
    newly_failing (the rules that held it back, as suite:position) and the live tables' row counts
    afterwards. Rule results stay under ``root``, those of held-back deliveries too.
    """
    live = live_delivery(spark, root)
    folder = f"{delivery}-{uuid.uuid4().hex}"
    for table in LOAD_ORDER:
        rows = load.clustered(tables[table], table)
        write_table(rows, f"{root}/deliveries/{folder}/{table}", sort_within=load.FILE_ORDER[table])
    run_at = run_at or dt.datetime.now().replace(microsecond=0)
    now = _passing(spark, root, folder, rules, run_at)
    before = _passing(spark, root, live.folder, rules, run_at) if live else {}
    failing = sorted(rule for rule, passed in before.items() if passed and not now[rule])
    if not failing:
        written = load.read_loaded(spark, f"{root}/deliveries/{folder}")
        counts = [written[table].count() for table in LOAD_ORDER]
        entry = [((live.published if live else 0) + 1, folder, *counts)]
        spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")
        live = live_delivery(spark, root)
    return spark.createDataFrame([(delivery, not failing, failing, *[live[t] for t in LOAD_ORDER])], OUTCOME_SCHEMA)
