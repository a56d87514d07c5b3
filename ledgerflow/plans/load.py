"""Batch jobs that write tables: the full load, contract enforcement, cascading
deletes, the quarantine report, the dashboard refresh and the validation history.

Tables are written parent-first. Each writer replaces its table's earlier
contents, so rerunning a job from the start yields the same tables. Row counts
are observed while the data is written instead of by extra scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.contracts import LOAD_ORDER, RAW_SCHEMAS
from ledgerflow.plans import curate, integrity, quality, reports
from ledgerflow.session import write_once
from ledgerflow.sources.quoted_csv import read_quoted_csv
from ledgerflow.sources.tables import write_table

CURATED_SOURCES = {"customers": "customers", "accounts": "accounts", "transactions": "account_txns", "loans": "loans"}
CURATORS = {
    "customers": curate.curate_customers,
    "accounts": curate.curate_accounts,
    "transactions": curate.curate_transactions,
    "loans": curate.curate_loans,
}
# Sort order inside written files, so row-group statistics prune key lookups and date ranges.
FILE_ORDER = {
    "customers": ["id"],
    "accounts": ["customer_id", "id"],
    "transactions": ["account_id", "transaction_date"],
    "loans": ["customer_id", "id"],
}


class LoadError(RuntimeError):
    """A table of a batch load failed; earlier tables stay written."""


def _path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def clustered(df: DataFrame, table: str) -> DataFrame:
    """Transactions range-partitioned by (month, account), so each file covers a narrow span of both."""
    if table == "transactions":
        return df.repartitionByRange(F.trunc("transaction_date", "month"), "account_id")
    return df


def load_all(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Curate the four raw tables and write them under ``out``, parents first.

    Returns one row per table with rows read (raw rows, repeats included) and
    rows written, both observed during the single write job of that table.
    Transactions are clustered by month and account, and sorted by account and
    time inside each file.
    """
    counts = []
    for table in LOAD_ORDER:
        seen, kept = Observation(f"read_{table}"), Observation(f"written_{table}")
        source = raw[CURATED_SOURCES[table]].observe(seen, F.count(F.lit(1)).alias("rows"))
        # Observed after any range partitioning, whose sampling pass re-runs the plan below it.
        result = clustered(CURATORS[table](source), table).observe(kept, F.count(F.lit(1)).alias("rows"))
        try:
            write_table(result, _path(out, table), sort_within=FILE_ORDER[table])
        except Exception as exc:
            raise LoadError(f"loading {table} failed") from exc
        counts.append((table, int(seen.get["rows"]), int(kept.get["rows"])))
    return spark.createDataFrame(counts, "table STRING, rows_read BIGINT, rows_written BIGINT")


def load_csv(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """``load_all`` from CSV: one headered file, or folder of files, per raw table, named for it.

    A table is found at ``<folder>/<table>.csv`` and read with its declared types.
    """
    raw = {t: read_quoted_csv(spark, f"{folder.rstrip('/')}/{t}.csv", RAW_SCHEMAS[t]) for t in CURATED_SOURCES.values()}
    return load_all(spark, raw, out)


def read_loaded_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every row of the four loaded tables in one frame; columns that a table lacks are NULL."""
    tables = [df.withColumn("table", F.lit(name)) for name, df in read_loaded(spark, out).items()]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table, allowMissingColumns=True)
    return rows.select("table", *[c for c in rows.columns if c != "table"])


def read_loaded(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The curated tables a load wrote under ``out``."""
    return {t: spark.read.parquet(_path(out, t)) for t in LOAD_ORDER}


def write_quarantine(spark: SparkSession, rejects: DataFrame, out: str, name: str = "quarantine") -> DataFrame:
    """Write rejected rows to a quarantine table and return what was written."""
    write_table(rejects, _path(out, name))
    return spark.read.parquet(_path(out, name))


def enforce_contract(
    spark: SparkSession, tables: dict[str, DataFrame], out: str, as_of=None, stop_on_reject: bool = False
) -> DataFrame:
    """Split each table into accepted and rejected rows; write both.

    Customers are decided first, accounts and loans are checked against the
    accepted customers, and transactions against the accepted accounts, so a
    rejection cascades. Accepted parents are written and read back before
    their children are checked, which also cuts the lineage. Repeated ids and
    keys without a parent are found from those columns alone and written first;
    being few, they meet the full rows without a shuffle. With
    ``stop_on_reject`` the job raises before writing anything if any row
    would be rejected.
    """
    parents_of = {"accounts": ("customer_id", "customers"), "loans": ("customer_id", "customers"),
                  "transactions": ("account_id", "accounts")}
    if stop_on_reject:
        accepted_lazy, any_rejected = {}, False
        for t in LOAD_ORDER:
            df = integrity.row_reasons(tables[t], t, as_of)
            if t in parents_of:
                col, parent = parents_of[t]
                df = integrity.with_orphan_reason(df, col, integrity.unmatched_keys(tables[t], col, accepted_lazy[parent]))
            acc, rej = integrity.split_accepted(df)
            accepted_lazy[t] = acc
            any_rejected = any_rejected or not rej.isEmpty()
        if any_rejected:
            raise ValueError("rows break the declared contract; nothing was written")
    accepted, rejected = {}, []
    for t in LOAD_ORDER:
        df = integrity.row_reasons(tables[t], t, as_of, write_once(integrity.repeated_ids(tables[t]), "repeated-ids"))
        if t in parents_of:
            col, parent = parents_of[t]
            unmatched = write_once(integrity.unmatched_keys(tables[t], col, accepted[parent]), "unmatched-keys")
            df = integrity.with_orphan_reason(df, col, unmatched)
        acc, rej = integrity.split_accepted(df)
        write_table(acc, _path(out, t))
        accepted[t] = spark.read.parquet(_path(out, t))
        rejected.append(rej.select(F.lit(t).alias("table"), "id", "reasons"))
    all_rejected = rejected[0]
    for r in rejected[1:]:
        all_rejected = all_rejected.unionByName(r)
    return write_quarantine(spark, all_rejected, out, "rejected")


def cascade_delete(spark: SparkSession, tables: dict[str, DataFrame], out: str, status: str = "blocked") -> DataFrame:
    """Delete customers of a status with their accounts, loans and transactions.

    The rewritten tables go to ``out`` (a source is never overwritten while it
    is read); the deleted (table, id) rows are written too and returned.
    """
    parents = {t: write_once(ids, f"deleted-{t}") for t, ids in integrity.cascade_parents(tables, status).items()}
    targets = integrity.cascade_targets(tables, status, parents)
    write_table(integrity.deleted_rows(targets), _path(out, "deleted"))
    deleted = spark.read.parquet(_path(out, "deleted"))
    for t, df in integrity.cascade_remaining(tables, status, parents).items():
        write_table(df, _path(out, t))
    return deleted


def curate_rejects(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Write every raw row the curation drops, with its reason, to a quarantine table."""
    return write_quarantine(spark, curate.curation_rejects(raw), out, "curation_rejects")


DASHBOARD_TABLES = ["dashboard_summary", "transactions_by_day", "loan_status_share", "customer_summary"]


def dashboard_refresh(spark: SparkSession, snapshot: dict[str, DataFrame], out: str, as_of=None) -> DataFrame:
    """Recompute and write the four dashboard tables from one snapshot of the curated tables.

    Pass tables read from one load (``read_loaded``) so all four outputs see the
    same data. Each output replaces its earlier contents.
    """
    outputs = {
        "dashboard_summary": reports.dashboard_summary(
            snapshot["customers"], snapshot["accounts"], snapshot["transactions"], snapshot["loans"], as_of
        ),
        "transactions_by_day": reports.transactions_by_day(snapshot["transactions"], as_of),
        "loan_status_share": reports.loan_status_share(snapshot["loans"]),
        "customer_summary": reports.customer_summary(snapshot["customers"], snapshot["accounts"], snapshot["loans"]),
    }
    written = []
    for name in DASHBOARD_TABLES:
        obs = Observation(f"dash_{name}")
        write_table(outputs[name].observe(obs, F.count(F.lit(1)).alias("rows")), _path(out, name))
        written.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(written, "table STRING, rows_written BIGINT")


def validation_history(
    spark: SparkSession, tables: dict[str, DataFrame], rules: DataFrame, history: str,
    run_name: str, run_at: dt.datetime | None = None,
) -> DataFrame:
    """Append one checkpoint run's rule results to a history table partitioned by run name.

    Only the run's own partition is replaced, so a retried run never leaves
    duplicates and other runs stay untouched.
    """
    at = run_at or dt.datetime.now().replace(microsecond=0)
    results = quality.tag_run(quality.run_suites(tables, rules), run_name, at)
    (
        results.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_name")
        .parquet(history)
    )
    stored = spark.read.schema(results.schema).parquet(history).filter(F.col("run_name") == run_name)
    return stored.select("run_name", "run_at", *quality.RESULT_COLUMNS)


def compare_validation_runs(
    spark: SparkSession, tables: dict[str, DataFrame], rules: DataFrame, out: str, as_of: dt.datetime,
    names: tuple[str, str] = ("before-quarantine", "after-quarantine"),
) -> DataFrame:
    """Validate, quarantine what the declared schema rejects, validate the rest, and compare rule by rule.

    Writes the accepted tables, the rejected rows with their reasons and both runs'
    results under ``out``. ``change`` is fixed, broken, passing or failing. A
    row-count rule can break when the quarantine takes too much.
    """
    before = validation_history(spark, tables, rules, _path(out, "history"), names[0], as_of)
    enforce_contract(spark, tables, out, as_of)
    after = validation_history(spark, read_loaded(spark, out), rules, _path(out, "history"), names[1], as_of)
    rule = ["suite", "position"]
    first = before.select(
        *rule, "expectation_type", "column_name",
        F.col("unexpected_count").alias("unexpected_before"), F.col("success").alias("success_before"),
    )
    second = after.select(*rule, F.col("unexpected_count").alias("unexpected_after"), F.col("success").alias("success_after"))
    was, now = F.col("success_before"), F.col("success_after")
    change = F.when(was & now, "passing").when(was, "broken").when(now, "fixed").otherwise("failing")
    return first.join(second, rule).select(
        *rule, "expectation_type", "column_name", "unexpected_before", "unexpected_after",
        "success_before", "success_after", change.alias("change"),
    )
