"""Streaming and incremental loads equal a single batch curation, whatever the batching and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.plans import jobs
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import incremental, upserts


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _land(feed, folder, files):
    feed.repartitionByRange(files, "source_file").write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def feed(spark):
    return read_table(spark, data_root("sf0.001"), "account_txns")


@pytest.fixture(scope="module")
def halves(feed):
    cut = sorted(r.source_file for r in feed.select("source_file").distinct().collect())
    middle = cut[len(cut) // 2]
    return feed.filter(F.col("source_file") < middle), feed.filter(F.col("source_file") >= middle)


def test_incremental_load_in_runs_equals_one_curation(spark, feed):
    state = tempfile.mkdtemp(prefix="inc-")
    assert incremental.run_once(spark, feed, state, max_files=400, compact_every=3) == 400
    # A run that stopped after writing its layer but before recording its files is redone.
    files = incremental.pending_files(spark, feed, state, 300)
    incremental.run_rows(feed, files).write.parquet(f"{state}/layers/run_id=2")
    table = incremental.incremental_load(spark, feed, state, files_per_run=250, compact_every=3)
    assert _rows(table) == _rows(jobs.curate.curate_transactions(feed))
    log = spark.read.parquet(f"{state}/processed")
    assert log.count() == log.select("source_file").distinct().count() == feed.select("source_file").distinct().count()
    runs, base = incremental.committed_runs(spark, state)
    assert runs > 3 and base >= 3


def _delivery(spark, *rows):
    """Made-up feed lines from (id, reference, type, amount, date), one landing file per call."""
    lines = spark.createDataFrame(list(rows), "id BIGINT, reference_id STRING, transaction_type STRING, amount INT, day STRING")
    given = {
        "account_id": F.lit(7), "transaction_date": F.col("day"), "received_at": F.lit("2026-02-01 00:00:00"),
        "source_file": F.concat(F.lit("made-up-"), F.col("id")), "status": F.lit("completed"),
    }
    schema = read_table(spark, data_root("sf0.001"), "account_txns").schema
    lines = lines.withColumns(given)
    return lines.select(*[
        (F.col(f.name) if f.name in lines.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


# Made-up deliveries in which later rows win the references "a" and NULL, and lose "b".
DELIVERIES = [
    [(20, "a", "credit", 5, "2026-01-09"), (21, None, "debit", 2, "2026-01-03"), (22, "b", "debit", 4, "2026-01-02")],
    [(10, " a ", "debit", 3, "2026-01-01"), (23, "b", "credit", 9, "2026-01-08")],
    [(11, "a", "credit", 8, "2026-01-07"), (9, None, "credit", 6, "2026-01-04"), (24, "c", "credit", -1, "2026-01-10")],
]


def _after_each_delivery(spark, job):
    """The last result of a job that runs again, from its checkpoint, after each delivery."""
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    for rows in DELIVERIES:
        _delivery(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        result = job(landing, out)
    return result


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_changes_are_found_without_python_calls_per_reference(spark):
    first, second = _delivery(spark, (2, "a", "credit", 5, "2026-01-09")), _delivery(spark, (1, "a", "credit", 6, "2026-01-08"))
    logged = upserts.batch_changes(first.localCheckpoint(), None, ["amount"])
    changes = upserts.batch_changes(second.localCheckpoint(), logged, ["amount"])
    assert sorted((r.change, r.id, int(r.amount)) for r in changes.collect()) == [("retract", 2, 5), ("upsert", 1, 6)]
    assert "Python" not in _plan(changes)
