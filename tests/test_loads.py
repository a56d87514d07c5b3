"""Jobs that write tables: counts, reruns, splits and round trips."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.plans import integrity, jobs, load, quality
from ledgerflow.sources import csv as csvio


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _raw(spark, root):
    return {n: jobs.raw(spark, root, n) for n in ("customers", "accounts", "account_txns", "loans")}


def test_load_all_writes_curated_tables_and_counts(spark):
    root = data_root("odd")
    out = tempfile.mkdtemp(prefix="load-")
    counts = {r.table: r for r in load.load_all(spark, _raw(spark, root), out).collect()}
    written = load.read_loaded(spark, out)
    for table, raw_name in load.CURATED_SOURCES.items():
        assert counts[table].rows_read == jobs.raw(spark, root, raw_name).count()
        assert counts[table].rows_written == written[table].count()
        curated = jobs.curated(spark, root, table)
        assert _rows(written[table].select(*curated.columns)) == _rows(curated)
    again = {r.table: r for r in load.load_all(spark, _raw(spark, root), out).collect()}
    assert again == counts
    curated = jobs.curated(spark, root, "transactions")
    assert _rows(load.read_loaded(spark, out)["transactions"].select(*curated.columns)) == _rows(curated)


def test_reloading_a_smaller_feed_replaces_the_tables(spark):
    out = tempfile.mkdtemp(prefix="reload-")
    load.load_all(spark, _raw(spark, data_root("sf0.001")), out)
    raw = _raw(spark, data_root("sf0.001"))
    raw["account_txns"] = raw["account_txns"].filter("id % 7 = 0")
    load.load_all(spark, raw, out)
    for table, name in load.CURATED_SOURCES.items():
        written, curated = load.read_loaded(spark, out)[table], load.CURATORS[table](raw[name])
        assert written.columns == curated.columns and _rows(written) == _rows(curated)


def test_run_names_stay_text_and_cascades_keep_column_order(spark):
    root = data_root("sf0.001")
    tables = {t: jobs.curated(spark, root, t) for t in load.CURATED_SOURCES}
    rules = jobs.raw(spark, root, "dq_rules")
    for name in ("0012", "2026-05-12"):
        history = load.validation_history(spark, tables, rules, f"{tempfile.mkdtemp(prefix='history-')}/h", name)
        assert {r.run_name for r in history.collect()} == {name}
    out = tempfile.mkdtemp(prefix="cascade-")
    load.cascade_delete(spark, tables, out)
    assert all(spark.read.parquet(f"{out}/{t}").columns == tables[t].columns for t in tables)


def test_rejects_account_for_every_raw_row(spark):
    root = data_root("odd")
    rejects = jobs.curate_rejects_job(spark, root, tempfile.mkdtemp(prefix="rej-"))
    dropped = {r.table: r.n for r in rejects.groupBy("table").agg(F.sum("dropped_rows").alias("n")).collect()}
    for table, raw_name in load.CURATED_SOURCES.items():
        if table == "loans":
            assert table not in dropped
            continue
        raw_n = jobs.raw(spark, root, raw_name).count()
        assert raw_n == jobs.curated(spark, root, table).count() + dropped.get(table, 0)


def test_enforce_contract_splits_rows_and_cascades(spark):
    root = data_root("sf0.01")
    out = tempfile.mkdtemp(prefix="enf-")
    tables = jobs.curated_tables(spark, root)
    rejected = load.enforce_contract(spark, tables, out, dt.datetime(2026, 5, 12))
    accepted = {t: spark.read.parquet(f"{out}/{t}") for t in tables}
    for t, df in tables.items():
        rej_ids = {r.id for r in rejected.filter(F.col("table") == t).collect()}
        acc_ids = {r.id for r in accepted[t].collect()}
        assert not rej_ids & acc_ids
        assert len(rej_ids) + len(acc_ids) == df.count()
    assert accepted["accounts"].join(accepted["customers"].select(F.col("id").alias("customer_id")),
                                     "customer_id", "left_anti").filter(F.col("customer_id").isNotNull()).count() == 0
    assert accepted["transactions"].join(accepted["accounts"].select(F.col("id").alias("account_id")),
                                         "account_id", "left_anti").filter(F.col("account_id").isNotNull()).count() == 0
    reasons = rejected.select(F.explode("reasons").alias("r")).distinct().collect()
    assert all(r.r.split(":")[0] in {"not_null", "check", "width", "duplicate", "orphan"} for r in reasons)
    assert rejected.filter(F.array_sort("reasons") != F.col("reasons")).count() == 0


def test_enforce_contract_can_stop_before_writing(spark):
    out = tempfile.mkdtemp(prefix="enf-")
    with pytest.raises(ValueError):
        load.enforce_contract(spark, jobs.curated_tables(spark, data_root("sf0.001")), out,
                              dt.datetime(2026, 5, 12), stop_on_reject=True)
    assert os.listdir(out) == []


def test_cascade_delete_leaves_no_references(spark):
    root = data_root("sf0.01")
    out = tempfile.mkdtemp(prefix="cas-")
    deleted = jobs.cascade_delete_job(spark, root, out)
    rest = {t: spark.read.parquet(f"{out}/{t}") for t in ("customers", "accounts", "transactions", "loans")}
    gone = {t: {r.id for r in deleted.filter(F.col("table") == t).collect()} for t in rest}
    assert gone["customers"]
    assert rest["accounts"].filter(F.col("customer_id").isin(list(gone["customers"]))).count() == 0
    assert rest["loans"].filter(F.col("customer_id").isin(list(gone["customers"]))).count() == 0
    assert rest["transactions"].filter(F.col("account_id").isin(list(gone["accounts"]))).count() == 0
    tables = jobs.curated_tables(spark, root)
    for t, df in tables.items():
        assert rest[t].count() + len(gone[t]) == df.count()


def test_integrity_report_agrees_with_the_named_checks(spark):
    root = data_root("odd")
    at = dt.datetime(2026, 5, 12)
    report = {(r.table, r.constraint): r.violating_rows for r in jobs.integrity_report_job(spark, root, at).collect()}
    assert len(report) == 64
    for r in jobs.required_violations_job(spark, root).collect():
        assert report[(r.table, f"not_null:{r.column}")] == r.null_rows
    for r in jobs.check_violations_job(spark, root, at).collect():
        assert report[(r.table, f"check:{r.check}")] == r.violating_rows
    widths = jobs.width_violations_job(spark, root).groupBy("table", "column").count().collect()
    for r in widths:
        assert report[(r.table, f"width:{r.column}")] == r["count"]
    orphans = jobs.orphan_rows_job(spark, root).groupBy("table", "fk_column").count().collect()
    for r in orphans:
        assert report[(r.table, f"foreign_key:{r.fk_column}")] == r["count"]


def test_validation_history_replaces_a_rerun(spark):
    root = data_root("sf0.001")
    history = tempfile.mkdtemp(prefix="hist-")
    tables, rules = jobs.curated_tables(spark, root), jobs.raw(spark, root, "dq_rules")
    at = dt.datetime(2026, 5, 12)
    first = load.validation_history(spark, tables, rules, history, "nightly", at)
    assert first.count() == 28
    load.validation_history(spark, tables, rules, history, "other", at)
    load.validation_history(spark, tables, rules, history, "nightly", at)
    stored = spark.read.parquet(history)
    assert stored.count() == 56
    assert stored.filter("run_name = 'nightly'").count() == 28


def test_checkpoint_summary(spark):
    root = data_root("sf0.01")
    rows = {r.suite: r for r in jobs.run_checkpoint_job(spark, root).collect()}
    assert [rows[s].rules for s in ("customers", "accounts", "transactions", "loans", "all")] == [7, 6, 7, 8, 28]
    assert rows["all"].failed_rules == sum(rows[s].failed_rules for s in quality.SUITES)
    assert rows["all"].success == (rows["all"].failed_rules == 0)


def test_raw_csv_round_trip(spark):
    root = data_root("odd")
    out = tempfile.mkdtemp(prefix="csv-") + "/customers"
    text = jobs.export_raw_csv_job(spark, root, out)
    raw = jobs.raw(spark, root, "customers")
    expected = csvio.raw_text(raw).select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in raw.columns])
    assert _rows(text) == _rows(expected)
    typed = csvio.read_csv(spark, out, raw.schema)
    blank_to_null = raw.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                                 if f.dataType.typeName() == "string" else F.col(f.name) for f in raw.schema.fields])
    assert _rows(typed) == _rows(blank_to_null)


def test_landing_files_are_read_with_their_names_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{folder}/landing")
    header = "id,account_id,transaction_type,amount,currency,transaction_date,description,status,reference_id\n"
    # Lines made up for the test, including a quoted comma, a doubled quote, a line break and a bad id.
    with open(f"{folder}/landing/txn_20260101_00.csv", "w", encoding="utf-8") as fh:
        fh.write(header)
        fh.write('1,7,credit,10.50,USD,2026-01-01 00:10:00," Rent, January ",completed,TXN1\n')
        fh.write('2,7,debit,3.00,,2026-01-01 01:00:00,"He said ""hi""\nthen left",pending,TXN2\n')
        fh.write("x,7,debit,3.00,USD,2026-01-01 01:00:00,bad id,pending,TXN3\n")
    with open(f"{folder}/landing/txn_20260101_06.csv", "w", encoding="utf-8") as fh:
        fh.write(header)
        fh.write("4,8,transfer,1.00,EUR,2026-01-01 06:00:00,,completed,TXN4\n")
    from ledgerflow.contracts import RAW_SCHEMAS
    schema = ", ".join(p for p in RAW_SCHEMAS["account_txns"].split(", ") if p.split(" ")[0] not in ("source_file", "received_at"))
    rows, rejects = csvio.read_landing_files(spark, folder, schema)
    got = {r.id: r for r in rows.collect()}
    assert set(got) == {1, 2, 4}
    assert got[1].description == " Rent, January " and got[1].source_file == "landing/txn_20260101_00.csv"
    assert got[2].description == 'He said "hi"\nthen left' and got[2].currency is None
    assert got[4].source_file == "landing/txn_20260101_06.csv" and got[4].description is None
    assert [r.source_file for r in rejects.collect()] == ["landing/txn_20260101_00.csv"]
