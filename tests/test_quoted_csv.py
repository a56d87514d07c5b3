"""CSV with quoted line breaks, split among tasks at every few bytes."""

import csv
import random

import pytest

from conftest import data_root
from ledgerflow.plans import jobs, load
from ledgerflow.sources.csv import write_csv
from ledgerflow.sources.quoted_csv import read_quoted_csv

SCHEMA = "id BIGINT, note STRING, amount DECIMAL(15,2), ok BOOLEAN, day DATE"


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_that_cross_splits(spark, tmp_path, small_splits, ending):
    pick = random.Random(5)
    parts = ["plain", 'say "hi"', "a,b", "line\nbreak", "\n\n", '"', "é☃", " padded ", "", "x" * 700 + "\n" * 3 + "y" * 500]
    rows = [[i, "".join(pick.choices(parts, k=pick.randint(0, 4))), f"{i}.50", "True", "2026-05-11"] for i in range(400)]
    (tmp_path / "in").mkdir()
    for name, part in [("a b.csv", rows[:390]), ("one.csv", rows[390:]), ("none.csv", [])]:
        with open(tmp_path / "in" / name, "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator=ending)
            writer.writerows([["id", "note", "amount", "ok", "day"], *part])
    read = read_quoted_csv(spark, str(tmp_path / "in"), SCHEMA)
    found = sorted(read.collect())
    assert [(r.id, r.note) for r in found] == [(r[0], r[1] or None) for r in rows]
    assert {(str(r.amount - r.id), r.ok, str(r.day)) for r in found} == {("0.50", True, "2026-05-11")}
    assert spark.read.text(str(tmp_path / "in")).rdd.getNumPartitions() > 20


def test_load_from_csv_equals_curation_without_empty_strings(spark, tmp_path, small_splits):
    root = data_root("odd")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    raw = {t: jobs.raw(spark, root, t) for t in load.CURATED_SOURCES.values()}
    for name, table in raw.items():
        write_csv(table, f"{tmp_path}/{name}.csv")
    load.load_csv(spark, str(tmp_path), f"{tmp_path}/out")
    written = load.read_loaded(spark, f"{tmp_path}/out")
    for table, name in load.CURATED_SOURCES.items():
        filled = raw[name].replace("", None)
        want = load.CURATORS[table](filled)
        assert sorted(map(str, written[table].collect())) == sorted(map(str, want.collect()))
    rows = load.read_loaded_rows(spark, f"{tmp_path}/out")
    assert rows.count() == sum(t.count() for t in written.values())
