"""Repair, comparison, rule learning, publishing and masking of loads."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from ledgerflow.contracts import RAW_SCHEMAS
from ledgerflow.functions.cleanse import flag_email
from ledgerflow.plans import analytics, comparison, curate, jobs, load, masking, publishing, quality, repair, rule_learning
from ledgerflow.sources.tables import read_table

DAY = dt.date(2026, 5, 11)
NAMES = ("customers", "accounts", "account_txns", "loans")


def _raw(spark, root):
    return {n: jobs.raw(spark, root, n) for n in NAMES}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairs_match_reference_sql(spark, scale):
    root = data_root(scale)
    got = rows_of_spark(jobs.repair_raw_tables_job(spark, root))
    assert got
    assert_same_rows(got, rows_of_duck(duck(root), repair.REPAIR_CHANGES_SQL))


def test_only_plain_mistakes_are_repaired(spark):
    # made-up values for this test
    dates = {"2001-02-03": "03/02/2001", " 1/2/2001\t": "01/02/2001", "03/02/2001": "03/02/2001", "\t03/02/2001": "03/02/2001",
             "2001-02-30": "2001-02-30", "31/2/2001": "31/2/2001", "1/2/01": "1/2/01", "": "", None: None}
    phones = {"+1 (555) 010-9999": "15550109999", "123456": "123456", "12-34": "12-34", "call 5550109999": "call 5550109999",
              "1234567890123456": "1234567890123456", "555\t0109999": "555\t0109999", None: None}
    codes = {" Savings\t": "savings", "SAVINGS": "savings", "saving": "saving", "ſavingſ": "ſavingſ",
             "savings\n": "savings\n", None: None}
    for values, fix in ((dates, repair.repaired_date), (phones, repair.repaired_phone),
                        (codes, lambda c: repair.repaired_code(c, ["savings", "current"]))):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        assert {r.v: r.new for r in df.select("v", fix("v").alias("new")).collect()} == values


def test_repairing_repaired_tables_changes_nothing(spark):
    root, out = data_root("odd"), tempfile.mkdtemp(prefix="repaired-")
    repair.repair_raw_tables(spark, _raw(spark, root), out)
    again = _raw(spark, out)
    assert all(again[n].count() == jobs.raw(spark, root, n).count() for n in NAMES)
    assert repair.repair_raw_tables(spark, again, tempfile.mkdtemp(prefix="again-")).isEmpty()


def test_compared_tables_report_keys_and_columns(spark):
    schema = "id long, email string, name string"
    old = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (3, None, "n"), (4, "d", "same"), (5, "gone", "g")], schema)
    new = spark.createDataFrame([(1, "a", "X"), (7, "b", ""), (3, None, "m"), (4, "d", "same"), (6, "come", "c")], schema)
    want = {("a", "changed", ("name",)), ("b", "changed", ("id", "name")), (None, "changed", ("name",)),
            ("gone", "removed", ()), ("come", "added", ())}
    rows = lambda df: {(r.row_key, r.change, tuple(r.changed_columns)) for r in df.collect()}
    assert rows(comparison.compare_tables(old, new, "email")) == want
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(comparison.compare_tables(new, old, "email")) == {(k, swapped[c], cols) for k, c, cols in want}
    wider = new.withColumn("note", F.lit("n"))
    assert ("d", "changed", ("note",)) in rows(comparison.compare_tables(old, wider, "email"))
    assert comparison.compare_tables(old, old, "email").isEmpty()


def test_a_load_compared_with_itself_gives_no_row(spark):
    out = tempfile.mkdtemp(prefix="load-")
    load.load_all(spark, _raw(spark, data_root("odd")), out)
    assert comparison.compare_loads(spark, out, out).isEmpty()


def test_learned_rules_state_what_good_rows_keep(spark):
    schema = "id long, kind string, amount decimal(15,2), at timestamp_ntz, code string, empty string"
    good = spark.createDataFrame(
        [(i, "ab"[i % 2], Decimal(i * 2), dt.datetime(2026, 1, 1, 0, 0, i, 500000), f"c{i}", None) for i in range(11)], schema
    ).withColumn("amount", F.when(F.col("id") > 0, F.col("amount")))
    rules = {(r[2], r[3]): r for r in rule_learning.learn_rules(good, "customers")}
    assert {(quality.NOT_NULL, "id"), (quality.UNIQUE, "id"), (quality.UNIQUE, "code"), (quality.IN_SET, "kind")} <= set(rules)
    assert not {(quality.NOT_NULL, "amount"), (quality.IN_SET, "code"), (quality.BETWEEN, "id"), (quality.UNIQUE, "kind")} & set(rules)
    assert not any(column == "empty" for _, column in rules)
    assert rules[quality.IN_SET, "kind"][7] == ["a", "b"]
    assert rules[quality.BETWEEN, "amount"][5:7] == ("2.00", "20.00")
    assert rules[quality.BETWEEN, "at"][5:7] == ("2026-01-01 00:00:00", "2026-01-01 00:00:11")


def test_good_rows_break_no_learned_rule(spark):
    root, out = data_root("odd"), tempfile.mkdtemp(prefix="learned-")
    found = jobs.derive_rules_job(spark, root, out)
    assert found.filter("unexpected_count > 0").count() > 0
    rules = read_table(spark, out, "dq_rules")
    assert rules.count() == found.count() > 0
    assert quality.run_suites(load.read_loaded(spark, f"{out}/good"), rules).filter("NOT success").isEmpty()


def test_a_delivery_is_published_whole_or_not_at_all(spark, monkeypatch):
    tables = {t: jobs.curated(spark, data_root("sf0.001"), t) for t in load.CURATED_SOURCES}
    # one invented rule: every account is active or closed
    rule = (1, "accounts", 1, quality.IN_SET, "status", None, None, None, ["active", "closed"], None, "test")
    rules, root = spark.createDataFrame([rule], RAW_SCHEMAS["dq_rules"]), tempfile.mkdtemp(prefix="live-")
    with pytest.raises(LookupError):
        publishing.read_live(spark, root)
    good = {**tables, "accounts": tables["accounts"].filter("status IN ('active', 'closed')")}
    first = publishing.publish_if_valid(spark, good, rules, root, 1).first()
    assert first.published and first.accounts == good["accounts"].count() < tables["accounts"].count()
    live = {t: _rows(df) for t, df in publishing.read_live(spark, root).items()}
    second = publishing.publish_if_valid(spark, tables, rules, root, 2).first()
    assert not second.published and second.newly_failing == ["accounts:1"] and second[3:] == first[3:]

    def stop(*_):
        raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch:
        patch.setattr(publishing, "_passing", stop)
        with pytest.raises(RuntimeError):
            publishing.publish_if_valid(spark, {**good, "loans": good["loans"].limit(1)}, rules, root, 3)
    assert {t: _rows(df) for t, df in publishing.read_live(spark, root).items()} == live
    assert publishing.publish_if_valid(spark, good, rules, root, 1).first()[1:] == first[1:]
    assert {t: _rows(df) for t, df in publishing.read_live(spark, root).items()} == live
    assert spark.read.parquet(f"{root}/results").filter("NOT success").count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_masked_customers_behave_like_the_originals(spark, scale):
    root, out = data_root(scale), tempfile.mkdtemp(prefix="masked-")
    old = _raw(spark, root)
    masking.mask_raw_tables(spark, old, "a secret for this test", out, DAY)
    new = _raw(spark, out)
    curated = [curate.curate_customers(t["customers"]).cache() for t in (old, new)]
    rules = quality.load_rules(jobs.raw(spark, root, "dq_rules"), "customers")
    assert _rows(quality.evaluate_suite(curated[0], rules)) == _rows(quality.evaluate_suite(curated[1], rules))
    valid = lambda df: _rows(df.select("id", flag_email("email")))
    assert valid(curated[0]) == valid(curated[1])
    clusters = [_rows(analytics.customer_identity_clusters(t["customers"])) for t in (old, new)]
    assert clusters[0] == clusters[1]
    pairs = old["customers"].alias("o").join(new["customers"].alias("n"), "id")
    for column in ("name", "email", "phone", "address", "date_of_birth"):
        before, after = F.col(f"o.{column}"), F.col(f"n.{column}")
        plain = lambda c: F.lower(F.trim(c))
        long_enough = F.length(F.regexp_replace(before, r"[^\p{L}\p{N}]", "")) >= 5
        assert pairs.filter(before.isNull() != after.isNull()).isEmpty()
        assert pairs.filter(long_enough & (plain(before) == plain(after))).isEmpty()
    accounts = [curate.curate_accounts(t["accounts"]).select("id") for t in (old, new)]
    assert _rows(accounts[0]) == _rows(accounts[1])
    assert all(old[n].count() == new[n].count() for n in NAMES)
    people = old["account_txns"].select("description").intersect(new["account_txns"].select("description"))
    assert people.filter("length(description) > 4").isEmpty()


def test_masks_keep_odd_values_odd(spark):
    # made-up values for this test
    mask = masking.Mask("another secret for this test", DAY)
    values = ["", " ", None, "1", "12", "5550109", "555-0109", "(555) 0109", " 5550109 ", "5550109 ext", "nobody", "9" * 40]
    got = {r.v: r.m for r in spark.createDataFrame([(v,) for v in values], "v string").select("v", mask.phone("v").alias("m")).collect()}
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert (got[""], got[" "], got[None]) == ("", " ", None)
    assert digits(got["555-0109"]) == digits(got["(555) 0109"]) == got["5550109"] != "5550109"
    assert got[" 5550109 "] == f" {got['5550109']} " and digits(got["5550109 ext"]) == got["5550109"]
    assert len(got["9" * 40]) == 40 and got["nobody"] == "none" and got["555-0109"][3] == "-"
    numbers = spark.range(10000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("v"))
    moved = numbers.select("v", mask.phone("v").alias("m"))
    assert moved.select("m").distinct().count() == 10000 and moved.filter("v = m OR length(m) <> 4").isEmpty()
    emails = ["Ann@x.org", "ann@x.org", " ann@x.org", "ann.x.org", "ann@x.org2", "@"]
    got = {r.v: r.m for r in spark.createDataFrame([(v,) for v in emails], "v string").select("v", mask.email("v").alias("m")).collect()}
    assert got["Ann@x.org"] != got["ann@x.org"] == got["Ann@x.org"].lower() == got[" ann@x.org"].strip()
    assert len({v.strip().lower() for v in got.values()}) == 4
    births = ["01/02/1980", "1980-02-01", "1/2/1980", "31/02/1980", "01/01/2030", "unknown", "1980-02-31", ""]
    got = {r.v: r.m for r in spark.createDataFrame([(v,) for v in births], "v string").select("v", mask.birth_date("v").alias("m")).collect()}
    day = lambda text: dt.datetime.strptime(text, "%d/%m/%Y").date()
    assert day(got["01/02/1980"]) < DAY < day(got["01/01/2030"]) and dt.date.fromisoformat(got["1980-02-01"]) < DAY
    assert got["1/2/1980"][1] == "/" and got["31/02/1980"].startswith("31/02/") and got[""] == ""
    assert all(got[v] != v for v in births if v)


def test_masked_copies_depend_on_the_secret_alone(spark):
    customers = jobs.raw(spark, data_root("sf0.001"), "customers")
    copy = lambda df, secret: _rows(df.select("id", masking.Mask(secret, DAY).email("email"), masking.Mask(secret, DAY).words("name", 3, 4)))
    one = copy(customers, "one")
    assert one == copy(customers.orderBy(F.desc("phone")).repartition(3), "one")
    assert not set(one) & set(copy(customers, "two"))
