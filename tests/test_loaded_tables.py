"""Jobs over loaded tables: pages, searches, merged customers and compared validation runs."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.plans import integrity, jobs, load, merging, pages, queries, search_index


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("loaded"))
    jobs.load_all_job(spark, data_root("odd"), out)
    return jobs.Loaded(out)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [
    jobs.account_statements_job, jobs.list_customers_job, jobs.list_transactions_job, jobs.account_detail_job,
    jobs.transaction_detail_job, jobs.customer_summary_job, jobs.recent_transactions_job,
])
def test_loaded_tables_answer_like_raw_ones(spark, loaded, job):
    assert rows(job(spark, loaded)) == rows(job(spark, data_root("odd")))


def test_last_running_total_is_the_sum_of_signed_amounts(spark, loaded):
    last = jobs.account_statements_job(spark, loaded).groupBy("account_id").agg(F.max_by("running_net", "month").alias("net"))
    dated = jobs.curated(spark, loaded, "transactions").filter("transaction_date IS NOT NULL")
    signed = F.expr("CASE WHEN transaction_type = 'credit' THEN amount ELSE -amount END")
    known = jobs.curated(spark, loaded, "accounts", "id").withColumnRenamed("id", "account_id")
    want = dated.groupBy("account_id").agg(F.sum(signed).alias("net")).join(known, "account_id", "left_semi")
    assert {tuple(r) for r in last.collect()} == {tuple(r) for r in want.collect()}


def test_any_page_equals_the_list(spark, loaded, tmp_path):
    accounts, feed = jobs.curated(spark, loaded, "accounts"), jobs.curated(spark, loaded, "transactions")
    pages.write_transaction_pages(feed, accounts, str(tmp_path), limit=40)
    last = spark.read.parquet(str(tmp_path)).agg(F.max("page")).first()[0]
    for page in (1, 2, last // 2, last, last + 1):
        opened = pages.open_page(spark, str(tmp_path), page).drop("page")
        assert opened.collect() == queries.list_transactions(feed, accounts, page=page, limit=40).collect()
    plan = pages.open_page(spark, str(tmp_path), last)._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page" in plan
    with pytest.raises(ValueError):
        pages.open_page(spark, str(tmp_path), 0)


TERMS = ["a", "an", "AN", "%", "_", "__", "a_", "%a%b%", "ann", "a%n", "@", ".com", "É", "é", "İ", "zzzzzz", "", None, "x\\y", "\\%", "100\\%", "a\\_b", "o\\", " ", "n a"]


def test_searches_find_what_a_scan_finds(spark, loaded, tmp_path):
    odd = [(10**9, "100% a_b", None), (10**9 + 1, None, "X"), (10**9 + 2, None, None), (10**9 + 3, "", ""), (10**9 + 4, "İx\\", "ΣΑΣ")]
    customers = jobs.curated(spark, loaded, "customers", "id", "name", "email").union(
        spark.createDataFrame(odd, "id long, name string, email string"))
    search_index.write_search_index(customers, str(tmp_path))
    terms = spark.createDataFrame([(t, 1) for t in TERMS * 2], "term string, id int")
    found = search_index.search_customers(spark, str(tmp_path), terms).collect()
    want = [(t, r.id) for t in TERMS if t for r in queries.text_search(customers, t).collect()]
    assert sorted(map(tuple, found)) == sorted(want)


def test_merging_orphans_nothing_and_settles(spark, tmp_path):
    root = data_root("odd")
    changes = jobs.merge_duplicate_customers_job(spark, root, f"{tmp_path}/once")
    assert changes.filter("old_customer_id != customer_id").count() > 0
    tables = {t: spark.read.parquet(f"{tmp_path}/once/{t}") for t in ("customers", *merging.CHILDREN)}
    known = jobs.raw(spark, root, "customers").select(F.col("id").alias("old_customer_id"))
    owners = tables["customers"].select(F.col("id").alias("customer_id"))
    orphans = changes.filter("customer_id IS NOT NULL").join(owners, "customer_id", "left_anti")
    assert orphans.join(known, "old_customer_id", "left_semi").count() == 0
    again = merging.merge_duplicate_customers(spark, tables["customers"], tables, f"{tmp_path}/twice")
    assert again.filter("NOT old_customer_id <=> customer_id").count() == 0
    for name, table in tables.items():
        assert rows(spark.read.parquet(f"{tmp_path}/twice/{name}")) == rows(table)


def test_validation_before_and_after_a_quarantine(spark, tmp_path):
    found = jobs.compare_validation_runs_job(spark, data_root("odd"), str(tmp_path)).collect()
    assert len(found) == 28 and {r.change for r in found} <= {"fixed", "broken", "passing", "failing"}
    names = {(True, True): "passing", (True, False): "broken", (False, True): "fixed", (False, False): "failing"}
    for r in found:
        assert r.change == names[r.success_before, r.success_after]
        assert r.unexpected_before is None or r.unexpected_after <= r.unexpected_before
    assert "fixed" in {r.change for r in found}
    stored = spark.read.parquet(f"{tmp_path}/history").groupBy("run_name").count().collect()
    assert {tuple(r) for r in stored} == {("before-quarantine", 28), ("after-quarantine", 28)}
    accepted = load.read_loaded(spark, str(tmp_path))
    assert integrity.orphan_rows(accepted).count() == 0
    assert spark.read.parquet(f"{tmp_path}/rejected").count() > 0


def test_a_quarantine_can_break_a_row_count_rule(spark, tmp_path):
    tables = jobs.curated_snapshot(spark, data_root("odd"))
    rules = jobs.raw(spark, data_root("odd"), "dq_rules").filter("suite = 'loans' AND expectation_type LIKE '%row_count%'")
    most = rules.withColumn("min_value", F.lit(str(tables["loans"].count())))
    assert [r.change for r in load.compare_validation_runs(spark, tables, most, str(tmp_path), jobs.RUN_TIME).collect()] == ["broken"]
