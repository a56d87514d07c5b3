"""Results do not depend on how Spark partitions the work."""

import pytest

from conftest import data_root
from ledgerflow.operators.ids import assign_ids
from ledgerflow.plans import curate, jobs, queries


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_clock_literals_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt

    root = data_root("sf0.01")
    run = lambda: (
        _rows(jobs.dashboard_summary_job(spark, root)),
        _rows(jobs.check_violations_job(spark, root)),
        _rows(jobs.transactions_by_day_job(spark, root)),
        _rows(jobs.audit_stamp_job(spark, root)),
        _rows(queries.list_transactions(jobs.curated(spark, root, "transactions"), jobs.curated(spark, root, "accounts"),
                                        from_date="2026-05-01", to_date="2026-05-10")),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
    assert utc[3][0][1] == dt.datetime(2026, 5, 12)
