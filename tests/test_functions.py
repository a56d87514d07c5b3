"""Known answers and edge cases of the column functions, on literal rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import cleanse, finance, labels


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_trim_strings_removes_spaces_only(spark):
    df = spark.createDataFrame([("  John Doe  ", 1), ("\tTab ", 2), (None, 3)], "s string, n int")
    assert [r.s for r in cleanse.trim_strings(df).collect()] == ["John Doe", "\tTab", None]


def test_uppercase_full_case_mapping(spark):
    df = spark.createDataFrame([("John Doe",), ("straße",), ("élan",)], "name string")
    assert [r.name for r in cleanse.uppercase(df, "name").collect()] == ["JOHN DOE", "STRASSE", "ÉLAN"]


@pytest.mark.parametrize("text,expected", [
    ("15/06/1985", dt.date(1985, 6, 15)),
    ("1/6/1985", None),
    ("31/02/2020", None),
    ("30/02/1990", None),
    ("1985-06-15", None),
    ("15/06/19850", None),
    ("15/06/1985\n", None),
    (None, None),
])
def test_parse_date_is_strict(spark, text, expected):
    assert one(spark, [(text,)], "s string", cleanse.parse_date("s")) == [expected]


def test_decode_labels_passes_unknown_codes_as_text(spark):
    got = one(spark, [(1,), (2,), (3,), (99,), (None,)], "c int",
              cleanse.decode_labels("c", {1: "active", 2: "inactive", 3: "blocked"}))
    assert got == ["active", "inactive", "blocked", "99", None]


def test_decode_labels_with_empty_mapping_returns_text(spark):
    assert one(spark, [(4,)], "c int", cleanse.decode_labels("c", {})) == ["4"]


def test_fill_default_replaces_null_only(spark):
    df = spark.createDataFrame([(None,), ("",), ("usd",)], "currency string")
    assert [r.currency for r in cleanse.fill_default(df).collect()] == ["USD", "", "usd"]


def test_keep_positive_drops_zero_negative_and_null(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("0.00"),), (Decimal("-5.00"),), (None,)], "amount decimal(15,2)")
    assert cleanse.keep_positive(df).count() == 1


def test_loan_duration_known_answer(spark):
    got = one(spark, [(dt.date(2023, 1, 1), dt.date(2043, 1, 1))], "start_date date, end_date date",
              finance.loan_duration())
    assert got == [7305]


def _emi(spark, principal, rate, days):
    df = spark.createDataFrame([(Decimal(principal), Decimal(rate), days)],
                               "principal_amount decimal(15,2), interest_rate decimal(5,2), loan_duration_days int")
    return df.select(finance.loan_installment()).first()[0]


def test_installment_follows_the_formula(spark):
    assert _emi(spark, "250000.00", "8.50", 7305) == Decimal("2159.37")


@pytest.mark.parametrize("days", [29, 0, -100, None])
def test_installment_is_zero_below_one_month(spark, days):
    assert _emi(spark, "10000.00", "5.00", days) == Decimal("0.00")


def test_installment_is_null_for_zero_rate(spark):
    assert _emi(spark, "10000.00", "0.00", 400) is None


def test_repayment_percentage(spark):
    rows = [(Decimal("250000.00"), Decimal("200000.00")), (Decimal("0.00"), Decimal("1.00")),
            (Decimal("100.00"), None), (Decimal("100.00"), Decimal("150.00"))]
    got = one(spark, rows, "principal_amount decimal(15,2), outstanding_amount decimal(15,2)",
              finance.repayment_percentage())
    assert got == [20.0, None, None, -50.0]


def test_signed_amount(spark):
    rows = [("credit", Decimal("5.00")), ("debit", Decimal("5.00")), ("transfer", Decimal("5.00")),
            ("Credit", Decimal("5.00")), (None, Decimal("5.00"))]
    got = one(spark, rows, "transaction_type string, amount decimal(15,2)", finance.signed_amount())
    assert got == [Decimal("5.00"), Decimal("-5.00"), Decimal("-5.00"), Decimal("-5.00"), Decimal("-5.00")]


def test_labels(spark):
    assert one(spark, [(True,), (False,), (None,)], "kyc_verified boolean", labels.kyc_label()) == [
        "Verified", "Pending", "Pending"]
    got = one(spark, [("fixed_deposit",), ("savings",), ("CURRENT",)], "account_type string", labels.account_type_label())
    assert got == ["Fixed Deposit", "Savings", "Current"]


def test_flag_email(spark):
    # Addresses made up for the test.
    rows = [("a.b@example.com",), ("no-at-sign.example.com",), ("a@b.c",), ("x@example.com\n",), (None,)]
    assert one(spark, rows, "email string", cleanse.flag_email()) == [True, False, False, True, None]
    assert one(spark, [("a@b.c",)], "email string", cleanse.flag_email("email", cleanse.LOOSE_EMAIL_PATTERN)) == [True]


def test_audit_stamp_is_one_value_per_run(spark):
    at = dt.datetime(2026, 5, 12)
    df = cleanse.audit_stamp(spark.range(100).repartition(7), at)
    assert {r.loaded_at for r in df.collect()} == {at}
    live = cleanse.audit_stamp(spark.range(100).repartition(7))
    assert live.select(F.countDistinct("loaded_at")).first()[0] == 1
