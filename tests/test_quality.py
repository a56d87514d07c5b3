"""Rule suites on literal rows, against a brute-force evaluation of the same rules."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from ledgerflow.plans import quality
from ledgerflow.plans.quality import Rule

ROWS = [
    (1, "a@x.io", "5551234", "active", Decimal("10.00"), dt.date(2020, 1, 1), dt.date(2021, 1, 1)),
    (2, "a@x.io", "555-1234", "Active", Decimal("-1.00"), dt.date(2020, 1, 1), dt.date(2019, 1, 1)),
    (3, None, "12345678\n", None, None, None, None),
    (4, "b@x.io", None, "blocked", Decimal("0.00"), None, dt.date(2020, 1, 1)),
    (5, "c@x.io", "5551234", "inactive", Decimal("99.99"), dt.date(2020, 1, 1), dt.date(2020, 1, 1)),
]
SCHEMA = "id long, email string, phone string, status string, balance decimal(15,2), start date, finish date"


def rules():
    r = lambda pos, t, col=None, **kw: Rule("s", pos, t, col, kw.get("b"), kw.get("lo"), kw.get("hi"),
                                            kw.get("vs"), kw.get("rx"), "cat")
    return [
        r(1, quality.ROW_COUNT, lo="2", hi="10"),
        r(2, quality.NOT_NULL, "email"),
        r(3, quality.IN_SET, "status", vs=("active", "inactive", "blocked")),
        r(4, quality.BETWEEN, "balance", lo="0"),
        r(5, quality.UNIQUE, "email"),
        r(6, quality.REGEX, "phone", rx=r"^\d{7,15}$"),
        r(7, quality.PAIR_GREATER, "finish", b="start"),
        r(8, quality.UNIQUE, "phone"),
        r(9, quality.IN_SET, None, vs=("x",)),
    ]


def brute(rule):
    n = len(ROWS)
    col = {"email": 1, "phone": 2, "status": 3, "balance": 4, "start": 5, "finish": 6}
    vals = [row[col[rule.column_name]] for row in ROWS] if rule.column_name else None
    t = rule.expectation_type
    if t == quality.ROW_COUNT:
        return (n, None, None, None, int(rule.min_value) <= n <= int(rule.max_value))
    if not rule.column_name:
        return (n, None, None, None, False)
    if t == quality.PAIR_GREATER:
        bs = [row[col[rule.column_b]] for row in ROWS]
        miss = sum(1 for a, b in zip(vals, bs) if a is None and b is None)
        bad = sum(1 for a, b in zip(vals, bs) if not (a is None and b is None) and not (a is not None and b is not None and a > b))
    else:
        miss = sum(v is None for v in vals)
        present = [v for v in vals if v is not None]
        if t == quality.NOT_NULL:
            bad = miss
        elif t == quality.IN_SET:
            bad = sum(v not in rule.value_set for v in present)
        elif t == quality.BETWEEN:
            bad = sum(v < Decimal(rule.min_value) for v in present)
        elif t == quality.UNIQUE:
            c = Counter(present)
            bad = sum(k for k in c.values() if k > 1)
        else:
            bad = sum(re.fullmatch(r"\d{7,15}", v) is None for v in present)
    base = n if t == quality.NOT_NULL else n - miss
    pct = 100.0 * bad / base if base else None
    return (n, miss, bad, pct, bad == 0)


def test_suite_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.position: (r.element_count, r.missing_count, r.unexpected_count,
                        None if r.unexpected_percent is None else round(r.unexpected_percent, 9), r.success)
           for r in quality.evaluate_suite(df, rules()).collect()}
    for rule in rules():
        want = brute(rule)
        want = want[:3] + (None if want[3] is None else round(want[3], 9),) + want[4:]
        assert got[rule.position] == want, rule


def test_unexpected_rows_match_counts(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    results = {r.position: r.unexpected_count for r in quality.evaluate_suite(df, rules()).collect()}
    listed = Counter(r.position for r in quality.unexpected_rows_of_suite(df, rules()).collect())
    for pos, n in results.items():
        if pos not in (1, 9):
            assert listed.get(pos, 0) == n
    values = {(r.position, r.id): r.value for r in quality.unexpected_rows_of_suite(df, rules()).collect()}
    assert values[(4, 2)] == "-1.00" and values[(7, 2)] == "2019-01-01" and values[(2, 3)] is None


def test_a_suite_without_rules_has_no_results(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = quality.evaluate_suite(df, [])
    assert out.count() == 0 and out.columns == quality.RESULT_COLUMNS
