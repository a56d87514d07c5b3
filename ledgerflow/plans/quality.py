"""Declarative data-quality rule suites compiled to Spark aggregates.

Rules are rows of a rule table (suite, position, expectation type, column,
bounds, value set, pattern, category). A suite compiles to one aggregate pass
over its table for all row-level rules, plus one grouped count per uniqueness
rule, and its results are a DataFrame with one row per rule. The rule table
is configuration of a few dozen rows, so it is read into the Spark driver to build
the expressions; the data itself never is.

Rule semantics: one failing row fails a rule; NULLs are skipped by every rule
except not-null; a uniqueness rule counts every row of a repeated value;
percentages are over the non-NULL rows (all rows for not-null).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType

from ledgerflow.functions.clock import ntz

ROW_COUNT = "expect_table_row_count_to_be_between"
NOT_NULL = "expect_column_values_to_not_be_null"
IN_SET = "expect_column_values_to_be_in_set"
BETWEEN = "expect_column_values_to_be_between"
UNIQUE = "expect_column_values_to_be_unique"
REGEX = "expect_column_values_to_match_regex"
PAIR_GREATER = "expect_column_pair_values_A_to_be_greater_than_B"

RESULT_COLUMNS = [
    "suite", "position", "expectation_type", "column_name", "category",
    "element_count", "missing_count", "unexpected_count", "unexpected_percent", "success",
]

RESULT_SCHEMA = (
    "suite STRING, position INT, expectation_type STRING, column_name STRING, category STRING, "
    "element_count BIGINT, missing_count BIGINT, unexpected_count BIGINT, unexpected_percent DOUBLE, success BOOLEAN"
)

# Which curated table each suite applies to.
SUITE_TABLES = {"customers": "customers", "accounts": "accounts", "transactions": "transactions", "loans": "loans"}
SUITES = ["customers", "accounts", "transactions", "loans"]


@dataclass(frozen=True)
class Rule:
    suite: str
    position: int
    expectation_type: str
    column_name: str | None
    column_b: str | None
    min_value: str | None
    max_value: str | None
    value_set: tuple[str, ...] | None
    regex: str | None
    category: str


def _rule(r) -> Rule:
    return Rule(
        r["suite"], int(r["position"]), r["expectation_type"], r["column_name"], r["column_b"],
        r["min_value"], r["max_value"], tuple(r["value_set"]) if r["value_set"] is not None else None,
        r["regex"], r["category"],
    )


def load_rules(rules: DataFrame, suite: str) -> list[Rule]:
    """The rules of one suite, in position order."""
    return [_rule(r) for r in rules.filter(F.col("suite") == suite).orderBy("position").collect()]


def load_all_rules(rules: DataFrame) -> dict[str, list[Rule]]:
    """Every suite's rules, in position order, read in one pass over the rule table."""
    out: dict[str, list[Rule]] = {}
    for r in rules.orderBy("suite", "position").collect():
        out.setdefault(r["suite"], []).append(_rule(r))
    return out


def whole_value_pattern(pattern: str) -> str:
    """A pattern whose final ``$`` means the very end of the text (no final newline)."""
    if pattern.endswith("$") and not pattern.endswith("\\$"):
        return pattern[:-1] + r"\z"
    return pattern


def _bound(df: DataFrame, column: str, text: str | None) -> Column | None:
    if text is None:
        return None
    return F.lit(text).cast(df.schema[column].dataType)


def is_usable(rule: Rule) -> bool:
    """A row-level rule needs its column (and column B for a pair rule)."""
    if rule.expectation_type == ROW_COUNT:
        return True
    if not rule.column_name:
        return False
    return rule.expectation_type != PAIR_GREATER or bool(rule.column_b)


def violation(df: DataFrame, rule: Rule) -> Column | None:
    """Predicate true on rows the rule counts as unexpected (None for table-level rules)."""
    t = rule.expectation_type
    if t == ROW_COUNT or t == UNIQUE or not is_usable(rule):
        return None
    c = F.col(rule.column_name)
    if t == NOT_NULL:
        return c.isNull()
    if t == IN_SET:
        return c.isNotNull() & ~c.isin(list(rule.value_set or ()))
    if t == BETWEEN:
        lo, hi = _bound(df, rule.column_name, rule.min_value), _bound(df, rule.column_name, rule.max_value)
        out = F.lit(False)
        if lo is not None:
            out = out | (c < lo)
        if hi is not None:
            out = out | (c > hi)
        return c.isNotNull() & out
    if t == REGEX:
        return c.isNotNull() & ~c.rlike(whole_value_pattern(rule.regex))
    if t == PAIR_GREATER:
        b = F.col(rule.column_b)
        return ~(c.isNull() & b.isNull()) & ~F.coalesce(c > b, F.lit(False))
    raise ValueError(f"unknown expectation type {t}")


def missing(rule: Rule) -> Column | None:
    t = rule.expectation_type
    if t == ROW_COUNT or not is_usable(rule):
        return None
    c = F.col(rule.column_name)
    if t == PAIR_GREATER:
        return c.isNull() & F.col(rule.column_b).isNull()
    return c.isNull()


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of a column held by more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
    )


def evaluate_suite(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One result row per rule of a suite over one table.

    Row rules are counted in one ungrouped aggregate, so a task sends on a
    single row. Each uniqueness rule adds a pass that shuffles only its column and
    a count. A table that is costly to compute should be written first.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    row_counts = []
    for i, rule in enumerate(rules):
        m, v = missing(rule), violation(df, rule)
        if m is not None:
            row_counts.append(F.count_if(m).alias(f"_m{i}"))
        if v is not None:
            row_counts.append(F.count_if(v).alias(f"_u{i}"))
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *row_counts)
    for i, rule in enumerate(rules):
        if rule.expectation_type == UNIQUE and is_usable(rule):
            repeats = repeated_values(df, rule.column_name).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias(f"_u{i}"))
            counts = counts.unionByName(repeats, allowMissingColumns=True)
    # every count stands in one of the stacked rows and is NULL in the others
    counts = counts.agg(*[F.max(name).alias(name) for name in counts.columns])
    results = []
    for i, rule in enumerate(rules):
        n = F.col("_n").cast("bigint")
        if rule.expectation_type == ROW_COUNT:
            ok = F.lit(True)
            if rule.min_value is not None:
                ok = ok & (n >= F.lit(rule.min_value).cast("double"))
            if rule.max_value is not None:
                ok = ok & (n <= F.lit(rule.max_value).cast("double"))
            m = u = F.lit(None).cast("bigint")
            pct = F.lit(None).cast("double")
        elif not is_usable(rule):
            # A rule that names no column cannot be evaluated and fails.
            m = u = F.lit(None).cast("bigint")
            pct = F.lit(None).cast("double")
            ok = F.lit(False)
        else:
            m = F.col(f"_m{i}").cast("bigint")
            u = F.col(f"_u{i}").cast("bigint")
            base = n if rule.expectation_type == NOT_NULL else n - m
            pct = F.when(base > 0, F.lit(100.0) * u / base).cast("double")
            ok = u == 0
        results.append(
            F.struct(
                F.lit(rule.suite).alias("suite"),
                F.lit(rule.position).cast("int").alias("position"),
                F.lit(rule.expectation_type).alias("expectation_type"),
                F.lit(rule.column_name).cast("string").alias("column_name"),
                F.lit(rule.category).alias("category"),
                n.alias("element_count"),
                m.alias("missing_count"),
                u.alias("unexpected_count"),
                pct.alias("unexpected_percent"),
                ok.alias("success"),
            )
        )
    return counts.select(F.inline(F.array(*results)))


def value_text(df: DataFrame, column: str) -> Column:
    """A value as text: decimals as stored, dates ISO, timestamps to the second."""
    typ = df.schema[column].dataType
    c = F.col(column)
    if isinstance(typ, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(typ, (DateType, DecimalType)):
        return c.cast("string")
    return c.cast("string")


def unexpected_rows_of_suite(df: DataFrame, rules: list[Rule], key: str = "id") -> DataFrame | None:
    """Rows counted as unexpected by each row-level rule: suite, position, id, value text."""
    parts = []
    for rule in rules:
        t = rule.expectation_type
        if t == ROW_COUNT or not is_usable(rule):
            continue
        if t == UNIQUE:
            bad = df.join(repeated_values(df, rule.column_name).select(rule.column_name), rule.column_name, "left_semi")
        else:
            bad = df.filter(violation(df, rule))
        value = F.lit(None).cast("string") if t == NOT_NULL else value_text(df, rule.column_name)
        parts.append(
            bad.select(
                F.lit(rule.suite).alias("suite"),
                F.lit(rule.position).cast("int").alias("position"),
                F.col(key).cast("bigint").alias("id"),
                value.alias("value"),
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_suites(tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Results of the four suites over their curated tables."""
    by_suite = load_all_rules(rules)
    out = None
    for suite in SUITES:
        res = evaluate_suite(tables[SUITE_TABLES[suite]], by_suite.get(suite, []))
        out = res if out is None else out.unionByName(res)
    return out


def checkpoint_summary(results: DataFrame) -> DataFrame:
    """Per suite and overall: rules, failed rules and success (no failed rule)."""
    per_suite = results.groupBy("suite").agg(
        F.count(F.lit(1)).alias("rules"), F.count_if(~F.col("success")).alias("failed_rules")
    )
    overall = results.agg(
        F.lit("all").alias("suite"),
        F.count(F.lit(1)).alias("rules"),
        F.count_if(~F.col("success")).alias("failed_rules"),
    )
    both = per_suite.unionByName(overall)
    return both.select(
        "suite",
        F.col("rules").cast("bigint"),
        F.col("failed_rules").cast("bigint"),
        (F.col("failed_rules") == 0).alias("success"),
    )


def tag_run(results: DataFrame, run_name: str, run_at: dt.datetime) -> DataFrame:
    """Suite results tagged with a run name and time, in history column order."""
    return results.select(
        F.lit(run_name).alias("run_name"),
        ntz(run_at).alias("run_at"),
        *RESULT_COLUMNS,
    )


def _suite_sql(table: str, suite: str, missing: list[str], unexpected: list[str]) -> str:
    """DuckDB SQL of a suite's results from per-position missing and unexpected counts."""
    n = len(missing)
    return f"""
, t AS (SELECT * FROM {table}),
m AS (
    SELECT unnest(range(1, {n + 1})) AS position, count(*) AS element_count,
           unnest([{', '.join(missing)}]) AS missing_count,
           unnest([{', '.join(unexpected)}]) AS unexpected_count
    FROM t
)
SELECT r.suite, r.position, r.expectation_type, r.column_name, r.category,
       m.element_count,
       CAST(CASE WHEN r.column_name IS NOT NULL THEN m.missing_count END AS BIGINT) AS missing_count,
       CAST(CASE WHEN r.column_name IS NOT NULL THEN m.unexpected_count END AS BIGINT) AS unexpected_count,
       CASE WHEN r.expectation_type = '{ROW_COUNT}' OR r.column_name IS NULL THEN NULL
            WHEN r.expectation_type = '{NOT_NULL}' THEN
                CASE WHEN m.element_count > 0 THEN 100.0 * m.unexpected_count / m.element_count END
            WHEN m.element_count - m.missing_count > 0
                THEN 100.0 * m.unexpected_count / (m.element_count - m.missing_count) END AS unexpected_percent,
       CASE WHEN r.expectation_type = '{ROW_COUNT}'
            THEN m.element_count BETWEEN coalesce(CAST(r.min_value AS DOUBLE), -1e18)
                                     AND coalesce(CAST(r.max_value AS DOUBLE), 1e18)
            WHEN r.column_name IS NULL THEN false
            ELSE m.unexpected_count = 0 END AS success
FROM dq_rules r JOIN m ON r.position = m.position
WHERE r.suite = '{suite}'
"""


def _dups(table: str, column: str) -> str:
    return (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1))")


def _nulls(column: str) -> str:
    return f"count(*) - count({column})"


# Reference SQL (DuckDB) of the four suites as declared in the rule table, over the
# curated tables of CURATED_TABLES_SQL; the raw variant reads account_txns as landed.
SUITE_CUSTOMERS_SQL = _suite_sql(
    "curated_customers", "customers",
    ["NULL", _nulls("email"), _nulls("name"), _nulls("status"), _nulls("date_of_birth"), _nulls("email"),
     _nulls("phone")],
    ["NULL", _nulls("email"), _nulls("name"),
     "count(*) FILTER (WHERE status NOT IN ('active', 'inactive', 'blocked'))",
     "count(*) FILTER (WHERE date_of_birth > DATE '2026-05-11')",
     _dups("curated_customers", "email"),
     "count(*) FILTER (WHERE NOT regexp_full_match(phone, '\\d{7,15}'))"],
)

SUITE_ACCOUNTS_SQL = _suite_sql(
    "curated_accounts", "accounts",
    ["NULL", _nulls("account_number"), _nulls("account_type"), _nulls("status"), _nulls("balance"),
     _nulls("account_number")],
    ["NULL", _nulls("account_number"),
     "count(*) FILTER (WHERE account_type NOT IN ('savings', 'current', 'fixed_deposit'))",
     "count(*) FILTER (WHERE status NOT IN ('active', 'dormant', 'closed'))",
     "count(*) FILTER (WHERE balance < 0)",
     _dups("curated_accounts", "account_number")],
)


def _transactions_suite_sql(table: str) -> str:
    return _suite_sql(
        table, "transactions",
        ["NULL", _nulls("amount"), _nulls("transaction_type"), _nulls("status"), _nulls("transaction_date"),
         _nulls("reference_id"), _nulls("account_id")],
        ["NULL", "count(*) FILTER (WHERE amount < 0.01)",
         "count(*) FILTER (WHERE transaction_type NOT IN ('credit', 'debit', 'transfer'))",
         "count(*) FILTER (WHERE status NOT IN ('completed', 'pending', 'failed', 'reversed'))",
         "count(*) FILTER (WHERE transaction_date > TIMESTAMP '2026-05-11 23:59:59')",
         _dups(table, "reference_id"), _nulls("account_id")],
    )


SUITE_TRANSACTIONS_SQL = _transactions_suite_sql("curated_transactions")
SUITE_TRANSACTIONS_RAW_SQL = "WITH raw_feed AS (SELECT * FROM account_txns)" + _transactions_suite_sql("raw_feed")

SUITE_LOANS_SQL = _suite_sql(
    "curated_loans", "loans",
    ["NULL", _nulls("interest_rate"), _nulls("principal_amount"), _nulls("outstanding_amount"), _nulls("status"),
     _nulls("loan_type"), "count(*) FILTER (WHERE end_date IS NULL AND start_date IS NULL)",
     _nulls("loan_duration_days")],
    ["NULL", "count(*) FILTER (WHERE interest_rate < 1 OR interest_rate > 30)",
     "count(*) FILTER (WHERE principal_amount < 0.01)",
     _nulls("outstanding_amount"),
     "count(*) FILTER (WHERE status NOT IN ('active', 'closed', 'defaulted', 'restructured'))",
     "count(*) FILTER (WHERE loan_type NOT IN ('home', 'personal', 'auto', 'education'))",
     "count(*) FILTER (WHERE NOT (end_date IS NULL AND start_date IS NULL) AND NOT coalesce(end_date > start_date, false))",
     _nulls("loan_duration_days")],
)
