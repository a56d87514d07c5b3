"""Operators checked against brute-force versions on small rows the tests build."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import dedup, graph, ids, paging, selection, topk


def test_keep_first_per_key_groups_nulls_and_picks_lowest(spark):
    rows = [(5, "a", "x"), (3, "a", "y"), (9, None, "z"), (2, None, "w"), (7, "b", "v")] + [
        (100 + i, "hot", "h") for i in range(500)
    ]
    df = spark.createDataFrame(rows, "id long, k string, v string").repartition(8)
    got = {r.k: (r.id, r.v) for r in dedup.keep_first_per_key(df, "k", ["id"]).collect()}
    assert got == {"a": (3, "y"), None: (2, "w"), "b": (7, "v"), "hot": (100, "h")}


def test_drop_duplicate_rows_keeps_one_of_each(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a")], "id long, s string")
    assert sorted(dedup.drop_duplicate_rows(df).collect(), key=str) == sorted(
        {tuple(r) for r in df.collect()}, key=str)


@pytest.mark.parametrize("page,limit,expected", [
    (None, None, (1, 25)), ("", "", (1, 25)), (0, 0, (1, 25)), ("abc", "x", (1, 25)), (3, 100, (3, 100)),
])
def test_page_args_defaults(page, limit, expected):
    a = paging.page_args(page, limit)
    assert (a.page, a.limit) == expected


@pytest.mark.parametrize("page,limit", [(-1, 10), (1, 101), (1, -5)])
def test_page_args_errors(page, limit):
    with pytest.raises(ValueError):
        paging.page_args(page, limit)


def test_pages_tile_the_sorted_result(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(53)], "id long, g long")
    order = [F.col("g").desc(), F.col("id").asc()]
    seen = []
    for p in range(1, 5):
        page = paging.paginate(df, order, paging.PageArgs(p, 20)).collect()
        seen.extend((r.row_no, r.id) for r in page)
    expected = sorted(df.collect(), key=lambda r: (-r.g, r.id))
    assert seen == [(i + 1, r.id) for i, r in enumerate(expected)]


def test_page_totals_counts_pages(spark):
    df = spark.range(10000)
    r = paging.page_totals(df, paging.PageArgs(1, 25)).first()
    assert (r.total, r.total_pages) == (10000, 400)
    assert paging.page_totals(df.limit(0), paging.PageArgs(1, 25)).first().total_pages == 0


def test_like_pattern_keeps_wildcards_and_drops_stray_backslashes():
    assert selection.like_pattern("a%b_c") == "%a%b_c%"
    assert selection.like_pattern(r"a\qb") == "%aqb%"
    assert selection.like_pattern("a\\") == "%a%"
    assert selection.like_pattern(r"a\\b") == r"%a\\b%" and selection.like_pattern(r"a\\\\") == r"%a\\\\%"
    assert selection.like_pattern(r"a\%") == r"%a\%%"


def test_text_search_ignores_case(spark):
    # Names and addresses made up for the test.
    df = spark.createDataFrame([("ÉLAN", "e@x.io"), ("Bob", "BOB@Y.IO"), ("Ann", "ann@z.io")], "name string, email string")
    assert {r.name for r in selection.text_search(df, "élan").collect()} == {"ÉLAN"}
    assert {r.name for r in selection.text_search(df, "b_b").collect()} == {"Bob"}
    assert selection.text_search(df, None).count() == 3


def test_range_filters_validate(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        selection.date_range(df, "id", "2026-05-10", "2026-05-01")
    with pytest.raises(ValueError):
        selection.date_range(df, "id", "not a date", None)
    with pytest.raises(ValueError):
        selection.amount_range(df, "id", "-1", None)
    with pytest.raises(ValueError):
        selection.amount_range(df, "id", "5", "1")
    with pytest.raises(ValueError):
        selection.amount_range(df, "id", "abc", None)


def test_filter_equals_treats_zero_text_as_a_value(spark):
    df = spark.createDataFrame([("0",), ("1",)], "s string")
    assert selection.filter_equals(df, s="0").count() == 1
    assert selection.filter_equals(df, s="").count() == 2


def test_top_n_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 2, 3, 3, 3, 3]), rnd.randint(0, 50), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g long, v long, id long").repartition(5)
    got = {(r.g, r.rank, r.id) for r in topk.top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 7).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:7]
        want |= {(g, i + 1, r[2]) for i, r in enumerate(ranked)}
    assert got == want


def test_assign_ids_is_consecutive_in_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 30), rnd.choice(["a", "b", None])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k long, s string").repartition(6)
    out = ids.assign_ids(df, [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()], start=10).collect()
    assert sorted(r.new_id for r in out) == list(range(10, 410))
    by_id = [(r.k, r.s) for r in sorted(out, key=lambda r: r.new_id)]
    assert by_id == sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))


def _components_brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in members.values() for n in ms}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = list(range(1, 301))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(180)]
    edges += [(i, i + 1) for i in range(100, 160)]
    got = graph.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id long"),
        spark.createDataFrame(edges, "u long, v long"),
    )
    assert {r.id: r.component for r in got.collect()} == _components_brute_force(nodes, edges)


def _ring_and_pairs(spark):
    """A ring of 40 nodes beside 60 pairs, dealt over eight parts."""
    links = [(i, (i + 1) % 40) for i in range(40)] + [(100 + 2 * i, 101 + 2 * i) for i in range(60)]
    return spark.createDataFrame(links, "u long, v long").repartition(8)


def test_small_graphs_are_not_dealt_out_again(spark):
    edges = _ring_and_pairs(spark).localCheckpoint()
    both_ways = graph._undirected(edges, 1)
    assert "Exchange" not in both_ways._jdf.queryExecution().executedPlan().toString()
    assert both_ways.count() == 2 * edges.count()


def test_components_of_graphs_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 25)
    edges = _ring_and_pairs(spark)
    nodes = edges.selectExpr("explode(array(u, v)) AS id").distinct()
    got = {r.id: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {i: 0 if i < 40 else i - i % 2 for i in [*range(40), *range(100, 220)]}
