"""Targets against the stated iteration, exact quotas in the tree, and the words taken."""

from collections import Counter, defaultdict

import pytest

from ledgerflow.llm.mixing import mix, mix_documents_job, plan_mix, split_quotas


def targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, capped = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        level = (total - sum(capped.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * level > 2 * sizes[s]]
        if not over:
            return capped | {s: weight[s] * level for s in free}
        capped |= {s: 2 * sizes[s] for s in over}


@pytest.mark.parametrize("scale", ["odd", "tiny", "sf001"])
def test_sources_come_near_their_targets(spark, scale, request):
    root = request.getfixturevalue(scale)
    rows = mix_documents_job(spark, root).collect()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source").collect()
    assert Counter(r.doc_id for r in rows) == Counter(d.doc_id for d in docs)
    source = {d.doc_id: d.source for d in docs}
    sizes, taken = defaultdict(int), defaultdict(int)
    if scale != "odd":
        for r in rows:
            sizes[source[r.doc_id]] += r["size"]
            taken[source[r.doc_id]] += r.taken
        want = targets(sizes)
        for r in rows:
            assert r.source_size == sizes[source[r.doc_id]]
            assert r.target == pytest.approx(want[source[r.doc_id]])
        # sources of ten documents can't always be met as closely
        share = 0.02 if scale == "tiny" else 0.01
        for s in sizes:
            assert abs(taken[s] - want[s]) <= max(5, share * want[s]), (s, taken[s], want[s])
    assert all(0 <= r.taken <= 2 * r["size"] and r.taken == r["size"] * len(r.shards) for r in rows)
    again = {(r.doc_id, r["size"], r.taken) for r in mix_documents_job(spark, root).collect()}
    assert again == {(r.doc_id, r["size"], r.taken) for r in rows}


def test_tree_keeps_every_quota(spark):
    quotas = {0: 50, 1: 0, 2: 7, 3: 1000}
    df = spark.createDataFrame(list(quotas.items()), "place int, quota bigint")
    rows = split_quotas(df, 5, 1).collect()
    by_place, by_shard = defaultdict(int), defaultdict(int)
    for r in rows:
        by_place[r.place] += r.blocks
        by_shard[r.shard] += r.blocks
        assert r.blocks >= 0
    assert dict(by_place) == quotas
    assert len(by_shard) == 5 and max(by_shard.values()) - min(by_shard.values()) <= 3


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "a b c", None, "x"), (1, "a b c", None, "x"), (None, None, "s", "y"), (2, "", "s", None), (3, "w " * 500, "t", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    got = plan_mix(docs).collect()
    assert len(got) == 5 and sum(r.taken for r in got) <= 2 * 506
    assert mix(docs).columns == ["doc_id", "text", "source", "taken", "shard"]
    assert plan_mix(docs.limit(0)).count() == 0
