"""Top-k search against a full matrix product."""

import numpy as np

from ledgerflow.llm import topk
from ledgerflow.llm.topk import search_embeddings_job


def brute(rows, k=5):
    good = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, q in good:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in good if j != i and len(v) == len(q))[:k]
            out |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(best)}
    return out


def test_same_rows_as_a_full_search(spark, tiny, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 60)
    monkeypatch.setattr(topk, "LEAF_ROWS", 8)
    monkeypatch.setattr(topk, "QUERY_ROWS", 3)
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in search_embeddings_job(spark, tiny).collect()} == brute(rows)


def test_odd_vectors(spark, tmp_path):
    rows = [(0, [1.0, 0.5]), (50, [float("nan"), 1.0]), (51, [None, 1.0]), (52, None), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, [-1.0, 0.0]), (100, [1.0, 2.0, 3.0]), (150, [1e6, -1e6])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {tuple(r) for r in search_embeddings_job(spark, str(tmp_path)).collect()}
    assert got == {x for x in brute(rows) if x[0] in (0, 150)}
