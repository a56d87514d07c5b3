"""Hard negatives against a full matrix product."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives
from ledgerflow.llm.hard_negatives import mine, mine_embeddings


def brute(rows):
    out = set()
    for i, label, anchor in rows:
        if i % 50:
            continue
        scored = sorted((-int(np.dot(anchor, v)), j, other) for j, other, v in rows if j != i and len(v) == len(anchor))
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            near = [(-t, k) for t, k, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s]
            out |= {(i, j, r + 1, k, -s, t) for r, (t, k) in enumerate(near[:3])}
    return out


@pytest.mark.parametrize("shard_rows", [1 << 17, 70])
def test_same_rows_as_a_full_product(spark, tiny, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    table = spark.read.parquet(f"{tiny}/embeddings.parquet").withColumn("label", F.when(F.col("vec_id") % 3 == 0, 1).otherwise(F.col("label")))
    rows = [(r.vec_id, r.label, np.floor(np.array(r.embedding, float) * 256).astype(int)) for r in table.collect()]
    want = brute(rows)
    assert want and {tuple(r) for r in mine_embeddings(table).collect()} == want


def test_ties_odd_rows_and_large_ids(spark):
    random = np.random.default_rng(3)
    rows = [(2**60 + i - 2**60 % 50, int(random.integers(3)), [int(x) for x in random.integers(-3, 4, 11)]) for i in range(300)]
    rows += [(7, 1, [5, 5]), (50, 1, [4, 4]), (100, 2, [3, 3]), (101, 2, [3, 3]), (102, 2, [3, 3]), (103, 2, [3, 3])]
    odd = [(None, 1, [1, 1]), (8, None, [1, 1]), (9, 1, None), (10, 1, []), (7, 1, [5, 5]), (7, 2, [0, 0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, shard string")
    assert {tuple(r) for r in mine(frame, F.col("vec_id") % 50 == 0).collect()} == brute(rows)


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert mine(frame, F.col("vec_id") % 50 == 0).count() == 0
