"""The suffix order against sorting, and removed bytes against a plain search over all windows."""

import hashlib
import random
from collections import Counter

import numpy as np

from ledgerflow.llm.suffix_arrays import drop_repeated_bytes, drop_repeated_bytes_job, suffix_array


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for size in [*range(40), 200, 500]:
        for letters in (1, 2, 5, 200):
            x = [rng.randint(1, letters) for _ in range(size)]
            assert suffix_array(np.array(x, np.int64)).tolist() == sorted(range(size), key=lambda i: x[i:])


def brute(rows):
    texts = [(d, (t or "").encode()) for d, t in rows]
    found = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    out = []
    for doc, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        end = 0
        for i in range(len(t) - 199):
            if found[t[i : i + 200]] > 1:
                gone[max(i, end) : i + 200] = True
                end = i + 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc, len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_same_bytes_go_as_in_a_plain_search(spark, tiny, odd):
    for root in (tiny, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
        assert sorted(map(tuple, drop_repeated_bytes_job(spark, root).collect()), key=str) == brute(rows)


def test_overlaps_and_odd_texts(spark):
    rng = random.Random(4)
    passage = "".join(rng.choice("abcé\0\n") for _ in range(600))
    rows = [(0, None), (1, ""), (2, "x" * 199), (3, "x" * 199), (4, "y" * 700), (None, passage)]
    for i in range(5, 60):
        a, b = sorted(rng.sample(range(601), 2))
        rows.append((i, str(i) * rng.randrange(40) + passage[a:b] + passage[: b - a]))
    rows.append((60, rows[30][1]))
    got = drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got.collect()]
    assert sorted(got, key=str) == brute(rows)
    assert drop_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_and_repetitive_texts(spark):
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdef") for _ in range(250))
    parts = [" ".join(f"{k}w{i}" for i in range(60_000)) for k in range(12)]
    # different letters on both sides end every repeat at the passage's own bounds
    long = "".join(f"{part}{chr(65 + k)}{passage}{chr(78 + k)}" for k, part in enumerate(parts))
    docs = spark.createDataFrame([(1, f"#{passage}#"), (2, long), (3, "z" * 5_000_000)], "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeated_bytes(docs).collect()}
    assert got == {1: (252, 250, 1), 2: (len(long), 12 * 250, 12), 3: (5_000_000, 5_000_000, 1)}
