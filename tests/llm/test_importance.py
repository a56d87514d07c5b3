"""Importance resampling against a plain word-by-word version."""

import hashlib
import math
import re
import zlib

from ledgerflow.llm import importance
from ledgerflow.llm.importance import bucket_counts, rank_documents, resample, resample_documents_job


def runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def brute(docs, target, percent=5):
    measured = [(i, *runs(t)) for i, t in docs]
    corpus, wanted = [0] * 10_000, [0] * 10_000
    for _, _, found in measured:
        for b in found:
            corpus[b] += 1
    for t in target:
        for b in runs(t)[1]:
            wanted[b] += 1
    s, t = sum(corpus), sum(wanted)
    gain = [math.floor(1000 * math.log((w + 1) * (s + 10_000) / ((c + 1) * (t + 10_000)))) for w, c in zip(wanted, corpus)]
    out = []
    for i, words, found in measured:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((-r[3], r[0]) for r in out if r[4] >= 20)
    rank = {i: n + 1 for n, (_, i) in enumerate(able[: percent * len(able) // 100])}
    return {(*r[:4], rank.get(r[0])) for r in out}


def test_documents_table(spark, tiny):
    docs = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{tiny}/benchmark.parquet").collect()]
    assert {tuple(r) for r in resample_documents_job(spark, tiny).collect()} == brute(docs, target)


def test_odd_texts_in_small_pieces(spark, monkeypatch):
    texts = [None, "", " . ", "One", "ÀB àb Ab", "a-b_c d e", "the quick Brown fox " * 40, "x" * 300, "Übung " * 25, "the quick Brown fox " * 40]
    docs = [(i, t) for i, t in enumerate(texts * 4)]
    frame = spark.createDataFrame([(i, t, "s", 0) for i, t in docs], "doc_id long, text string, score string, weight int")
    target = spark.createDataFrame([("brown fox jumps",), (None,)], "text string")
    want = brute(docs, ["brown fox jumps", None], 50)
    assert {tuple(r) for r in rank_documents(frame, target, 50).collect()} == want
    drawn = {r[0] for r in want if r[4]}
    assert drawn and {r.doc_id for r in resample(frame, target, 50).collect()} == drawn
    monkeypatch.setattr(importance, "BATCH_BYTES", 64)
    once = [[b for _, found in importance.features([t]) for _, bucket in found for b in bucket.tolist()] for t in texts]
    assert [sorted(found) for found in once] == [sorted(runs(t)[1]) for t in texts]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bucket_counts(none).sum() == 0
    assert rank_documents(none, none).count() == 0
