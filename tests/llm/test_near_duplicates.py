"""Near-duplicate classes against a plain comparison of all pairs."""

import random

import numpy as np

from ledgerflow.llm.near_duplicates import classes, keep_one_of_each, near_duplicates_job, signatures


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_registers_agree_with_the_similarity():
    a = [f"w{i}" for i in range(304)]
    b = a[:280] + [f"x{i}" for i in range(24)]
    p, q = signatures([" ".join(a).encode(), " ".join(b).encode()], 4096)
    want = 276 / 324
    assert abs(np.mean(p == q) - want) < 0.03


def test_classes_join_all_similar_texts_and_no_others(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        base = [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(rng.randrange(120, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " ", "one two", "one  two", "one two", "tail " * 5000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, node string")
    links = {i: i for i in range(len(texts))}
    find = lambda i: i if links[i] == i else find(links[i])
    sets = [shingle_set(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "") or (sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
            if same and find(i) != find(j):
                links[max(find(i), find(j))] = min(find(i), find(j))
    kept = sorted(r.doc_id for r in keep_one_of_each(docs).collect())
    assert kept == sorted({find(i) for i in range(len(texts))})
    assert keep_one_of_each(docs.union(docs)).count() == len(kept)
    assert classes(docs.limit(0)).count() == 0


def test_copies_that_only_resemble_their_original_join_it(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(600)]
    texts = [" ".join(base)]
    for c in range(400):
        copy = list(base)
        for at in rng.sample(range(0, 600, 5), 11):
            copy[at + 2] = f"x{c}-{at}"
        texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    similar = lambda a, b: len(a & b) / len(a | b)
    assert min(similar(sets[0], s) for s in sets[1:]) >= 0.8 > max(similar(sets[1], s) for s in sets[2:])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in keep_one_of_each(docs).collect()] == [0]


def test_registers_ignore_repetition():
    a = [f"w{i}" for i in range(304)]
    p, q = signatures([" ".join(a).encode(), " ".join(a + a[:50] * 20).encode()], 4096)
    assert np.mean(p == q) > 0.95


def test_job_keeps_every_row(spark, odd):
    assert near_duplicates_job(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_recall_of_similar_pairs_in_the_documents_table(spark, sf001):
    """Every class is linked by similar texts, and nearly all similar pairs share a class."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    sets, holders = {r.doc_id: shingle_set(r.text) for r in docs}, {}
    for doc_id, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(doc_id)
    near = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    similar = {(a, b) for a, b in near if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    found = {r.doc_id: r.class_id for r in near_duplicates_job(spark, sf001).collect()}
    assert similar and sum(found[a] == found[b] for a, b in similar) >= 0.99 * len(similar)
    linked = {i for pair in similar for i in pair} | {r.doc_id for r in docs if not sets[r.doc_id]}
    assert all(found[i] == i for i in found if i not in linked)
