"""Held-out accuracy, mixed texts and odd rows."""

import binascii

from ledgerflow.llm.language import identify, identify_documents_job, learn


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = identify_documents_job(spark, sf001).collect()
    assert len(rows) == len(truth)
    for r in rows:
        assert r.held_out == (binascii.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
    unseen = [r.lang_pred == truth[r.doc_id].lang for r in rows if r.held_out]
    assert sum(unseen) / len(unseen) >= 0.97


def test_mixtures_and_texts_without_letters(spark):
    made = [("the quick brown fox and the lazy dog ran there " * 9, "a"), ("zdrj kvxo pqlm wrtz xkcd vbnq " * 9, "b"), ("ignored", None)]
    model = learn(spark.createDataFrame(made, "text string, lang string"))
    texts = [(0, None), (1, ""), (2, "123 !"), (3, "the fox and the dog " * 20), (4, "the lazy dog ran there " * 40 + "zdrj kvxo pqlm wrtz " * 40)]
    got = {r.i: r for r in identify(spark.createDataFrame(texts, "i int, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und", "und", "und", "a"]
    assert set(got[4].shares) == {"a", "b"} and set(got[3].shares) == {"a"}
    empty = learn(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify(spark.createDataFrame(texts, "i int, text string"), empty).collect()} == {"und"}
