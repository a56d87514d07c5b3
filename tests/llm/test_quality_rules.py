"""Counts of the quality rules against a plain version, and the verdicts against labels."""

import re
from collections import Counter

from ledgerflow.llm.quality import judge, judge_documents_job

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_over_whole_texts(spark, odd):
    texts = {}
    for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        texts.setdefault(r.doc_id, set()).add(brute(r.text))
    for r in judge_documents_job(spark, odd).collect():
        assert tuple(r)[1:7] in texts[r.doc_id], r


def test_small_odd_rows(spark):
    texts = [None, "", " \t\n", "a b c a b c a b", "é|\x0b<x>\r\n\né|\x0b<x>", "x\x85y z q", "w " * 3000]
    docs = spark.createDataFrame([(i, t, None, None, i) for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string, kept int")
    got = {r.doc_id: r for r in judge(docs).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute(t)
        assert not r.kept
    assert judge(docs.limit(0)).count() == 0


def test_learned_fences_drop_junk_and_keep_clean_text(spark, sf001):
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge_documents_job(spark, sf001).collect()}
    labels = [(r.quality, *kept[r.doc_id]) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()]
    clean = [k for q, failed, k in labels if q == 1 and not failed]
    junk = [k for q, failed, k in labels if q == 0 and not failed]
    assert sum(clean) / len(clean) >= 0.99
    assert sum(junk) / len(junk) <= 0.2
