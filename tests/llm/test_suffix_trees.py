"""Removed passages against a plain search over all windows."""

import hashlib
import random
import re

from ledgerflow.llm.repeats import PIECE_BYTES, Units
from ledgerflow.llm.suffix_trees import drop_repeated_passages, drop_repeated_passages_job

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows):
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def test_same_words_go_as_in_a_plain_search(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, drop_repeated_passages_job(spark, sf001).collect())) == brute(rows)


def test_overlaps_runs_and_odd_texts(spark):
    rng = random.Random(2)
    passage = [f"p{i}" for i in range(45)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "w " * 300), (4, " ".join(passage)), (5, "é\x0b" * 25), (6, "w " * 19), (7, "w " * 19)]
    for i in range(8, 60):
        a, b = sorted(rng.sample(range(46), 2))
        noise = [rng.choice("abc") for _ in range(rng.randrange(60))]
        rows.append((i, " ".join(noise + passage[a:b] + noise[::-1] + passage[: b - a])))
    rows += [(60, rows[20][1]), (61, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in drop_repeated_passages(docs).collect()]
    assert sorted(got) == brute(rows)
    assert drop_repeated_passages(docs.limit(0)).count() == 0
    assert drop_repeated_passages(docs.union(docs)).count() == 2 * len(rows)


def test_pieces_hold_every_window_once():
    rng = random.Random(3)
    text = b" ".join(b"x" * rng.choice([1, 3, 9, 400]) + str(i).encode() for i in range(900))
    for units in (Units(words=True, length=20, gram=8), Units(words=False, length=200, gram=40)):
        split = (lambda t: t.split()) if units.words else list
        whole, found = split(text), []
        for place, piece in units.pieces(text, 1000):
            part = split(piece)
            found += [(place + i, part[i : i + units.length]) for i in range(len(part) - units.length + 1)]
        assert found == [(i, whole[i : i + units.length]) for i in range(len(whole) - units.length + 1)]


def test_long_and_repetitive_texts(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    parts = [" ".join(f"{k}w{i}" for i in range(60_000)) for k in range(12)]
    long = f" {passage} ".join(parts)
    docs = spark.createDataFrame([(1, f"a {passage} b"), (2, long), (3, "same " * 1_000_000)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in drop_repeated_passages(docs).collect()}
    assert len(long) > PIECE_BYTES
    assert got == {1: (32, 0), 2: (12 * 60_000 + 11 * 30, 11 * 30), 3: (1_000_000, 1_000_000 - 1)}


def test_repetitive_text_gives_few_segments():
    text = b"y" * 100_000
    *_, start, end, recurs = Units(words=False, length=200, gram=40).segments([text])
    assert (end - start).sum() < 3 * len(text) and recurs[:-1].all()
