"""Token files: exact round trips, random access and odd documents."""

import os
import zlib

import numpy as np
import pytest

from ledgerflow.llm import token_files
from ledgerflow.llm.bpe import default_vocabulary
from ledgerflow.llm.token_files import compress, expand, pack, read_span, read_token_files, token_files_job, unpack, write_token_files

# Made-up texts: null, empty, blank, special tokens, separators, non-ASCII and repeats.
TEXTS = [None, "", " \n\t", "plain words, plain words", "a<|endoftext|> b <|startoftext|>", "x\x1cy　z w", "ΣΑΣ ÉCOLE é", "na " * 500, "12 345"]


def expected(rows):
    """Ids of all documents in order of id, from one call of the tokenizer per whole text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]


@pytest.mark.parametrize(
    "ids",
    [[], [7], [0] * 1001, [1, 2] * 300, [5, 5, 6] * 99 + [5], [*range(50)], np.random.default_rng(1).zipf(1.3, 20_000) % 900],
    ids=["empty", "one", "run", "pairs", "triples", "distinct", "skewed"],
)
def test_grammar_round_trip_and_random_access(ids):
    ids = np.array(ids, np.uint32)
    segment = compress(ids)
    assert expand(segment).tolist() == ids.tolist()
    for start, stop in [(0, 1), (3, 3), (17, 40), (len(ids) - 1, len(ids) + 5), (len(ids) // 2, len(ids))]:
        assert expand(segment, max(start, 0), stop).tolist() == ids[max(start, 0) : stop].tolist()


def test_repetitive_ids_shrink_to_a_few_symbols():
    assert len(unpack(compress(np.tile(np.arange(64, dtype=np.uint32), 4096))["symbols"])) < 5000


def test_words_encoded_alone_equal_the_tokenizer():
    with open(default_vocabulary(), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read(), most=20)
    words = ["Straße.", "ÉCOLE!?", "it's", "a'", "''", "<|", "|>x", "<|endoftext|>", "e\u0301.", "ÿ~`", "a_b", "x1", "½", "(Und", "ÆØ)...", "don't.", "\u0301a", "«l»"]
    assert [encoder.encode(w).tolist() for w in words * 3] == [ids[:-1] for _, ids in expected([(0, w) for w in words * 3])]


def test_forms_of_a_word_share_their_letters():
    with open(default_vocabulary(), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    texts = ["Word word, WORD!", None, " word! " * 40, "x\x1cy", "Word"]
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == [ids[:-1] for _, ids in expected(enumerate(texts))]
    assert sorted(filter(None, encoder.known)) == ["!", ",", "word", "x\x1cy"]


def test_packed_numbers():
    for values in ([], [0], [1, 0, 3], [2**31, 5]):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_files_hold_the_ids_of_every_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "PART_CHARACTERS", 50)
    rows = [(2**60 + 1 - i, t) for i, t in enumerate(TEXTS * 30)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, ids string, start int").repartition(5)
    write_token_files(docs, f"{tmp_path}/ids", default_vocabulary())
    found = sorted(read_token_files(spark, f"{tmp_path}/ids").collect())
    whole, start = expected(sorted(rows, key=lambda r: r[0])), 0
    assert len(found) == len(rows)
    for row, (doc_id, ids) in zip(found, whole):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    stream = [i for _, ids in whole for i in ids]
    for low, high in [(0, 10), (700, 4321), (len(stream) - 3, len(stream) + 9), (5, 5)]:
        pieces = sorted(read_span(spark, f"{tmp_path}/ids", low, high).collect())
        assert [i for p in pieces for i in np.frombuffer(p.ids, "<u4").tolist()] == stream[low:high]


def test_long_text_spans_segments_and_null_or_equal_ids_stay_apart(spark, tmp_path):
    long = " ".join(f"w{i % 977}" for i in range(400_000))
    docs = spark.createDataFrame([(None, "b"), (5, "two"), (5, "one"), (6, long)], "doc_id long, text string")
    write_token_files(docs, f"{tmp_path}/ids", default_vocabulary())
    found = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 5, 5, 6]
    whole = expected([(None, "b"), (5, "one"), (5, "two"), (6, long)])
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [ids for _, ids in whole]
    assert found[-1].n_tokens > token_files.SEGMENT_IDS


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/ids", default_vocabulary())
    assert read_token_files(spark, f"{tmp_path}/ids").count() == 0


def test_checksums_of_the_documents_table(spark, tiny):
    table = spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").collect()
    start, want = 0, set()
    for doc_id, ids in expected(sorted((r.doc_id, r.text) for r in table)):
        want.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in token_files_job(spark, tiny).collect()} == want
