"""The codec against the tokenizers library over the same vocabulary file."""

import gc
import os
import random
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.bpe import Codec, default_vocabulary, encode_texts

ODD = [
    "", " ", "\n\t", "Hello, World's  best!!", "ΟΔΟΣ Σ ς İstanbul ǅ", "é été Å", "a\x1cb \x1f c\x85d\xa0e f",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>", "1234 ½ ٣ 五", "naïve-co_op #hash $$$", "🙂🙂 a‍b", "'S 'll don't I'VE",
    "ab" * 400, "z" * 3000, "Thé" * 90, "\x00null",
]


@pytest.fixture(scope="module")
def codec():
    with open(default_vocabulary(), encoding="utf-8") as f:
        return Codec(f.read(), cache_size=50)


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(default_vocabulary())
    t.no_truncation()
    t.no_padding()
    return t


def test_texts_encode_and_decode_as_the_library_does(codec, library):
    rng = random.Random(5)
    made = ["".join(rng.choice("abcDEFé '.,!1 \nß中Σ") for _ in range(rng.randint(1, 200))) for _ in range(400)]
    for text in ODD + made:
        want = library.encode(text, add_special_tokens=False).ids
        got = codec.encode(text)
        assert got == " ".join(map(str, want)), repr(text)
        assert codec.decode(got) == library.decode(want, skip_special_tokens=False), repr(text)


def test_every_assigned_character_of_the_basic_plane(codec, library):
    for start in range(1, 0x10000, 64):
        span = map(chr, range(start, start + 64))
        text = "".join(f"a{c}b" for c in span if unicodedata.category(c) not in ("Cs", "Cn"))
        if text:
            want = library.encode(text, add_special_tokens=False).ids
            assert codec.encode(text) == " ".join(map(str, want)), hex(start)


def test_frame_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, None, 2), (1, "a b", 3), (1, "a b", 3), (None, "", 4)], "doc_id long, text string, n_tokens int")
    got = encode_texts(docs, default_vocabulary()).orderBy("n_tokens").collect()
    assert [r.encoded.n_tokens for r in got] == [0, 2, 2, 0]
    assert got[1].encoded.decoded == "a</w> b</w>" and got[0].encoded.decoded == ""
    assert encode_texts(docs.limit(0), default_vocabulary()).count() == 0


def test_workers_keep_no_codec_after_a_task(spark):
    def kept(batches):
        held = sum(isinstance(x, Codec) for x in gc.get_objects())
        yield from (pa.RecordBatch.from_pydict({"held": [held] * b.num_rows}) for b in batches)

    docs = spark.range(8, numPartitions=8).withColumn("text", F.lit("a b"))
    assert encode_texts(docs, default_vocabulary()).filter("encoded.n_tokens = 2").count() == 8
    assert {r.held for r in spark.range(8, numPartitions=8).mapInArrow(kept, "held long").collect()} == {0}
