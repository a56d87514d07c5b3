"""Byte-pair encoding and decoding with word-end vocabularies.

The vocabulary file is a tokenizer description in JSON: a token table, the merge
list in order of rank, and special tokens that are matched in the raw text. Text
is composed (NFC) and lower-cased, white space separates, and letters, single
digits and other characters form separate pieces, each ending in ``</w>``.

A piece is encoded over a contiguous rank array: its parts and the ranks of
adjacent pairs are held side by side, the smallest rank is found by scanning, the
boundary between its two parts is deleted and the two neighbouring ranks are
refreshed. Pieces of over ``LONG_PIECE`` parts keep the same order of merges with
a heap, since repeated scans would take quadratic time there.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.session import freeing_memory, ship_package
from ledgerflow.sources.tables import read_table

WORD_END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
LONG_PIECE = 128
NO_MERGE = 1 << 60
#: Characters that str.split() takes for white space although Unicode does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
PORTION_BYTES = 1 << 21
ENCODED = StructType().add("n_tokens", LongType()).add("token_ids", StringType()).add("decoded", StringType())


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Codec:
    """Encodes white-space separated text and decodes token ids.

    ``chunks`` and ``pieces`` keep encoded words with and without their
    punctuation; each is emptied at ``cache_size`` entries, so memory stays bounded.
    """

    def __init__(self, description: str, cache_size: int = 300_000):
        parsed = json.loads(description)
        self.vocab: dict[str, int] = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token = {str(i): t for t, i in [*self.vocab.items(), *self.special.items()]}
        merges = parsed["model"]["merges"]
        self.ranks = {(self.vocab[left], self.vocab[right]): rank for rank, (left, right) in enumerate(merges)}
        self.merged = [self.vocab[left + right] for left, right in merges]
        self.inner = [self.vocab[s] for s in byte_symbols()]
        self.final = [self.vocab[s + WORD_END] for s in byte_symbols()]
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache_size = cache_size
        self.chunks: dict[str, str] = {}
        self.pieces: dict[str, str] = {}

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        parts = [self.inner[b] for b in data]
        parts[-1] = self.final[data[-1]]
        return self._merge_scanning(parts) if len(parts) <= LONG_PIECE else self._merge_with_heap(parts)

    def _merge_scanning(self, parts: list[int]) -> list[int]:
        rank_of = self.ranks.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            at = ranks.index(least)
            parts[at] = self.merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def _merge_with_heap(self, parts: list[int]) -> list[int]:
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        rank_of = self.ranks.get
        heap = [(rank_of(pair, NO_MERGE), i, *pair) for i, pair in enumerate(zip(parts, parts[1:]))]
        heap = [x for x in heap if x[0] < NO_MERGE]
        heapq.heapify(heap)
        while heap:
            least, at, left, right = heapq.heappop(heap)
            nxt = after[at]
            if parts[at] != left or nxt < 0 or parts[nxt] != right:
                continue
            parts[at] = self.merged[least]
            parts[nxt] = -1
            after[at] = after[nxt]
            if after[at] >= 0:
                before[after[at]] = at
            for i, j in ((before[at], at), (at, after[at])):
                if i >= 0 and j >= 0 and (rank := rank_of((parts[i], parts[j]), NO_MERGE)) < NO_MERGE:
                    heapq.heappush(heap, (rank, i, parts[i], parts[j]))
        return [p for p in parts if p >= 0]

    def _encode_chunk(self, chunk: str) -> str:
        out = []
        for part in self.splitter.split(chunk) if self.splitter else [chunk]:
            if part in self.special:
                out.append(str(self.special[part]))
                continue
            # one character at a time, so a capital sigma never takes its word-final form
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in PIECES.findall(plain):
                if (known := self.pieces.get(piece)) is None:
                    known = " ".join(map(str, self.encode_piece(piece)))
                    self._keep(self.pieces, piece, known)
                out.append(known)
        return " ".join(out)

    def _keep(self, cache: dict[str, str], key: str, value: str) -> None:
        if len(key) <= LONG_PIECE:
            if len(cache) >= self.cache_size:
                cache.clear()
            cache[key] = value

    def encode(self, text: str | None) -> str:
        """Token ids of a text in decimal, separated by one space."""
        text, known, out = text or "", self.chunks.get, []
        for chunk in regex.split(r"\p{White_Space}+", text) if SEPARATORS.search(text) else text.split():
            if (ids := known(chunk)) is None:
                ids = self._encode_chunk(chunk)
                self._keep(self.chunks, chunk, ids)
            out.append(ids)
        return " ".join(filter(None, out))

    def decode(self, token_ids: str) -> str:
        """The tokens of encoded text, special ones included, separated by one space."""
        return " ".join(map(self.token.__getitem__, token_ids.split()))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "encoded", decode: bool = True) -> DataFrame:
    """Add struct column ``into`` (n_tokens, token_ids, decoded) to every row.

    ``token_ids`` holds decimal ids separated by one space, the form in which
    shards of encoded text are written; ``decoded`` is decoded from those ids, or
    null without ``decode``. Null, empty and blank texts have no tokens and decode
    to the empty string. Other columns are kept unless one is already named
    ``into``, which is replaced. ``vocabulary`` is the description's path on the
    machine that plans the job; its content, about 2 MB, is broadcast.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    rest = docs.drop(into)
    place = rest.columns.index(text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)  # one per task: idle Python workers would hold on to a shared one's words
        for batch in batches:
            for first, count in _portions(batch.column(place)):
                part = batch.slice(first, count)
                ids = [codec.encode(t) for t in part.column(place).to_pylist()]
                columns = [
                    pa.array([i.count(" ") + 1 if i else 0 for i in ids], pa.int64()),
                    pa.array(ids, pa.string()),
                    pa.array([codec.decode(i) if decode else None for i in ids], pa.string()),
                ]
                made = pa.StructArray.from_arrays(columns, ["n_tokens", "token_ids", "decoded"])
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*batch.schema.names, into])

    return rest.mapInArrow(freeing_memory(encoded), StructType([*rest.schema.fields, StructField(into, ENCODED)]))


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Successive rows with up to ``PORTION_BYTES`` of text, or one row, so that results in memory stay small."""
    first = held = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if i > first and held + size > PORTION_BYTES:
            yield first, i - first
            first, held = i, 0
        held += size
    if len(texts) > first:
        yield first, len(texts) - first


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents_job(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary or default_vocabulary()).select(
        "doc_id",
        "encoded.n_tokens",
        F.sha2("encoded.token_ids", 256).alias("ids_sha256"),
        F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
    )
