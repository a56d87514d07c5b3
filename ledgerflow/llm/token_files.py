"""Token ids of a corpus in compressed files that can be read from any position.

Documents are encoded in ascending order of doc_id, an end id after each, and
written as a table of blocks. The ids of a block are compressed as a grammar
(Re-Pair): pairs of neighbouring symbols that occur often are replaced by a new
symbol, over and over, the most frequent pairs first. A block keeps its shortened
sequence, the pair that each new symbol stands for, and the number of ids that it
expands to. The sums of those numbers tell where any position lies, so a reader
expands only the symbols that it needs.

Blocks are rows of a Parquet table: Spark writes and reads them on any storage,
replaces the output of lost tasks, and skips blocks that a range of positions
doesn't touch.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import SEPARATORS, byte_symbols, default_vocabulary
from ledgerflow.session import shared_scratch, ship_package
from ledgerflow.sources.tables import read_table

END_ID = 2
#: Ids that are compressed together, about 4 MB of them; larger blocks compress slightly better.
SEGMENT_IDS = 1 << 20
#: A pair gets a symbol if that replaces at least this many pairs, so that the rule pays for itself.
LEAST_USES = 4
#: Replacement ends once a pass over the sequence shortens it by less than this share.
LEAST_GAIN = 0.01
NEVER = np.int32(np.iinfo(np.int32).max)
SPACE = regex.compile(r"\p{White_Space}+")
#: Characters whose words are looked up together; a larger part repeats more of its words.
PART_CHARACTERS = 1 << 22
#: Unaccented and Latin-1 letters, then ASCII punctuation: two pieces that no rule of the tokenizer cuts or changes further.
PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"

SEGMENT = "n_ids bigint, first_rule bigint, symbols binary, rules binary, lengths binary"
BLOCK = (
    "shard int, before bigint, n_ids bigint, documents array<struct<doc_id: bigint, n_tokens: bigint>>, "
    f"segments array<struct<{SEGMENT}>>"
)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words that it has met.

    The tokenizer must lower-case, split at white space and ignore it, and then
    split letters from punctuation, as word-end vocabularies over bytes do. Each
    distinct word of a part is looked up once, and "Word", "word," and "word" share
    their letters. What is remembered is dropped at ``most`` entries.
    """

    def __init__(self, description: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.most = Tokenizer.from_str(description), {}, most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.symbols = self.tokenizer.model, dict(enumerate(byte_symbols()))

    def _piece(self, piece: str) -> bytes:
        """Ids of lower-case letters or of punctuation."""
        symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.symbols)
        return array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word that needs all rules of the tokenizer."""
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _looked_up(self, words: pa.Array, encode: Callable[[str], bytes]) -> tuple[np.ndarray, list[bytes]]:
        """The place of each word among the distinct ones, and the ids of those."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [*map(self.known.get, distinct)]
        for i, found in enumerate(ids):
            if found is None:
                ids[i] = self.known[distinct[i]] = encode(distinct[i])
        return coded.indices.to_numpy(), ids

    def _encode_part(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > self.most:
            self.known.clear()
        if any(map(SEPARATORS.search, texts)):
            words = pa.array([[w for w in SPACE.split(t) if w] for t in texts], pa.list_(pa.string()))
        else:
            words = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        ends = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        plain = pc.extract_regex(coded.dictionary, PLAIN)
        other = plain.is_null()
        letters, ids = self._looked_up(pc.utf8_lower(plain.field("letters").filter(plain.is_valid())), self._piece)
        marks, more = self._looked_up(plain.field("marks").filter(plain.is_valid()), self._piece)
        rest, others = self._looked_up(coded.dictionary.filter(other), self._word)
        # each distinct word is two entries of one table: letters and marks, or the whole word and nothing
        table = [*ids, *more, *others, b""]
        pair, other = np.full((len(other), 2), len(table) - 1), other.to_numpy(zero_copy_only=False)
        pair[~other, 0], pair[~other, 1], pair[other, 0] = letters, len(ids) + marks, len(ids) + len(more) + rest
        size = np.fromiter(map(len, table), np.int64, len(table)) // 4
        distinct = _gathered(np.frombuffer(b"".join(table), np.uint32), (np.cumsum(size) - size)[pair.ravel()], size[pair.ravel()])
        size, word = size[pair].sum(axis=1), coded.indices.to_numpy()
        stream = _gathered(distinct, (np.cumsum(size) - size)[word], size[word])
        at = np.append(0, np.cumsum(size[word]))[ends]
        return [stream[i:j] for i, j in zip(at, at[1:])]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of every whole text; none for a null or blank one."""
        held, size = [], 0
        for text in texts:
            text = text or ""
            if held and size + len(text) > PART_CHARACTERS:
                yield from self._encode_part(held)
                held, size = [], 0
            if len(text) > PART_CHARACTERS:
                yield np.concatenate([self._encode_part([part])[0] for part in _parts(text)])
            else:
                held.append(text)
                size += len(text)
        if held:
            yield from self._encode_part(held)

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all([text]))


def _parts(text: str) -> Iterator[str]:
    """A long text, cut at white space."""
    start = 0
    while start < len(text):
        gap = SPACE.search(text, start + PART_CHARACTERS)
        stop = gap.start() if gap else len(text)
        yield text[start:stop]
        start = stop + 1


def _gathered(table: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of a table, one after the other."""
    return table[np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)]


_encoders: dict[str, WordEncoder] = {}


def _encoder(description: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    if description not in _encoders:
        _encoders.clear()
        _encoders[description] = WordEncoder(description)
    return _encoders[description]


def pack(values: np.ndarray) -> bytes:
    """Integers under 2^32 in as few bits each as the largest one needs."""
    width = max(1, int(values.max(initial=0)).bit_length())
    bits = np.unpackbits(values.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width :]
    return struct.pack("<BQ", width, len(values)) + np.packbits(bits).tobytes()


def unpack(data: bytes) -> np.ndarray:
    width, count = struct.unpack_from("<BQ", data)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, 32 - width :] = np.unpackbits(np.frombuffer(data, np.uint8, offset=9), count=count * width).reshape(count, width)
    return np.packbits(bits).view(">u4").astype(np.int64)


def _replaced(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the pairs ``at`` ascending positions to replace, given their ranks, so that none overlap.

    A pair wins over its neighbours if it is more frequent. Along a run of one
    symbol, whose pairs are all equal, every other pair wins.
    """
    wins, touch = np.ones(len(at), bool), np.diff(at) == 1
    wins[1:] &= ~touch | (rank[1:] <= rank[:-1])
    wins[:-1] &= ~touch | (rank[:-1] <= rank[1:])
    goes_on = np.flatnonzero(touch & (rank[1:] == rank[:-1])) + 1
    if len(goes_on):
        begins = np.diff(goes_on, prepend=-1) > 1
        since = goes_on - goes_on[begins][np.cumsum(begins) - 1]
        wins[goes_on[since % 2 == 0]] = False
    return wins


def _frequent_pairs(symbols: np.ndarray, open_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that occur ``LEAST_USES`` times or more, most frequent first, the positions where they occur, and their ranks there.

    Only the positions ``open_at`` are counted; pairs elsewhere are known to be rare.
    """
    width, places = int(symbols.max()).bit_length(), len(symbols).bit_length()
    if 2 * width + places > 63:
        raise ValueError("token ids must stay under two million")
    placed = symbols[open_at]
    placed <<= width
    placed |= symbols[1:][open_at]
    placed <<= places
    placed |= open_at
    placed.sort()  # positions ride in the low bits, which is much faster than sorting indirectly
    pair = placed >> places
    first = np.flatnonzero(pair[1:] != pair[:-1]) + 1
    first = np.concatenate([[0], first, [len(pair)]])
    count = np.diff(first)
    frequent = np.flatnonzero(count >= LEAST_USES)
    order = frequent[np.argsort(-count[frequent], kind="stable")]
    rank_of = np.full(len(count), NEVER)
    rank_of[order] = np.arange(len(order), dtype=np.int32)
    rank = np.full(len(symbols) - 1, NEVER)
    rank[placed & ((1 << places) - 1)] = np.repeat(rank_of, count)
    at = np.flatnonzero(rank != NEVER)
    chosen = pair[first[order]]
    return np.column_stack([chosen >> width, chosen & ((1 << width) - 1)]), at, rank[at]


def _lengths(symbols: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    """Number of ids that each symbol expands to."""
    out = np.ones(symbols.shape, np.int64)
    made = symbols >= first_rule
    out[made] = lengths[symbols[made] - first_rule]
    return out


def compress(ids: np.ndarray) -> dict:
    """One segment: the shortened sequence, and the pair and expansion length behind every new symbol."""
    symbols = ids.astype(np.int64)
    first_rule = int(symbols.max(initial=0)) + 1
    rules, lengths = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    open_at = np.arange(len(symbols) - 1)
    while len(open_at):
        pairs, frequent, rank = _frequent_pairs(symbols, open_at)
        wins = _replaced(frequent, rank)
        at, rank = frequent[wins], rank[wins]
        useful = np.bincount(rank, minlength=len(pairs)) >= LEAST_USES
        at, rank = at[useful[rank]], rank[useful[rank]]
        if not len(at):
            break
        newest = first_rule + len(rules)
        name = np.cumsum(useful) - 1 + newest
        lengths = np.append(lengths, _lengths(pairs[useful], first_rule, lengths).sum(axis=1))
        rules = np.concatenate([rules, pairs[useful]])
        symbols[at] = name[rank]
        stays, still_open = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        stays[at + 1] = False
        still_open[frequent] = True
        before, symbols, still_open = len(symbols), symbols[stays], still_open[stays]
        still_open[:-1] |= symbols[1:] >= newest  # a new symbol makes a new pair with the one before it
        open_at = np.flatnonzero(still_open[:-1])
        if len(at) < LEAST_GAIN * before:
            break
    return {"n_ids": len(ids), "first_rule": first_rule, "symbols": pack(symbols), "rules": pack(rules.ravel()), "lengths": pack(lengths)}


def _expanded_rules(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind all new symbols, one after the other."""
    symbols = rules.ravel()
    while (made := symbols >= first_rule).any():
        last = np.cumsum(1 + made) - 1
        wider = np.empty(last[-1] + 1, np.int64)
        wider[last] = symbols
        wider[last[made] - 1], wider[last[made]] = rules[symbols[made] - first_rule].T
        symbols = wider
    return symbols


def expand(segment: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a segment, without expanding the symbols before or after."""
    stop = segment["n_ids"] if stop is None else min(stop, segment["n_ids"])
    if start >= stop:
        return np.zeros(0, "<u4")
    symbols, first_rule, lengths = unpack(segment["symbols"]), segment["first_rule"], unpack(segment["lengths"])
    size = _lengths(symbols, first_rule, lengths)
    ends = np.cumsum(size)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    symbols, size, skipped = symbols[low:high], size[low:high], int(ends[low] - size[low])
    made = symbols >= first_rule
    behind = _expanded_rules(unpack(segment["rules"]).reshape(-1, 2), first_rule)
    # each symbol's ids lie in one stretch of a table that holds the plain symbols first, then those behind the rules
    table = np.concatenate([symbols[~made], behind])
    begin = np.cumsum(~made) - 1
    begin[made] = len(table) - len(behind) + (np.cumsum(lengths) - lengths)[symbols[made] - first_rule]
    ids = _gathered(table, begin, size)
    return ids[start - skipped : stop - skipped].astype("<u4")


def _blocks(description, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Encodes the documents of a partition into blocks of whole documents, each of one segment unless a text is longer."""

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        encoder, before, held, documents = _encoder(description.value), 0, [], []

        def block() -> pd.DataFrame:
            ids = np.concatenate(held)
            segments = [compress(ids[i : i + SEGMENT_IDS]) for i in range(0, len(ids), SEGMENT_IDS)]
            row = (TaskContext.get().partitionId(), before, len(ids), documents, segments)
            return pd.DataFrame([row], columns=["shard", "before", "n_ids", "documents", "segments"])

        size = 0
        for frame in frames:
            for doc_id, ids in zip(frame["doc_id"], encoder.encode_all(frame["text"])):
                ids = np.append(ids, np.uint32(end_id))
                if held and size + len(ids) > SEGMENT_IDS:
                    yield block()
                    before, size, held, documents = before + size, 0, [], []
                held.append(ids)
                documents.append({"doc_id": None if doc_id is None else int(doc_id), "n_tokens": len(ids)})
                size += len(ids)
        if held:
            yield block()

    return encoded


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, text: str = "text") -> None:
    """Encode every text and write the ids to a new folder ``path``, in ascending order of doc_id.

    A null, empty or blank text has the end id alone. Null ids come first, and rows
    that share an id are separate documents in order of their texts. Texts of any
    length stay whole. Other columns play no part. ``vocabulary`` is the path of a
    word-end tokenizer description on the machine that plans the job; its content,
    about 2 MB, is broadcast.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as f:
        description = spark.sparkContext.broadcast(f.read())
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    exact = ordered.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would round large ids next to a null
    exact.mapInPandas(_blocks(description, end_id), BLOCK).write.parquet(path)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a folder with ``start``, the number of ids before each.

    Only the totals of the writing tasks, one row each, are summed in order.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("ahead"))
    return blocks.join(shards, "shard").withColumn("start", F.col("ahead") + F.col("before"))


def _documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start, documents, segments in zip(frame["start"], frame["documents"], frame["segments"]):
            ids = np.concatenate([expand(s) for s in segments])
            sizes = np.array([d["n_tokens"] for d in documents], np.int64)
            ends = np.cumsum(sizes)
            yield pd.DataFrame(
                {
                    "doc_id": pd.array([d["doc_id"] for d in documents], "Int64"),
                    "start": start + ends - sizes,
                    "n_tokens": sizes,
                    "ids": [ids[e - n : e].tobytes() for e, n in zip(ends, sizes)],
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: doc_id, start (ids before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id last.
    """
    ship_package(spark)
    blocks = _placed(spark, path).select("start", "documents", "segments")
    return blocks.mapInPandas(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids at positions ``start`` to ``stop`` - 1 of the whole corpus, in pieces: start, ids.

    Blocks outside the span aren't expanded, and of the others only the symbols inside it.
    """
    ship_package(spark)

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin, segments in zip(frame["start"], frame["segments"]):
                for segment in segments:
                    low = max(start - begin, 0)
                    if low < min(segment["n_ids"], stop - begin):
                        yield pd.DataFrame({"start": [begin + low], "ids": [expand(segment, low, stop - begin).tobytes()]})
                    begin += segment["n_ids"]

    touched = _placed(spark, path).filter((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
    return touched.select("start", "segments").mapInPandas(pieces, "start bigint, ids binary")


def token_files_job(spark: SparkSession, root: str, vocabulary: str | None = None, out: str | None = None) -> DataFrame:
    """Write the documents' ids as token files and return what the files hold: place, size and checksum per document."""
    path = f"{out or shared_scratch(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, root, "documents"), path, vocabulary or default_vocabulary())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
