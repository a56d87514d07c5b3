"""Draws the documents that resemble a target text collection most, by importance.

A text's features are its runs of one to three words, counted in hashed buckets.
A bucket's gain is the log ratio of its share in the target to its share in the
corpus; a document's weight is the sum over its features. Gumbel noise that
depends on the document alone turns the highest scores into a random draw
without replacement, with chances that follow the weights.

A task joins the texts of a batch with line feeds, which no word holds. One pass of
a regular expression finds all words, and their places among the documents' offsets
tell which runs of words would cross from one document into the next.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.ids import assign_ids
from ledgerflow.session import cut_lineage, ship_package
from ledgerflow.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
#: Documents with fewer words can't be drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
BATCH_BYTES = 1 << 20
#: Digits, lower-case letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
FOLLOWING = re.compile(rb"(?:[^0-9a-z\x80-\xff]*[0-9a-z\x80-\xff]+){0,%d}" % (LONGEST_RUN - 1))
MEASURED = "n_words bigint, n_features bigint, weight bigint"


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes, int]]:
    """Texts in order as (place of the text, bytes, number of own bytes).

    A very long text comes in pieces cut between words. The words that follow a
    piece are appended to complete its last runs, but aren't its own.
    """
    for place, text in enumerate(texts):
        data, start = (text or "").encode("utf-8", "surrogatepass").lower(), 0
        while start < len(data):
            gap = GAP.search(data, start + BATCH_BYTES)
            stop = gap.start() if gap else len(data)
            yield place, data[start : FOLLOWING.match(data, stop).end()], stop - start
            start = stop


def _batches(texts: list[str | None]) -> Iterator[list[tuple[int, bytes, int]]]:
    held, size = [], 0
    for piece in _pieces(texts):
        if held and size + len(piece[1]) > BATCH_BYTES:
            yield held
            held, size = [], 0
        held.append(piece)
        size += len(piece[1])
    if held:
        yield held


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each batch of texts: the place of every word's text, and for each run length every run's text and bucket."""
    for batch in _batches(texts):
        place, data, own = zip(*batch)
        offsets = np.cumsum([0] + [len(d) + 1 for d in data])[:-1]
        found = list(WORD.finditer(b"\n".join(data)))
        starts = np.fromiter((m.start() for m in found), np.int64, len(found))
        piece = np.searchsorted(offsets, starts, "right") - 1
        inside, text = starts < (offsets + own)[piece], np.array(place)[piece]
        runs, spaced = [], [b" " + m[0] for m in found]
        sums = np.fromiter((crc32(m[0]) for m in found), np.int64, len(found))
        for length in range(1, LONGEST_RUN + 1):
            if length > 1:  # a run's checksum continues that of the run without its last word
                longer = map(crc32, islice(spaced, length - 1, None), sums.tolist())
                sums = np.fromiter(longer, np.int64, max(0, len(found) - length + 1))
            first = np.arange(len(sums))
            whole = first[inside[first] & (piece[first] == piece[first + length - 1])]
            runs.append((text[whole], sums[whole] % BUCKETS))
        yield text[inside], runs


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS, np.int64)
    for frame in frames:
        for _, runs in features(frame["text"].tolist()):
            for _, bucket in runs:
                total += np.bincount(bucket, minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Features per bucket over all texts; ``BUCKETS`` numbers, however many documents there are."""
    counts = docs.select(F.col(text).alias("text")).mapInPandas(_counted, "bucket int, n bigint")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed shares, rounded down."""
    all_target, all_corpus = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    ratios = ((t + 1) * all_corpus / ((c + 1) * all_target) for t, c in zip(target.tolist(), corpus.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _measure(gain) -> Callable[[pd.Series], pd.DataFrame]:
    def measure(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((3, len(texts)), np.int64)
        for words, runs in features(texts.tolist()):
            out[0] += np.bincount(words, minlength=len(texts))
            for text, bucket in runs:
                out[1] += np.bincount(text, minlength=len(texts))
                out[2] += np.bincount(text, gain.value[bucket], len(texts)).astype(np.int64)
        return pd.DataFrame(dict(zip(("n_words", "n_features", "weight"), out)))

    return measure


def _noise(seed: int) -> Column:
    """Thousandfold Gumbel noise of a document, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, text: str = "text") -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank; rank is null unless it is drawn.

    ``target`` holds texts in column ``text``. Of the documents with at least
    ``LEAST_WORDS`` words, ``percent`` in a hundred are drawn, highest scores
    first and smaller ids first among equal scores. Null, empty and blank texts
    have no features and weight 0. Rows that repeat an id are ranked one by one.
    Texts of any length count whole. An empty target or corpus is smoothed like
    any other. Further columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    gain = spark.sparkContext.broadcast(gains(bucket_counts(target), bucket_counts(docs, text)))
    measure = F.pandas_udf(_measure(gain), MEASURED)
    measured = docs.select("doc_id", measure(text).alias("found")).select("doc_id", "found.*")
    scored = cut_lineage(measured.withColumn("score", F.col("weight") + _noise(seed)))
    able = F.col("n_words") >= LEAST_WORDS
    drawn = scored.filter(able).count() * percent // 100
    order = [F.desc(able), F.desc("score"), F.asc("doc_id")]
    rank = F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    return assign_ids(scored, order, column="place").select("doc_id", "n_features", "weight", "score", rank)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, text: str = "text") -> DataFrame:
    """The drawn rows of ``docs``, columns unchanged; rows that share an id are drawn together."""
    drawn = rank_documents(docs, target, percent, seed, text).filter("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")


def resample_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank the documents by likeness to the benchmark texts and draw one in twenty."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
