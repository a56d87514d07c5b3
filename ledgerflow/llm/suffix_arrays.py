"""Removes repeated byte strings, found with suffix arrays built by a difference cover.

Segments that could share a long string are dealt to memory-sized groups, and
each group sorts its suffixes: the triples at places 1 and 2 modulo 3 are sorted
and named, the string of names is sorted by recursion, the remaining suffixes are
merged in by their first byte and the rank that follows, and neighbours in the
order are compared over the length of a window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.repeats import Units, bodies_of, covered, repeated_spans, runs_of, text_bytes
from ledgerflow.sources.tables import read_table

WINDOW = Units(words=False, length=200, gram=40)


def _packed(columns: list[np.ndarray]) -> np.ndarray | None:
    """Columns of non-negative integers as one number a row in the same order, or None if they don't fit."""
    spans = [int(c.max(initial=0)) + 1 for c in columns]
    if math.prod(spans) >= 1 << 62:
        return None
    key = columns[0].astype(np.int64)
    for column, span in zip(columns[1:], spans[1:]):
        key = key * span + column
    return key


def _sorted(columns: list[np.ndarray], kind: str | None = None) -> np.ndarray:
    """Order of rows by their columns."""
    key = _packed(columns)
    return np.lexsort(columns[::-1]) if key is None else np.argsort(key, kind=kind)


def _names(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Order of rows by their columns, each row's rank from 1 with ties equal, and the number of ranks."""
    key = _packed(list(columns))
    order = np.lexsort(columns[::-1]) if key is None else np.argsort(key)
    new = np.zeros(len(order), bool)
    for column in columns if key is None else (key,):
        in_order = column[order]
        new[1:] |= in_order[1:] != in_order[:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new) + 1
    return order, rank, int(new.sum()) + 1


def suffix_array(x: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``x`` (positive integers) in lexicographic order."""
    n = len(x)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: x[i:].tolist()), np.int64)
    padded = np.concatenate([x, np.zeros(4, x.dtype)])
    # one place past the end closes the first half of the names when it would not end in a zero
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    order, name, distinct = _names(padded[sample], padded[sample + 1], padded[sample + 2])
    if distinct < len(sample):
        order = suffix_array(name)
    sampled = sample[order]
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)
    rest = rest[_sorted([padded[rest], rank[rest + 1]])]
    by_one, by_two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    pairs = _before([padded[by_one], rank[by_one + 1]], [padded[rest], rank[rest + 1]])
    triples = _before(
        [padded[by_two], padded[by_two + 1], rank[by_two + 2]], [padded[rest], padded[rest + 1], rank[rest + 2]]
    )
    merged = np.empty(n, np.int64)
    places = np.arange(len(rest)) + pairs + triples
    free = np.ones(n, bool)
    free[places] = False
    merged[places], merged[free] = rest, sampled
    return merged


def _before(sample: list[np.ndarray], rest: list[np.ndarray]) -> np.ndarray:
    """How many sorted ``sample`` rows come before each sorted ``rest`` row; no row is in both."""
    size = len(sample[0])
    both = [np.concatenate(columns) for columns in zip(sample, rest)]
    order = _sorted(both, "stable")  # merges the two sorted runs
    return np.cumsum(order < size)[order >= size]


def equal_neighbours(data: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each start in ``order`` begins the same ``length`` bytes as the next one, eight bytes at a time."""
    width = next(w for w in (8, 4, 2, 1) if w <= length)
    blocks = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    at = np.arange(len(order) - 1)
    for step in (*range(0, length - width, width), length - width):
        at = at[blocks[order[at] + step] == blocks[order[at + 1] + step]]
    same = np.zeros(max(0, len(order) - 1), bool)
    same[at] = True
    return same


def repeated_windows(group: pd.DataFrame, units: Units) -> pd.DataFrame:
    """Runs of windows in each distinct segment that occur elsewhere too.

    Equal windows have equal anchors. So where all segments of an anchor have
    copies, every window repeats, and only the other anchors' segments are sorted.
    """
    unsettled = (group["copies"].groupby(group["key"]).transform("min") == 1).to_numpy()
    settled, group = group[~unsettled], group[unsettled]
    whole = settled["content"].map(len).to_numpy(np.int64) - units.length + 1
    found = [_runs(settled, np.arange(len(settled)), np.zeros(len(settled), np.int64), whole)]
    if len(group):
        found.append(_compared(group, units))
    return pd.concat(found)


def _runs(group: pd.DataFrame, of: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({
        "key": group["key"].to_numpy()[of], "segment": group["segment"].to_numpy()[of], "from": start, "to": end,
        "first_node": pd.array([None] * len(of), "Int64"), "first_at": pd.array([None] * len(of), "Int32"),
    })


def _compared(group: pd.DataFrame, units: Units) -> pd.DataFrame:
    texts = group["content"].tolist()
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    data = b"\0".join(texts) + b"\0"
    # bytes count from 2, so the 1 between segments is in no window
    x = np.frombuffer(data, np.uint8).astype(np.int64) + 2
    x[begins + sizes] = 1
    segment = np.repeat(np.arange(len(texts)), sizes + 1)
    offset = np.arange(len(x)) - begins[segment]
    fits = offset + units.length <= sizes[segment]
    order = suffix_array(x)
    order = order[fits[order]]
    same = equal_neighbours(data, order, units.length)
    flags = (group["copies"].to_numpy() > 1)[segment] & fits
    flags[order[1:][same]] = flags[order[:-1][same]] = True
    starts, ends = runs_of(flags, offset == 0)
    return _runs(group, segment[starts], offset[starts], offset[starts] + ends - starts)


def _keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for text, spans, copies in zip(frame["text"], frame["spans"], frame["copies"]):
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            everything = copies > 1 and len(data) >= WINDOW.length
            gone = np.ones(len(data), bool) if everything else covered(spans, len(data))
            runs = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
            out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        made = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        yield pd.concat([frame[["node"]].reset_index(drop=True), made], axis=1)


def drop_repeated_bytes(docs: DataFrame, text: str = "text", shape: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (runs removed) and ``kept``, the bytes that stay.

    A byte goes if a string of 200 bytes around it also starts anywhere else, in
    any row or further along in the same text. Repeated rows are copies of each
    other. Null texts have no bytes. ``shape`` turns ``kept`` into what is wanted
    of it, say a digest, before it is sent to the rows.
    """
    bodies = bodies_of(docs, text)
    spans = repeated_spans(bodies, WINDOW, repeated_windows, text_bytes(docs, text))
    kept = bodies.join(spans, "node", "left").mapInPandas(
        _keep, "node bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    ).withColumn("kept", shape(F.col("kept")))
    rows = docs.select("doc_id", F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("node"))
    return rows.join(kept, "node").drop("node")


def drop_repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document, and a digest of those that stay."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_bytes(docs, shape=lambda kept: F.sha2(kept, 256)).withColumnRenamed("kept", "kept_sha256")
