"""Removes word passages that already occurred, found with partitioned suffix trees.

Suffixes that could share a deep path are dealt to memory-sized groups. Each
group grows its suffix tree from the root, one word a level, and drops a branch
as soon as a single suffix is left on it. What remains at the depth of a window
are the deep internal nodes: the repeated passages, each with all its places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import word_bounds
from ledgerflow.llm.repeats import Units, bodies_of, covered, repeated_spans, runs_of, text_bytes
from ledgerflow.sources.tables import read_table

WINDOW = Units(words=True, length=20, gram=8)


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``depth`` words with another, and the tree node each is under."""
    node = np.zeros(len(suffixes), np.int64)
    _, symbols = np.unique(words, return_inverse=True)
    for level in range(depth):
        branch = node * (int(symbols.max(initial=0)) + 1) + symbols[suffixes + level]
        _, node, size = np.unique(branch, return_inverse=True, return_counts=True)
        inner = size[node] > 1
        suffixes, node = suffixes[inner], node[inner]
        if not len(suffixes):
            break
    return suffixes, node


def first_places(group: pd.DataFrame, units: Units) -> pd.DataFrame:
    """Runs of repeated windows in each distinct segment, sparing those that occur first in its first copy."""
    values, _, _, text = units.read(group["content"].tolist())
    origin = np.searchsorted(text, np.arange(len(group)))
    inside = np.flatnonzero(text[: max(0, len(values) - units.length + 1)] == text[units.length - 1 :])
    # a segment with copies stands twice in the tree, so its own windows count as repeated
    copied = group["copies"].to_numpy() > 1
    suffixes, node = deep_nodes(values, np.concatenate([inside, inside[copied[text[inside]]]]), units.length)
    if not len(suffixes):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("key", "segment", "from", "to", "first_node", "first_at")})
    segment, offset = text[suffixes], suffixes - origin[text[suffixes]]
    doc, home, at = (group[c].to_numpy()[segment] for c in ("doc", "node", "at"))
    order = np.lexsort((at + offset, home, doc, node))
    repeated, leads = np.zeros(len(values), bool), np.zeros(len(values), bool)
    repeated[suffixes] = True
    leads[suffixes[order[np.unique(node[order], return_index=True)[1]]]] = True
    starts, ends = runs_of(repeated, np.append(True, (leads[1:] != leads[:-1]) | (text[1:] != text[:-1])))
    of, begin = text[starts], starts - origin[text[starts]]
    return pd.DataFrame({
        "key": group["key"].to_numpy()[of], "segment": group["segment"].to_numpy()[of], "from": begin, "to": ends - origin[of],
        "first_node": group["node"].to_numpy()[of],
        # no place is -1, so only the first of equal windows is spared
        "first_at": np.where(leads[starts], group["at"].to_numpy()[of] + begin, -1),
    })


def _keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for text, spans in zip(frame["text"], frame["spans"]):
            data = text.encode("utf-8", "surrogatepass")
            starts, ends = word_bounds(np.frombuffer(data, np.uint8))
            gone = covered(spans, len(starts))
            kept = b" ".join([data[s:e] for s, e in zip(starts[~gone].tolist(), ends[~gone].tolist())])
            out.append((len(starts), int(gone.sum()), kept))
        made = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
        yield pd.concat([frame[["node", "doc"]].reset_index(drop=True), made], axis=1)


def drop_repeated_passages(docs: DataFrame, text: str = "text", shape: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Per row: doc_id, n_words, n_removed and ``kept``, the UTF-8 bytes of the words that stay, joined by spaces.

    A word goes if a window of 20 words around it also starts earlier: in a
    document of smaller id, or further up in the same one. Rows with the same id
    and text are one document; null ids come last; texts that share an id are
    ordered by their hash. Null texts have no words. ``shape`` turns ``kept`` into
    what is wanted of it, say a digest, before it is sent to the rows.
    """
    bodies = bodies_of(docs, text)
    spans = repeated_spans(bodies, WINDOW, first_places, text_bytes(docs, text))
    kept = bodies.join(spans, "node", "left").mapInPandas(
        _keep, "node bigint, doc bigint, n_words bigint, n_removed bigint, kept binary"
    ).withColumn("kept", shape(F.col("kept")))
    rows = docs.select("doc_id", F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("node"))
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1))
    later = (place != F.col("doc")) & (F.col("n_words") >= WINDOW.length)
    return rows.join(kept, "node").select(
        "doc_id", "n_words",
        F.when(later, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(later, shape(F.lit(b""))).otherwise(F.col("kept")).alias("kept"),
    )


def drop_repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document, and a digest of those that stay."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, shape=lambda kept: F.sha2(kept, 256)).withColumnRenamed("kept", "kept_sha256")
