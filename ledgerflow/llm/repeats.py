"""Finds every stretch of ``length`` units that occurs more than once in a corpus of texts.

Units are bytes or words. Equal texts are collapsed first. Each window of
``length`` units has an anchor, the run of ``gram`` units inside it with the
smallest hash, so equal windows have equal anchors, and neighbouring windows
mostly share one. Long texts are read in overlapping pieces. Only anchors that
occur twice are followed up: the segments around them meet in groups by anchor,
where ``decide`` compares their windows, and the verdicts go back to every text
that holds the segment.
Anchors are written once to the shared checkpoint folder. Later steps take all
columns of the distinct texts and so share one shuffle of them; equal segments are
combined before they are compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import BYTE_VALUES, joined, mix, run_hashes, slices, word_bounds
from ledgerflow.session import cut_lineage, shared_scratch, ship_package

#: Bits of a position in the combined key of hash and position; a piece has fewer units than that.
PLACE = np.int64((1 << 26) - 1)
#: Longer texts are read in pieces of about this many bytes.
PIECE_BYTES = 4 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Input bytes per comparison group on average; groups hold only the repeated part of them.
GROUP_BYTES = 4 << 20
RUNS = "key bigint, segment bigint, from int, to int, first_node bigint, first_at int"


@dataclass(frozen=True)
class Units:
    """Windows of ``length`` units, which are words or else bytes; anchors are runs of ``gram`` units."""

    words: bool
    length: int
    gram: int

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start, end and text index of every unit, offsets being those of ``joined``."""
        data, begins = joined(texts)
        if self.words:
            starts, ends = word_bounds(data)
            values = run_hashes(BYTE_VALUES[data], starts, ends)
        else:
            inside = np.ones(len(data), bool)
            inside[np.append(begins[1:], len(data)) - 1] = False
            starts = np.flatnonzero(inside)
            ends, values = starts + 1, BYTE_VALUES[data[starts]]
        return values, starts, ends, np.searchsorted(begins, starts, "right") - 1

    def pieces(self, data: bytes, size: int = PIECE_BYTES) -> Iterator[tuple[int, bytes]]:
        """A text in pieces that hold each of its windows once, with the place of each piece's first unit."""
        begin, place, most = 0, 0, size
        while len(data) - begin > most:
            end, starts = begin + most, np.arange(most)
            if self.words:
                gap = SPACE.search(data, end)
                end = gap.start() if gap else len(data)
                starts, _ = word_bounds(np.frombuffer(data, np.uint8, end - begin, begin))
            windows = len(starts) - self.length + 1
            if windows < 1:
                most *= 2
                continue
            yield place, data[begin:end]
            begin, place, most = begin + int(starts[windows]), place + windows, size
        yield place, data[begin:]

    def portions(self, texts: list[str]) -> Iterator[tuple[np.ndarray, int, list[bytes]]]:
        """Some texts at a time, or a piece of a long one: their rows, the place of the first unit, and their bytes."""
        for first, held in slices(texts):
            if len(held) == 1:
                for place, piece in self.pieces(held[0]):
                    yield np.array([first]), place, [piece]
            else:
                yield first + np.arange(len(held)), 0, held

    def segments(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Every segment's anchor, text, first and last window start, byte bounds in ``joined``, and if its anchor recurs in it.

        A segment is a run of windows with equal anchors. In repetitive text such a
        run can be long; it is cut after as many windows as can hold one same place.
        """
        values, starts, ends, text = self.read(texts)
        count = len(values) - self.length + 1
        if count <= 0:
            return tuple(np.zeros(0, np.int64) for _ in range(7))
        at = np.arange(len(values) - self.gram + 1)
        grams = run_hashes(values, at, at + self.gram).view(np.int64)
        windows = np.flatnonzero(text[:count] == text[self.length - 1 :])
        anchor = sliding_minimum((grams & ~PLACE) | at, self.length - self.gram + 1)[windows] & PLACE
        moved = np.append(True, anchor[1:] != anchor[:-1])[: len(windows)]
        key, of = grams[anchor], text[windows]
        change = np.append(True, (key[1:] != key[:-1]) | (of[1:] != of[:-1]))[: len(windows)]
        since = np.arange(len(windows)) - np.maximum.accumulate(np.where(change, np.arange(len(windows)), 0))
        first = np.flatnonzero(since % (self.length - self.gram + 1) == 0)
        last = np.append(first[1:], len(windows))[: len(first)] - 1
        moves = np.cumsum(moved)
        low, high = windows[first], windows[last]
        origin = np.searchsorted(text, np.arange(len(texts)))[text[low]]
        return (
            key[first], text[low], low - origin, high - origin, starts[low], ends[high + self.length - 1], moves[last] > moves[first]
        )


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive values, from running minima of fixed blocks in both directions."""
    blocks = np.full((-(-len(x) // width) * width), np.iinfo(x.dtype).max, x.dtype)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(x) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _anchors(units: Units) -> Callable:
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nodes = frame["node"].to_numpy()
            for rows, _, texts in units.portions(frame["text"].tolist()):
                key, text, *_, recurs = units.segments(texts)
                # an anchor that recurs inside its segment counts as repeated
                twice = np.repeat(np.arange(len(key)), 1 + recurs.astype(int))
                yield pd.DataFrame({"key": key[twice], "node": nodes[rows[text[twice]]]})

    return find


def _tagged(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One value for each pair of anchor and text."""
    return mix(key.view(np.uint64) + mix(text.astype(np.uint64) + np.uint64(1)))


def _segments(units: Units) -> Callable:
    """Segments whose anchor is among the repeated anchors of their text."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows, place, texts in units.portions(frame["text"].tolist()):
                key, text, low, _, start, end, _ = units.segments(texts)
                keys_of = frame["keys"].iloc[rows]
                sizes = keys_of.map(len).to_numpy()
                wanted = np.concatenate([np.asarray(k, np.int64) for k in keys_of])
                # a chance hit would only bring in a segment that the comparison then finds unrepeated
                at = np.flatnonzero(np.isin(_tagged(key, text), _tagged(wanted, np.repeat(np.arange(len(texts)), sizes))))
                data = joined(texts)[0]
                whole, row = data.tobytes(), rows[text[at]]
                yield pd.DataFrame({
                    "key": key[at],
                    "segment": run_hashes(BYTE_VALUES[data], start[at], end[at]).view(np.int64),
                    "node": frame["node"].to_numpy()[row],
                    "doc": frame["doc"].to_numpy()[row],
                    "at": place + low[at],
                    "content": [whole[s:e] for s, e in zip(start[at].tolist(), end[at].tolist())],
                })

    return cut


def repeated_spans(bodies: DataFrame, units: Units, decide: Callable, total_bytes: int) -> DataFrame:
    """Per text the array ``spans`` of units to remove, as (from, to) with exclusive ends, overlaps included.

    ``bodies`` are the distinct texts of ``bodies_of``. ``decide(group, units)`` gets the distinct segments of whole anchor
    groups (key, segment, content, copies, doc, node, at, the last three being the
    first occurrence) and returns runs of repeated windows in the form of
    ``RUNS``. A run with ``first_node`` spares the occurrence that starts there.
    """
    ship_package(bodies.sparkSession)
    spark, path = bodies.sparkSession, f"{shared_scratch(bodies.sparkSession, 'anchors')}/rows"
    bodies.mapInPandas(_anchors(units), "key bigint, node bigint").write.parquet(path)
    anchors = spark.read.parquet(path)
    # read from a table, the repeated anchors join by a plain shuffle, of which Spark splits the very frequent ones
    twice = cut_lineage(anchors.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"))
    followed = anchors.join(twice, "key").groupBy("node").agg(F.collect_set("key").alias("keys"))
    segments = bodies.join(followed, "node").mapInPandas(
        _segments(units), "key bigint, segment bigint, node bigint, doc bigint, at int, content binary"
    )
    groups = max(1, math.ceil(total_bytes / GROUP_BYTES))
    distinct = (
        segments.groupBy("key", "segment")
        .agg(F.first("content").alias("content"), F.count("*").alias("copies"), F.min(F.struct("doc", "node", "at")).alias("first"))
        .select("key", "segment", "content", "copies", "first.*", F.pmod("key", F.lit(groups)).alias("part"))
    )
    runs = distinct.groupBy("part").applyInPandas(_decider(decide, units), RUNS)
    own = (F.col("node") == F.col("first_node")) & (F.col("at") + F.col("from") == F.col("first_at"))
    return (
        segments.select("key", "segment", "node", "at")
        .join(runs, ["key", "segment"])
        .filter(~F.coalesce(own, F.lit(False)))
        .groupBy("node")
        .agg(F.collect_list(F.struct(
            (F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to") - 1 + units.length).alias("to")
        )).alias("spans"))
    )


def _decider(decide: Callable, units: Units) -> Callable:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        return decide(group, units)

    return run


def covered(spans, count: int) -> np.ndarray:
    """Which of ``count`` units lie in a span."""
    steps = np.zeros(count + 1, np.int64)
    if spans is not None and len(spans):
        np.add.at(steps, [s["from"] for s in spans], 1)
        np.add.at(steps, [s["to"] for s in spans], -1)
    return np.cumsum(steps)[:count] > 0


def runs_of(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of set flags, a set break starting a new run."""
    starts = np.flatnonzero(flags & (breaks | ~np.append(False, flags[:-1])))
    ends = np.flatnonzero(flags & (np.append(breaks[1:], True) | ~np.append(flags[1:], False))) + 1
    return starts, ends


def bodies_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """Distinct texts by 64-bit hash: node, text, copies, and doc, the smallest doc_id, null ids coming last."""
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1))
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.xxhash64(body).alias("node"), body.alias("text"), place.alias("doc")).groupBy("node").agg(
        F.first("text").alias("text"), F.min("doc").alias("doc"), F.count("*").alias("copies")
    )


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
