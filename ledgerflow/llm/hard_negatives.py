"""Hard negatives: vectors of another label that come close to an anchor's positives.

Inner products are computed from tables instead of by multiplication (the method
of Four Russians). The components of a candidate are cut into bit planes, and the
bits of eight neighbouring components are packed into one byte. For each such
group of eight, an anchor has a table with the sum of every subset of its own eight
components. A candidate's bytes look up those sums, and shifting and adding the
planes gives the exact product.

Candidates are packed once into shards of bounded size, about a tenth of a byte a
bit. Anchors travel to every shard and pass through it as a stream, so memory
depends neither on the number of anchors nor on that of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.topk import top_n_per_group
from ledgerflow.session import cut_lineage, ship_package

SHARD_ROWS, LEAST_SHARD_ROWS = 1 << 17, 1 << 11
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 64, 1 << 13
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive's score.
LOW, HIGH = 50, 95
LOWEST, HIGHEST = -(1 << 62), 1 << 62

SHARD = "width int, shard int, least bigint, planes int, ids binary, labels binary, codes binary"
FOUND = "anchor_id bigint, asked_id bigint, vec_id bigint, score bigint"


def pack_shard(frame: pd.DataFrame) -> pd.DataFrame:
    """The vectors of a shard in order of their ids, as one row of packed bit planes."""
    frame = frame.sort_values("vec_id")
    vectors = np.stack(frame["vector"].to_numpy()).astype(np.int64)
    least = int(vectors.min(initial=0))
    raised = vectors - least
    planes = max(1, int(raised.max(initial=0)).bit_length())
    codes = [np.packbits((raised >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(planes)]
    row = {
        "width": frame["width"].iat[0], "shard": frame["shard"].iat[0], "least": least, "planes": planes,
        "ids": frame["vec_id"].to_numpy(np.int64).tobytes(), "labels": frame["label"].to_numpy(np.int64).tobytes(),
        "codes": np.stack(codes).tobytes(),
    }
    return pd.DataFrame([row])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components and each byte, the sum of the components whose bits are set, per anchor."""
    count, width = anchors.shape
    groups = -(-width // 8)
    parts = np.zeros((groups, 8, count), anchors.dtype)
    parts.reshape(groups * 8, count)[:width] = anchors.T
    sums = np.zeros((groups, 256, count), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums


class Shard:
    """Packed candidates that anchors can be scored against."""

    def __init__(self, row):
        self.ids, self.labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
        self.least, self.planes = int(row.least), int(row.planes)
        self.codes = np.frombuffer(row.codes, np.uint8).reshape(self.planes, -1, len(self.ids))

    def scores(self, sums: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Sum over the planes for candidates ``start`` to ``stop``, highest plane first; one column per anchor."""
        total = np.zeros((stop - start, sums.shape[2]), sums.dtype)
        for plane in self.codes[::-1, :, start:stop]:
            total <<= 1
            for table, code in zip(sums, plane):
                total += table.take(code, axis=0)
        return total

    def answer(self, asks: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
        """The ``k`` best candidates within the score bounds of every ask: anchor_id, asked_id, vec_id, score.

        Candidates come in order of their ids in slices that grow from small ones,
        so after the first few only those that beat an ask's current k-th score are kept.
        """
        vectors = np.stack(asks["vector"].to_numpy()).astype(np.int64)
        most = int(np.abs(vectors).sum(axis=1).max()) << self.planes
        sums = subset_sums(vectors.astype(np.int32 if most < 1 << 30 else np.int64))
        shift = self.least * vectors.sum(axis=1)
        anchor = np.repeat(np.arange(len(asks)), asks["asked"].map(len))
        wanted, low, high = np.array([list(a.values()) for asked in asks["asked"] for a in asked], np.int64).T
        own, label = asks["anchor_id"].to_numpy(np.int64), asks["label"].to_numpy(np.int64)
        floor, held = low - 1, np.empty((0, 3), np.int64)  # place of the ask, score, id
        start, size = 0, 256
        while start < len(self.ids):
            stop = min(start + size, len(self.ids))
            score = self.scores(sums, start, stop) + shift
            fits = (self.labels[start:stop, None] == label) == same_label
            fits &= self.ids[start:stop, None] != own
            at, ask = np.nonzero(fits[:, anchor] & (score[:, anchor] > floor) & (score[:, anchor] <= high))
            held = np.concatenate([held, np.column_stack([ask, score[at, anchor[ask]], self.ids[start + at]])])
            held = held[np.lexsort((held[:, 2], -held[:, 1], held[:, 0]))]
            rank = np.arange(len(held)) - np.searchsorted(held[:, 0], held[:, 0])
            full = held[rank == k - 1]
            floor[full[:, 0]] = full[:, 1]
            held, start, size = held[rank < k], stop, min(size * 2, ROWS_AT_ONCE)
        return pd.DataFrame(
            {"anchor_id": own[anchor[held[:, 0]]], "asked_id": wanted[held[:, 0]], "vec_id": held[:, 2], "score": held[:, 1]}
        )


def _visitor(same_label: bool, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Answers the asks of a partition, where every shard comes before those that visit it."""

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = None
        for frame in frames:
            for _, part in frame.groupby(["width", "shard"], sort=False):
                if part["codes"].iat[0] is not None:
                    shard, part = Shard(part.iloc[0]), part.iloc[1:]
                for first in range(0, len(part), ANCHORS_AT_ONCE):
                    yield shard.answer(part.iloc[first : first + ANCHORS_AT_ONCE], same_label, k)

    return visit


def _ask(shards: DataFrame, count: int, asks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best candidates for every ask over all shards, ties to the smaller id."""
    none = F.lit(0).cast("bigint")  # instead of nulls, next to which pandas would round large ids
    spread = asks.join(shards.groupBy("width").agg(F.collect_set("shard").alias("all")), "width")
    visits = spread.withColumns({"shard": F.explode("all"), "least": none, "planes": F.lit(0)}).drop("all")
    both = shards.withColumns({"anchor_id": none, "label": none}).unionByName(visits, allowMissingColumns=True)
    dealt = both.repartitionById(count, F.col("shard")).sortWithinPartitions("width", "shard", F.col("codes").isNull())
    found = dealt.mapInPandas(_visitor(same_label, k), FOUND)
    return top_n_per_group(found, ["anchor_id", "asked_id"], [F.desc("score"), F.asc("vec_id")], k)


def _percent_of(score: str, percent: int, up: bool) -> Column:
    """That share of a whole score, rounded up or down to a whole one."""
    exact = F.col(score).cast("decimal(20,0)") * percent / 100
    return (F.ceil(exact) if up else F.floor(exact)).cast("bigint")


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH
) -> DataFrame:
    """Hard negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has columns vec_id, label and vector (array<bigint>), and scores
    are inner products that must fit 62 bits. An anchor's positives are the best
    ``positives`` other rows of its label. For each, the best ``negatives`` rows of
    other labels count that score from ``low`` to ``high`` percent of it. Ties go to
    the smaller id. Rows with a null id, label or vector take no part, nor do empty
    vectors, and vectors only meet vectors of their own length. Rows that repeat an
    id count once, as the smallest by label and vector. Further columns play no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    one = F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("row")
    present = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
    rows = cut_lineage(present.groupBy("vec_id").agg(one).select("vec_id", "row.*", F.size("row.vector").alias("width")))
    total = rows.count()
    count = max(1, math.ceil(total / SHARD_ROWS), min(2 * spark.sparkContext.defaultParallelism, total // LEAST_SHARD_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    shards = cut_lineage(dealt.groupBy("width", "shard").applyInPandas(pack_shard, SHARD))
    anchors = rows.filter(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector", "width")

    def bounds(asked: Column | str, lowest: Column, highest: Column) -> Column:
        return F.struct(F.col(asked).alias("asked_id"), lowest.alias("low"), highest.alias("high"))

    anyhow = bounds("anchor_id", F.lit(LOWEST), F.lit(HIGHEST))
    best = _ask(shards, count, anchors.withColumn("asked", F.array(anyhow)), True, positives)
    best = cut_lineage(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    near = bounds("positive_id", _percent_of("positive_score", low, True), _percent_of("positive_score", high, False))
    asked = best.groupBy("anchor_id").agg(F.collect_list(near).alias("asked"))
    found = _ask(shards, count, anchors.join(asked, "anchor_id"), False, negatives)
    named = found.select(
        "anchor_id", F.col("asked_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return named.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mine_embeddings(table: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with components in steps of 1/256.

    ``table`` has columns vec_id, embedding and label. Embeddings with a null or
    non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return mine(table.filter(finite).select("vec_id", "label", steps.alias("vector")), F.col("vec_id") % 50 == 0)
