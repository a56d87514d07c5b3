"""Exact top-k search by inner product over k-d trees, one per shard of vectors.

A shard's tree splits at medians of its widest component and keeps the tight
bounding box of every node, which bounds the score that a query can reach there.
A block of queries walks the tree best bound first and skips nodes that can't
reach its current k-th scores. Every query searches one shard first; its k-th
score from there is passed on to all other shards.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage, ship_package
from ledgerflow.sources.tables import read_table

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 16_384, 4_096, 512
FOUND = "query_id bigint, vec_id bigint, score bigint"


class Tree:
    """Nodes as (rows, low corner, high corner, children); rows only in leaves."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.nodes = vectors, []
        self._grow(np.arange(len(vectors)))
        self.low = np.array([n[1] for n in self.nodes])
        self.high = np.array([n[2] for n in self.nodes])

    def _grow(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        low, high, at = own.min(axis=0), own.max(axis=0), len(self.nodes)
        self.nodes.append((rows, low, high, ()))
        if len(rows) > LEAF_ROWS and (high > low).any():
            axis = int((high - low).argmax())
            order = np.argpartition(own[:, axis], len(rows) // 2)
            halves = rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]
            self.nodes[at] = (None, low, high, tuple(self._grow(h) for h in halves))
        return at


def search_tree(tree: Tree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of the shard for each query, leaving out its own id and scores under ``floor``."""
    reach = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    kth = floor.copy()
    held = np.empty((0, 3), np.int64)  # place of the query, score, id
    heap = [(-reach[:, 0].max(initial=0), 0)]
    while heap:
        _, node = heapq.heappop(heap)
        rows, _, _, children = tree.nodes[node]
        active = np.flatnonzero(reach[:, node] >= kth)
        if not len(active):
            continue
        for child in children:
            heapq.heappush(heap, (-reach[active, child].max(), child))
        if rows is None:
            continue
        scores = queries[active] @ tree.vectors[rows].T
        q, v = np.nonzero((scores >= kth[active, None]) & (ids[rows][None, :] != query_ids[active, None]))
        found = np.column_stack([active[q], scores[q, v].astype(np.int64), ids[rows[v]]])
        held = np.concatenate([held, found])
        held = held[np.lexsort((held[:, 2], -held[:, 1], held[:, 0]))]
        first = np.searchsorted(held[:, 0], held[:, 0])
        rank = np.arange(len(held)) - first
        full = held[rank == k - 1]
        kth[full[:, 0]] = np.maximum(kth[full[:, 0]], full[:, 1])
        held = held[rank < k]
    return pd.DataFrame({"query_id": query_ids[held[:, 0]], "vec_id": held[:, 2], "score": held[:, 1]})


def _search_group(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    if vectors.empty or queries.empty:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})
    v, q = (np.stack(f.to_numpy()).astype(np.int64) for f in (vectors["vector"], queries["q_vector"]))
    most = int(np.abs(v).max(initial=0)) * int(np.abs(q).max(initial=0)) * max(1, v.shape[1])
    kind = np.float64 if most < 1 << 53 else np.int64  # products and sums of integers are exact in doubles below 2^53
    floor = queries["q_floor"].fillna(-(2.0**62)).to_numpy().astype(kind)
    ids, query_ids = vectors["vec_id"].to_numpy(np.int64), queries["q_vec_id"].to_numpy(np.int64)
    return search_tree(Tree(v.astype(kind)), ids, q.astype(kind), query_ids, floor, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query among all other rows: query_id, rank, vec_id, score.

    ``vectors`` has columns vec_id and vector (array<bigint>). Ties go to the
    smaller id. Rows with a null id or vector take no part, and vectors only meet
    vectors of their own length. Rows that repeat an id are separate candidates.
    Shards and query blocks have a bounded number of rows, so memory doesn't grow
    with the data; the work is queries times vectors less what the boxes exclude.
    """
    ship_package(vectors.sparkSession)
    rows = cut_lineage(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .select("vec_id", "vector", is_query.alias("is_query"), F.size("vector").alias("width"))
    )
    count, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, math.ceil(count / SHARD_ROWS)), max(1, math.ceil(asked / QUERY_ROWS))
    home = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int")
    queries = rows.filter("is_query").dropDuplicates(["vec_id", "vector"]).select(
        "vec_id", "vector", "width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), home.alias("home")
    )
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    dealt = rows.select("vec_id", "vector", "width", home.alias("shard"), every_block)
    keys = ["width", "shard", "block"]

    def visit(asking: DataFrame) -> DataFrame:
        asking = asking.select(*[F.col(c).alias(f"q_{c}") for c in ("vec_id", "vector", "floor", *keys)])
        return dealt.groupBy(*keys).cogroup(asking.groupBy(*[f"q_{c}" for c in keys])).applyInPandas(_visitor(k), FOUND)

    first = cut_lineage(visit(queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("double"))))
    reached = _best(first, k).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))
    rest = visit(queries.join(reached, "vec_id", "left").withColumn("shard", F.explode(others)))
    return _best(first.union(rest), k).select("query_id", "rank", "vec_id", "score")


def _visitor(k: int):
    def visit(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return _search_group(vectors, queries, k)

    return visit


def search_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product of components in steps of 1/256."""
    table = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return search(table.filter(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)
