"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), converge in O(log^2 n) rounds
on any graph. Every round is two grouped minimums and two equi-joins over the
edge list, so the work per round is linear in the edges and never pairs up the
members of a group. Each round is checkpointed to keep the plan short. The number
of tasks follows the number of edges, so a small graph, or one that has shrunk,
isn't dealt out over and over into as many nearly empty files as there are tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage

#: Edges, about 2 MB of them, that are worth a task of their own.
TASK_EDGES = 100_000


def _undirected(edges: DataFrame, tasks: int) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.coalesce(tasks).distinct()


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    adj = _undirected(edges, tasks)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        adj.join(low, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(
        F.col("u") != F.col("v")
    )
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(low, "u")
    spokes = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    hubs = low.select("u", F.col("m").alias("v"))
    return spokes.unionByName(hubs).filter(F.col("u") != F.col("v")).coalesce(tasks).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and combined hash of distinct edges, which tell whether a round changed any."""
    hashed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.bit_xor(F.xxhash64(hashed))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` holds one id per row in column ``node``; ``edges`` holds pairs in
    columns ``u`` and ``v``. Nodes without edges are their own component.
    """
    current = cut_lineage(
        edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint"))
        .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    before, now = None, _fingerprint(current)
    while now != before:
        tasks = 1 + now[0] // TASK_EDGES
        current = cut_lineage(_small_star(_large_star(current, tasks), tasks))
        before, now = now, _fingerprint(current)
    labels = (
        _undirected(current, 1 + now[0] // TASK_EDGES)
        .groupBy("u")
        .agg(F.least(F.min("v"), F.col("u")).alias("component"))
        .withColumnRenamed("u", node)
    )
    return nodes.select(node).join(labels, node, "left").select(
        node, F.coalesce(F.col("component"), F.col(node)).alias("component")
    )
