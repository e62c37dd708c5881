"""Connected components of a large undirected graph, as DataFrame rounds.

The rounds alternate the *large-star* and *small-star* steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is
one aggregation (minimum neighbour per node) and one join. The minimums are
stored before the join, so both of its sides are plain shuffles and adaptive
execution can split the edges of a hub over several tasks; a node linked to a
third of the graph is handled like any other. The number of rounds grows with
the logarithm of the component size rather than with its diameter, and the
rounds go on until nothing changes. Lineage is cut with reliable checkpoints in
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.sources.checkpoints import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    mins = materialize(adj.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
    return (
        adj.where(F.col("b") > F.col("a"))
        .join(mins, ["a"], "inner")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    low = adj.where(F.col("b") < F.col("a"))
    mins = materialize(low.groupBy("a").agg(F.min("b").alias("m")))
    spokes = low.join(mins, ["a"], "inner").select(F.col("b").alias("a"), F.col("m").alias("b"))
    hubs = mins.select("a", F.col("m").alias("b"))
    return spokes.unionByName(hubs).where(F.col("a") != F.col("b")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs without self loops."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Order-free summary of an edge set: its size and two hash sums.

    One pass over the checkpointed edges with no shuffle.
    """
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("a", "b")).alias("h1"),
        F.sum(F.pmod(F.hash("a", "b").cast("long"), F.lit(2147483647))).alias("h2"),
    ).first()
    return (row["n"], row["h1"], row["h2"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label of every node: the smallest node id of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; nodes with
    only self loops are their own component. Returns (node, component).
    """
    edges = materialize(edges.select("a", "b"))
    nodes = (
        edges.select(F.col("a").alias("node"))
        .unionByName(edges.select(F.col("b").alias("node")))
        .distinct()
    )
    current = materialize(_canonical(edges))
    mark = _fingerprint(current)
    while mark[0]:
        large = materialize(_large_star(current))
        nxt = materialize(_canonical(_small_star(large)))
        nxt_mark = _fingerprint(nxt)
        # Equal fingerprints almost always mean equal edge sets; confirm
        # exactly before stopping.
        done = nxt_mark == mark and nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty()
        current, mark = nxt, nxt_mark
        if done:
            break
    # Converged: every edge joins a node to the smallest node of its component.
    labels = current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.join(labels, ["node"], "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
