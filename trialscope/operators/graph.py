"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star / small-star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii: "Connected Components in MapReduce and Beyond",
SoCC 2014). Each round is a few aggregations and joins on the node id; the
graph converges to stars centred on each component's smallest id in
O(log^2 n) rounds. No step gathers a component's nodes in one place: the
per-node minimum is a partial aggregate and the edge joins are split by AQE
when one node has very many neighbours. Lineage is cut after every round with
a reliable checkpoint, so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.session import materialize


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, no self-loops, no repeats."""
    return (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = (both.filter(F.col("v") > F.col("u")).join(m, "u")
           .select(F.col("v").alias("src"), F.col("m").alias("dst")))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    joined = e.join(m, "u")
    out = (joined.select(F.col("v").alias("src"), F.col("m").alias("dst"))
           .union(joined.select(F.col("u").alias("src"), F.col("m").alias("dst"))))
    return _canonical(out)


def _differs(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets differ: one full outer join on the edge, stopping at the first mismatch."""
    joined = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), ["u", "v"], "full_outer")
    return joined.filter(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() > 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (all
    non-null). Returns ``node, component`` for every distinct node; a node
    without edges is its own component.
    """
    e = materialize(_canonical(edges))
    while True:
        nxt = materialize(_small_star(_large_star(e)))
        changed = _differs(e, nxt)
        e = nxt
        if not changed:
            break
    # At convergence every edge joins a node to its component's smallest id.
    labels = e.groupBy("u").agg(F.min("v").alias("component"))
    all_nodes = nodes.select("node").distinct()
    return (all_nodes.join(labels, all_nodes.node == labels.u, "left")
            .select("node", F.coalesce("component", "node").alias("component")))
