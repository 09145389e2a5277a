"""Connected components of an undirected graph held as DataFrames.

Uses the alternating large-star / small-star method of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
few aggregations and joins over the edge list, the number of rounds grows with
the logarithm of the graph size rather than its diameter, and no node's
neighbour list is ever gathered into one place.  Each round's edges are
checkpointed to the shared folder, which keeps the plan small and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.session import checkpointed


def _normalise(df: DataFrame, a: str, b: str) -> DataFrame:
    return (
        df.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("lo").alias("a"), F.col("hi").alias("b")).unionByName(
        edges.select(F.col("hi").alias("a"), F.col("lo").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    mins = sym.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    out = sym.where(F.col("b") > F.col("a")).join(mins, "a").select("b", "m")
    return _normalise(out, "b", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    smaller = _both_ways(edges).where(F.col("b") < F.col("a"))
    mins = smaller.groupBy("a").agg(F.min("b").alias("m"))
    leaves = smaller.join(mins, "a").select(F.col("b").alias("v"), "m")
    centres = mins.select(F.col("a").alias("v"), "m")
    return _normalise(leaves.unionByName(centres), "v", "m")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node`` and ``edges`` columns ``src`` and ``dst`` of
    the same orderable type (numbers, strings or structs).  Returns ``node,
    component``; a node without edges is its own component.
    """
    current = checkpointed(_normalise(edges, "src", "dst"))
    while True:
        step = checkpointed(_small_star(_large_star(current)))
        changed = step.subtract(current).union(current.subtract(step))
        current = step
        if changed.isEmpty():
            break
    parent = current.groupBy("hi").agg(F.min("lo").alias("root"))
    return (
        nodes.select("node").distinct()
        .join(parent, F.col("node") == F.col("hi"), "left")
        .select("node", F.coalesce(F.col("root"), F.col("node")).alias("component"))
    )
