"""Connected components of a graph held in a DataFrame, with DataFrame
operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.session import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """(u, v) in both directions with m, the least of u and its neighbours."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), where the
    component is named by its least node.

    ``edges`` has the columns ``u`` and ``v`` of one orderable type; direction,
    repeated edges, loops and nulls don't matter. Nodes are moved to ever
    smaller neighbours by alternating large-star and small-star steps, so the
    number of rounds grows with the logarithm of the component's size, and a
    node with many neighbours is handled by partial aggregates and a join that
    Spark can split. Each round is written to the shared folder.
    """
    loops = edges.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = None
    while True:
        large = _least_neighbour(edges).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        # Each node's smaller neighbours, and the node itself, join the least of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        edges = materialize(small.where("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))
