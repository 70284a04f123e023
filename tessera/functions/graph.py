"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``); a component is named by one of its nodes.

    Each round merges every node into the first of itself and its neighbours
    in an order drawn anew by hashing.  Whatever the names and the shape, long
    chains included, this removes a fixed share of the nodes on average, so the
    rounds grow with the logarithm of the largest component.
    """
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    names, turn = None, 0
    while not edges.isEmpty():
        turn += 1

        def ranked(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("h"), F.col(node).alias("n"))

        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("_first"))
        merged = staged(first.select("a", F.least(ranked("a"), "_first")["n"].alias("into")), "merged-nodes")
        ends = [merged.select(F.col("a").alias(end), F.col("into").alias(f"_{end}")) for end in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b").where("_a <> _b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        edges = staged(moved.distinct(), "edges")
        if names is None:
            names = merged.select(F.col("a").alias("node"), F.col("into").alias("component"))
        else:
            step = merged.select(F.col("a").alias("component"), F.col("into").alias("_next"))
            names = names.join(step, "component", "left").select("node", F.coalesce("_next", "component").alias("component"))
            names = staged(names, "node-names")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) if names is None else names
