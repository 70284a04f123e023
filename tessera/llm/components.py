"""Connected components of an edge table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``).

    Each round renames every node to its smallest neighbour and drops edges
    that became loops; the component's smallest node keeps its name throughout.
    Then the renamings are followed in order.  Nodes should be named at random,
    like digests: a chain in the order of its names loses only a few nodes a round.  Edges with a null end are ignored; an empty table
    gives an empty result.  Rounds are written to the shared folder, and only
    an edge count reaches the driver.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").distinct()
    edges = staged(edges, "edges")
    names: DataFrame | None = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smallest = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "names")
        ends = [smallest.select(F.col("node").alias(end), F.col("component").alias(f"{end}_")) for end in "ab"]
        renamed = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("a_").alias("a"), F.col("b_").alias("b"))
        edges = staged(renamed.where("a <> b").distinct(), "edges")
        if names is None:
            names = smallest
        else:
            step = smallest.select(F.col("node").alias("component"), F.col("component").alias("next"))
            names = names.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    if names is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names
