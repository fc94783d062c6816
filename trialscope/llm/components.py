"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round hooks every node to its smallest neighbour, follows two hooks,
    and carries the edges over to the nodes reached; edges inside one node
    vanish. Chains shrink by half at least, so rounds grow with the logarithm
    of the longest path. All tables stay distributed.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").distinct())
    placed = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        hooks = cut_lineage(hooks)
        further = hooks.select(F.col("a").alias("to"), F.col("to").alias("end"))
        hooks = cut_lineage(hooks.join(further, "to").select("a", "end"))
        placed = cut_lineage(placed.join(hooks, placed.component == hooks.a, "left")
                             .select("node", F.coalesce("end", "component").alias("component")))
        ends = hooks.select(F.col("a").alias("b"), F.col("end").alias("end_b"))
        edges = cut_lineage(edges.join(hooks, "a").join(ends, "b").where("end <> end_b")
                            .select(F.col("end").alias("a"), F.col("end_b").alias("b")).distinct())
    return placed
