"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    Edges are rewired in turns: each node's larger neighbours, then its smaller ones, are tied to its
    smallest neighbour, until every node hangs on its component's smallest. Chains halve in each turn. A
    node with very many edges only takes part in combined minima and in joins that can be split.
    """
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.where("node <> to").distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        rewired = smaller.select("node", F.col("least").alias("to")).unionByName(
            smaller.where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to")))
        rewired = materialize(rewired.distinct(), "links")
        # Done when no node has two links and none is linked to a node that is itself linked on.
        state = rewired.agg(F.count("*").alias("n"), F.countDistinct("node").alias("nodes")).first()
        onward = rewired.join(rewired.select(F.col("node").alias("to")), "to", "left_semi")
        if state.n == state.nodes and onward.isEmpty():
            roots = rewired.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return rewired.select("node", F.col("to").alias("component")).unionByName(roots)
        links = rewired
