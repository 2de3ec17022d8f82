"""Connected components of an undirected graph held as DataFrames.

Each round contracts the graph: every node joins the neighbour (or itself)
that comes first in a random order, and the edges are renamed to the nodes
joined. A new order each round makes the graph shrink by a constant factor on
average, whatever its shape, so a long path takes a logarithmic number of
rounds and a star takes one or two. Rounds go on until no edge is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.session import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id reachable from it.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.
    Edges are undirected; an edge naming a node absent from ``nodes`` is
    ignored. Returns ``node`` and ``component``.

    Choosing a neighbour is an aggregation, so a node with very many edges is
    reduced before the shuffle; the joins that rename edges are ones that
    adaptive execution can split.
    """
    known = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    pairs = stored(_distinct_pairs(edges.join(known.withColumnRenamed("node", "src"), "src", "left_semi")
                                   .join(known.withColumnRenamed("node", "dst"), "dst", "left_semi")), "graph-edges")
    joined, number = None, 0
    while not pairs.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(number), c).alias("turn"), F.col(c).alias("node"))
        ends = pairs.select("src", "dst").union(pairs.select("dst", "src"))
        choice = ends.groupBy("src").agg(F.min(order("dst")).alias("near"))
        step = stored(choice.select(F.col("src").alias("node"), F.least("near", order("src"))["node"].alias("label")), "graph-labels")
        if joined is None:
            joined = step
        else:
            further = step.select(F.col("node").alias("label"), F.col("label").alias("_next"))
            joined = stored(joined.join(further, "label", "left").select("node", F.coalesce("_next", "label").alias("label")), "graph-joined")
        renamed = (pairs.join(step.select(F.col("node").alias("src"), F.col("label").alias("a")), "src")
                   .join(step.select(F.col("node").alias("dst"), F.col("label").alias("b")), "dst"))
        pairs = stored(_distinct_pairs(renamed.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "graph-edges")
        number += 1
    if joined is None:
        return known.select("node", F.col("node").alias("component"))
    smallest = joined.groupBy("label").agg(F.min("node").alias("component"))
    found = joined.join(smallest, "label").select("node", "component")
    return stored(known.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "graph-components")


def _distinct_pairs(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
