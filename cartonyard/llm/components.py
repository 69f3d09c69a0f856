"""Connected components of a graph of links, without gathering any of them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonyard.llm.shared import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Each neighbour ``b`` of a node ``a``, with the least of ``a`` and all its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the least of them."""
    found = _to_least(edges)
    return found.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links`` (columns a and b) can reach: node, component.

    Both kinds of stars take turns until nothing changes, which takes a
    number of turns that grows with the logarithm of the graph.  Every turn
    is written to shared storage.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges, before = stored(small_star(large_star(edges)).distinct(), "links"), now
