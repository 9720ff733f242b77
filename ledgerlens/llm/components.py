"""Connected components of a graph of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import kept


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b), root being the component's smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a node, then every
    smaller one, is tied to the smallest. The links never grow in number, and the rounds grow
    with the logarithm of the longest chain. Nodes need an ordered type; null nodes and links to
    itself are ignored.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = kept(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(least, "a")
        edges = kept(tied.select("a", F.col("m").alias("b")).union(
            tied.where("b <> m").select("b", "m")).distinct(), "links")
