"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest member of its neighbourhood."""
    both = links.select("node", "other").unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.join(smallest, "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(smallest, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(smallest.select("node", F.col("least").alias("other"))).distinct()


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``links(node, other)``; a component is named by its smallest node.

    Large-star and small-star steps alternate until nothing changes (Kiveris et al., 2014), in about as many
    rounds as the logarithm of the longest chain.  Links of a node to itself are ignored; a node found in
    no other link is left out.  An empty table gives an empty one.
    """
    links = stored(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    before, now = None, _state(links)
    while now != before:
        links = stored(_small_star(_large_star(links)))
        before, now = now, _state(links)
    roots = links.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
