"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (
        both.where("low > node")
        .join(least, "node")
        .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (
        links.join(least, "node")
        .where("low > least")
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
    )
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; component is its smallest reachable node.

    Each round replaces links by links to smaller nodes until every component
    is a star around its smallest node, which takes a logarithmic number of
    rounds in practice. A round only aggregates and joins, so a node with very
    many links is combined before the shuffle, and it ends in a table in the
    shared folder. Nodes without links to others are absent. Links with a null
    end are ignored.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select("node", F.col("low").alias("component"))
        before = now
        stars = stored(_small_star(_large_star(stars)), "links")
