"""Connected components of a graph given as links between numbered nodes.

Links are rewired towards the smallest node in reach, in turns over all
neighbours and over the smaller ones, until every node points at the smallest
node of its component.  The number of links never grows, each turn is two
grouped minimums joined back to the links, and no node's neighbours are ever
gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import cut_lineage


def _towards_minimum(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each link with the smallest neighbour of ``node`` along ``other``, or the node itself if smaller."""
    least = links.groupBy(node).agg(F.min(other).alias("least"))
    return links.join(least.withColumn("least", F.least(node, "least")), node)


def _over_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest neighbour of that node."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _towards_minimum(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _over_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    nearest = _towards_minimum(down, "a", "b")
    moved = nearest.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(nearest.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, root for every node in ``links`` (a, b): the smallest node of its component.

    Repeated links and links of a node to itself do no harm; a node that only
    links to itself is left out.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        links = cut_lineage(_over_smaller(_over_larger(links).distinct()).distinct())
