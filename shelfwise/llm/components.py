"""Connected components of a graph given as pairs, in a few shuffles per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the least node of its component, for every node of `links` (node, other).

    Alternates two steps until every node is linked to its root alone: all larger neighbours of a
    node are linked to its least neighbour, then all smaller ones. Each step groups by node and keeps
    only a minimum, so a node with any number of links is reduced before it is shuffled. Rounds grow
    with the logarithm of the longest path. Repeated pairs and links of a node to itself change
    nothing.
    """
    links = materialize(_downward(links), "links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.join(least, "node").where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other"))
        down = materialize(_downward(larger), "links")
        least = down.groupBy("node").agg(F.min("other").alias("least"))
        smaller = down.join(least, "node").select(F.col("other").alias("node"),
                                                  F.col("least").alias("other"))
        links = materialize(_downward(smaller.unionByName(
            least.select("node", F.col("least").alias("other")))), "links")
    return links.select("node", F.col("other").alias("root"))


def _settled(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or both a smaller and a larger one."""
    ends = links.select("node", F.lit(1).alias("smaller")).unionByName(
        links.select(F.col("other").alias("node"), F.lit(0).alias("smaller")))
    return ends.groupBy("node").agg(
        F.sum("smaller").alias("smaller"), F.count(F.lit(1)).alias("neighbours")
    ).where("smaller > 0 AND neighbours > 1").isEmpty()


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller."""
    return links.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()
