"""Connected components of a link table, by alternating large-star and small-star rounds.

No adjacency list is ever collected: a round takes the smallest neighbour of
every node with a combining aggregation and joins it back. Both sides of these
joins are stored tables, so Spark can broadcast a small side by its size and
split the partitions of nodes with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each node of ``links`` (columns a, b): node, component.

    The component is its smallest node; that node itself has no row. Self links
    and null ends are ignored, repeated links count once, no links give no rows.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links")
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now[0] == 0 or now == seen:
            return stars.select("node", F.col("low").alias("component"))
        seen = now
        stars = _small_star(_large_star(stars))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    ends = links.select(F.col("low").alias("hub"), F.col("low").alias("other")) \
        .unionByName(links.select(F.col("node").alias("hub"), F.col("low").alias("other")))
    lowest = materialize(ends.groupBy("hub").agg(F.min("other").alias("lowest")), "large-star-lowest")
    return materialize(links.join(lowest, F.col("low") == F.col("hub"))
                       .select("node", F.col("lowest").alias("low")).distinct(), "large-star")


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = materialize(links.groupBy(F.col("node").alias("hub")).agg(F.min("low").alias("lowest")),
                         "small-star-lowest")
    moved = links.join(lowest, F.col("node") == F.col("hub")).where("low <> lowest") \
        .select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    own = lowest.select(F.col("hub").alias("node"), F.col("lowest").alias("low"))
    return materialize(moved.unionByName(own).distinct(), "small-star")
