"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.session import staged




def _nearest_first(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: link each node's neighbours to its smallest neighbour (or itself, if smaller).

    With ``both_ways`` only neighbours larger than the node move; without, links point
    from the larger end and the smaller ends move. Smallest neighbours are aggregated
    before the join, so a node with many links is split like any large join key.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    moved = links.join(smallest, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = smallest.select("a", F.col("m").alias("b"))
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (columns a and b); root is the smallest node of its component.

    Alternates large-star and small-star steps until nothing moves, which takes a number
    of rounds that grows with the logarithm of the component size. Each round's links are
    written to the shared checkpoint folder, so plans stay short and lost executors cost one round.
    Links from a node to itself are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = staged(links, "links")
    before = None
    while True:
        # an order-free fingerprint of the links tells when a round changed nothing
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = staged(_nearest_first(_nearest_first(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))
    ).distinct()
