"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.session import work_dir


def ordered(node: str, turn: int) -> Column:
    """The node behind its place in the order of a round; the first round takes the nodes' own."""
    place = F.xxhash64(node, F.lit(turn)) if turn else F.col(node)
    return F.struct(place.alias("place"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and group of every node in ``links`` (columns a and b); the group is one of its nodes.

    Each round, every node joins its neighbour of lowest order or stays, and the graph
    shrinks to the nodes that were joined. The order is drawn anew each round, so the
    number of rounds grows with the logarithm of the largest component, chains included.
    Neighbours are reduced before the shuffle, so a hub costs no more than any node.
    Every round is written to the checkpoint folder: lost executors cost one round.
    """
    work_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.where("a <> b").distinct().checkpoint()
    rounds = []
    while not edges.isEmpty():
        lowest = edges.groupBy("a").agg(F.min(ordered("b", len(rounds))).alias("lowest"))
        joined = lowest.select(F.col("a").alias("node"), F.least("lowest", ordered("a", len(rounds)))["node"].alias("into")).checkpoint()
        rounds.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("into").alias("c"))
        right = joined.select(F.col("node").alias("b"), F.col("into").alias("d"))
        edges = edges.join(left, "a").select("c", "b").distinct().join(right, "b").select(F.col("c").alias("a"), F.col("d").alias("b")).where("a <> b").distinct().checkpoint()
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
    groups = rounds.pop().withColumnRenamed("into", "group")
    while rounds:
        later = groups.withColumnRenamed("node", "into")
        groups = rounds.pop().join(later, "into", "left").select("node", F.coalesce("group", "into").alias("group"))
    return groups
