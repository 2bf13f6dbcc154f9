"""Connected components of a graph given as links, in few rounds.

Two alternating steps rewire every node towards the least node it sees
("large star" and "small star"), which halves distances: a chain of n links
needs about log n rounds, not n.  Each step is a grouped minimum and a join,
so a node with very many links is reduced before rows move and no pairs of its
neighbours are made.  Rounds repeat until no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcohort.session import materialize


def _towards_least(pairs: DataFrame) -> DataFrame:
    """For (node, other) rows: link the node's others, and the node, to the least of them."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = pairs.join(least, "a")
    return (joined.select(F.col("b").alias("x"), "least")
            .unionByName(least.select(F.col("a").alias("x"), "least"))
            .filter(F.col("x") != F.col("least")))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and its ``component`` (the group's least node) for every linked node.

    Links with a null end or from a node to itself are ignored.
    """
    links = materialize(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: a node's greater neighbours move to the least node it sees.
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.filter(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Small star: a node and its smaller neighbours move to the least of them.
        small = _towards_least(large)
        links = materialize(small.select(F.col("x").alias("a"), F.col("least").alias("b")).distinct(),
                            "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
