"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import checkpointed


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; the root is its component's smallest node.

    Alternates two steps until nothing changes: every node points its greater neighbours,
    then itself and its smaller ones, at the smallest node it knows. That takes a number of
    passes that grows with the logarithm of the component's size, whatever its shape.
    """
    links = checkpointed(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    seen = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = _distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpointed(_distinct(smaller.unionByName(least.select("a", F.col("m").alias("b")))))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
