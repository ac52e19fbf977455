"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node reachable, itself
    included) for every node of ``links`` (a, b), which may repeat.

    Each round joins every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until all links are stars: every node has one link
    to a centre or is a centre itself. Links that are stars already need no
    round. The number of rounds grows with the logarithm of the longest chain;
    no node's neighbours are ever gathered. Each round is checkpointed.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    while not _all_stars(pairs):
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outer = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = inner.union(low).where("a > b").distinct().checkpoint()
    roots = pairs.select("b").distinct().select("b", F.col("b").alias("component"))
    return pairs.union(roots).toDF("node", "component")


def _all_stars(pairs: DataFrame) -> bool:
    """Whether no node is linked to two smaller ones, or to both a smaller and a
    larger one."""
    roles = pairs.select(F.col("a").alias("node")).union(pairs.select("b").distinct())
    most = roles.groupBy("node").count().agg(F.max("count").alias("most")).first()["most"]
    return most is None or most == 1
