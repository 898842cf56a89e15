"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymood.llm.storage import written


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest node of every node's component: columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``; nodes are those that occur in it.
    Every round links each node's larger neighbours, and the node itself, to
    the smallest node among them. Components shrink to stars in about log n
    rounds, and a node never gathers its neighbours in one place. Null nodes
    are left out.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    while True:
        # To the smallest neighbour go, first, all larger ones, then all smaller ones.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(lowest, "a")
        smaller = joined.select("a", F.col("least").alias("b")).union(
            joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        after = written(smaller, "links")
        # A star has each node once on the left, and no node on both sides.
        if after.isEmpty() or not _differs(edges, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select("b", "b")).distinct()
        edges = after


def _differs(before: DataFrame, after: DataFrame) -> bool:
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return before.agg(*digest).first() != after.agg(*digest).first()
