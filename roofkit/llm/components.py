"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofkit.llm.texts import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours the smallest node it knows, then does the same for the smaller
    ones.  Both keep the graph connected, and it ends as stars around the
    smallest nodes after a number of rounds that grows with the logarithm of
    the graph's size.  No node's neighbours are ever gathered in one place.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.union(now.select("b", "a")).toDF("a", "b")
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        larger = (both.where("b > a").join(least, F.col("a") == F.col("node"))
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("node"))
        now = stored(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("node", "m")).where("a <> b").distinct(), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
