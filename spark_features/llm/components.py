"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_features.llm.tables import stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs below one smaller node at most, and none hangs below a node that hangs itself."""
    ends = edges.select("a", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    return ends.groupBy("a").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1 AND hangs > 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a stored table with columns ``a`` and ``b``, any order) with the smallest node it can reach.

    Returns (id, component), one row for each node that isn't its component's smallest. Alternating large-star
    and small-star steps hang every node below a smaller one until only stars are left, which takes a number of
    rounds that grows with the logarithm of the longest path. Each step joins edges with one minimum per node,
    so a node with very many edges never gathers them in one task.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while not _all_stars(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        now = stored(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(),
            "edges",
        )
    return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
