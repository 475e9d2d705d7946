"""Partition layout: round-robin rebalancing and partition size reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, workers: int = 4, factor: int = 4) -> DataFrame:
    """Spread rows round-robin over ``workers * factor`` partitions.

    The assignment ignores every column, so a key that holds a large share
    of the rows spreads like the rest. Rows are unchanged. This is a full
    shuffle: use it only where the partitioning itself is wanted, such as
    before a write that should produce evenly sized files.
    """
    n = workers * factor
    if n < 1:
        raise ValueError(f"workers * factor must be at least 1, got {n}")
    return df.repartition(n)


def partition_sizes(df: DataFrame, n_partitions: int) -> DataFrame:
    """One row per partition ``0 .. n_partitions - 1``: ``partition_id, rows``.

    Rows are counted inside each task; only one small row per partition is
    shuffled, and empty partitions report 0.
    """
    counted = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    ids = df.sparkSession.range(0, n_partitions, 1, 1).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(F.broadcast(counted), "partition_id", "left").select(
        "partition_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
