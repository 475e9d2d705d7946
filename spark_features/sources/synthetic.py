"""Reproducible synthetic transactions, generated as a distributed table.

Rows come from ``spark.range``, which splits the ids into contiguous,
balanced slices computed independently by each task. Every value is a hash
of ``(seed, column name, row id)``, so the same seed yields the same set of
rows for any number of partitions, any task can be recomputed after a lost
executor, and the generator scales linearly with the cluster. Nothing passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.functions.random import (
    choice,
    exponential,
    hashed_uniform,
    uniform_int,
    weighted_choice,
)

# Category values of generated transactions, in the generator's draw order.
GENERATOR_CATEGORIES = ("food", "travel", "shopping", "health", "entertainment")


def row_ids(spark: SparkSession, n_rows: int, n_partitions: int = 10) -> DataFrame:
    """Ids ``0 .. n_rows - 1`` in ``n_partitions`` contiguous slices.

    Slice sizes differ by at most one row.
    """
    if n_rows < 0 or n_partitions < 1:
        raise ValueError(f"need n_rows >= 0 and n_partitions >= 1, got {n_rows}, {n_partitions}")
    return spark.range(0, n_rows, 1, n_partitions)


def split_summary(ids: DataFrame, n_partitions: int) -> DataFrame:
    """One row per partition: ``part``, ``first_row`` (NULL if empty), ``row_count``.

    Counting happens in each task; the ``n_partitions``-row frame of all part
    numbers is broadcast so empty parts appear too.
    """
    counted = ids.groupBy(F.spark_partition_id().alias("part")).agg(
        F.min("id").alias("first_row"), F.count(F.lit(1)).alias("row_count")
    )
    parts = ids.sparkSession.range(0, n_partitions, 1, 1).select(F.col("id").cast("int").alias("part"))
    return (
        parts.join(F.broadcast(counted), "part", "left")
        .select("part", "first_row", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    )


def transactions(
    spark: SparkSession,
    n_rows: int = 10_000_000,
    seed: int = 42,
    n_partitions: int = 10,
    categories: Sequence[str] = GENERATOR_CATEGORIES,
) -> DataFrame:
    """The twelve-column synthetic transaction table.

    Columns are independent and never NULL. Ranges are half-open: user_id
    [1, 1,000,000), transaction_id [1, 100,000,000) with repeats, age
    [18, 80), tenure_days [1, 3,650), num_past_txns [0, 500), hour_of_day
    [0, 24), day_of_week [0, 7). amount and avg_past_amount are exponential
    with means 50 and 45, rounded half to even to cents. category is uniform
    over ``categories``; is_international is 1 with probability 0.15 and the
    fraud label 1 with probability 0.03.
    """
    def u(name: str):
        return hashed_uniform(seed, name)

    return row_ids(spark, n_rows, n_partitions).select(
        uniform_int(u("user_id"), 1, 1_000_000).alias("user_id"),
        uniform_int(u("transaction_id"), 1, 100_000_000).alias("transaction_id"),
        exponential(u("amount"), 50.0).alias("amount"),
        choice(u("category"), list(categories)).alias("category"),
        uniform_int(u("age"), 18, 80).alias("age"),
        uniform_int(u("tenure_days"), 1, 3650).alias("tenure_days"),
        uniform_int(u("num_past_txns"), 0, 500).alias("num_past_txns"),
        exponential(u("avg_past_amount"), 45.0).alias("avg_past_amount"),
        weighted_choice(u("is_international"), [0, 1], [0.85, 0.15]).cast("long").alias("is_international"),
        uniform_int(u("hour_of_day"), 0, 24).alias("hour_of_day"),
        uniform_int(u("day_of_week"), 0, 7).alias("day_of_week"),
        weighted_choice(u("label"), [0, 1], [0.97, 0.03]).cast("long").alias("label"),
    )


def draw_column(spark: SparkSession, n_rows: int, value, n_partitions: int | None = None) -> DataFrame:
    """``row_id, value`` for ids ``0 .. n_rows - 1`` with a draw built on column ``id``."""
    ids = spark.range(0, n_rows) if n_partitions is None else spark.range(0, n_rows, 1, n_partitions)
    return ids.select(F.col("id").alias("row_id"), value.alias("value"))
