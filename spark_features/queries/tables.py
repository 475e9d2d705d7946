"""Access to the transaction tables of a data folder.

A data folder holds one Parquet table per name: ``txns`` (the main
delivery), ``txn_late`` (a later delivery with a changed schema) and
``category_list`` (the fixed category vocabulary with its positions).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.operators.stats import DEFAULT_MAX_CATEGORIES, VocabularyTooLargeError
from spark_features.sources.parquet import read_table


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` in ``folder``."""
    return posixpath.join(folder, f"{name}.parquet")


def txns(spark: SparkSession, folder: str) -> DataFrame:
    """The main transaction delivery."""
    return read_table(spark, table_path(folder, "txns"))


def txn_late(spark: SparkSession, folder: str) -> DataFrame:
    """The late delivery: other column order, ``channel`` added, no ``avg_past_amount``."""
    return read_table(spark, table_path(folder, "txn_late"))


def category_vocabulary(spark: SparkSession, folder: str, max_categories: int = DEFAULT_MAX_CATEGORIES) -> list[str]:
    """The fixed category vocabulary, in position order."""
    rows = (
        read_table(spark, table_path(folder, "category_list"))
        .orderBy(F.col("position"))
        .select("category")
        .limit(max_categories + 1)
        .collect()
    )
    if len(rows) > max_categories:
        raise VocabularyTooLargeError(f"category_list holds more than {max_categories} values")
    return [r["category"] for r in rows]
