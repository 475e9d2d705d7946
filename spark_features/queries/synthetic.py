"""Synthetic-data queries: reproducible draws and generated transaction tables.

Row counts of the per-column draws follow the main delivery's row count, so
their work grows with the data; the generated transaction tables take their
categories from ``category_list``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_features.functions.random import choice, exponential, hashed_uniform, uniform_int, weighted_choice
from spark_features.plans.features import FeatureSpec, build_features
from spark_features.queries.tables import category_vocabulary, txns
from spark_features.sources.parquet import write_table
from spark_features.sources.synthetic import draw_column, row_ids, split_summary, transactions
from spark_features.sources.workdir import fresh_folder

DEFAULT_ROWS = 10_000_000
DEFAULT_SEED = 42


def _row_count(spark: SparkSession, folder: str) -> int:
    return txns(spark, folder).count()


def synth_transactions(
    spark: SparkSession, folder: str, n_rows: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED, n_partitions: int = 10
) -> DataFrame:
    """A reproducible synthetic transaction table as a distributed DataFrame."""
    return transactions(spark, n_rows, seed, n_partitions, category_vocabulary(spark, folder))


def synth_uniform_int(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One uniform ``user_id`` draw in [1, 1,000,000) per row number of the main delivery."""
    u = hashed_uniform(seed, "user_id")
    return draw_column(spark, _row_count(spark, folder), uniform_int(u, 1, 1_000_000))


def synth_exponential(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One exponential ``amount`` draw, mean 50, cents, per row number."""
    return draw_column(spark, _row_count(spark, folder), exponential(hashed_uniform(seed, "amount"), 50.0))


def synth_choice(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One uniform ``category`` draw among the category_list values per row number."""
    values = category_vocabulary(spark, folder)
    return draw_column(spark, _row_count(spark, folder), choice(hashed_uniform(seed, "category"), values))


def synth_weighted_choice(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One ``is_international`` flag per row number, 1 with probability 0.15."""
    u = hashed_uniform(seed, "is_international")
    return draw_column(spark, _row_count(spark, folder), weighted_choice(u, [0, 1], [0.85, 0.15]).cast("long"))


def synth_balanced_split(spark: SparkSession, folder: str, n_partitions: int = 10) -> DataFrame:
    """How the main delivery's row numbers split into ``n_partitions`` balanced parts."""
    return split_summary(row_ids(spark, _row_count(spark, folder), n_partitions), n_partitions)


def generate_transactions_files(
    spark: SparkSession, folder: str, n_rows: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED, n_files: int = 10
) -> DataFrame:
    """Write a synthetic transaction table as at most ``n_files`` balanced files; read it back.

    Each generated partition is written by its own task straight to one
    file, with no shuffle.
    """
    out = fresh_folder(spark, "generated")
    write_table(transactions(spark, n_rows, seed, n_files, category_vocabulary(spark, folder)), out, inputs=[])
    return spark.read.parquet(out)


def generate_and_featurize(
    spark: SparkSession, folder: str, n_rows: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate transactions, write them, then compute and write their feature table.

    Statistics use the exact 95th percentile; indicators follow category_list.
    """
    vocab = category_vocabulary(spark, folder)
    root = fresh_folder(spark, "generate-and-featurize")
    write_table(transactions(spark, n_rows, seed, 10, vocab), f"{root}/transactions", inputs=[])
    generated = spark.read.parquet(f"{root}/transactions")
    features = build_features(generated, FeatureSpec(threshold="exact", categories=tuple(vocab)))
    write_table(features, f"{root}/features", inputs=[f"{root}/transactions"])
    return spark.read.parquet(f"{root}/features")
