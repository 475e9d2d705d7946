"""Shared table access for the training-data operators."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.sources.workdir import fresh_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, whatever characters its name holds."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost executor costs one task's
    work and not the whole lineage. The files stay until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
