"""Streaming queries over a folder of transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_features.plans.features import EXACT_SPEC
from spark_features.queries.records import CORRECTED_COLUMNS
from spark_features.queries.tables import table_path, txn_late, txns
from spark_features.sources.workdir import fresh_folder
from spark_features.streaming.features import start_feature_stream
from spark_features.streaming.once import start_once_stream

# Files per micro-batch: each batch commits on its own, so a failure redoes
# one batch rather than the whole input.
FILES_PER_BATCH = 1000

# Two records are the same if these are equal; a correction changes one of them.
RECORD_COLUMNS = ("transaction_id", "txn_ts", *CORRECTED_COLUMNS)

# The different records of both deliveries; 0 and -0 are one value.
DIFFERENT_RECORDS_SQL = (
    "SELECT DISTINCT " + ", ".join("amount + 0.0 AS amount" if c == "amount" else c for c in RECORD_COLUMNS)
    + " FROM (SELECT * FROM txns UNION ALL BY NAME SELECT * FROM txn_late)"
)


def stream_transform_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the stored main delivery, then score it as a stream.

    Statistics (exact threshold, fixed vocabulary) are fitted before the
    stream starts and never change; the stream writes Parquet with a
    checkpoint in batches of at most ``FILES_PER_BATCH`` files, and the result
    is the rows it wrote.
    """
    root = fresh_folder(spark, "stream-features")
    query, _ = start_feature_stream(
        spark,
        txns(spark, folder),
        table_path(folder, "txns"),
        f"{root}/out",
        f"{root}/checkpoint",
        EXACT_SPEC,
        max_files_per_trigger=FILES_PER_BATCH,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{root}/out")


def stream_transactions_once(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both deliveries and pass each different record on once; what arrived in the output folder."""
    root = fresh_folder(spark, "stream-once")
    query = start_once_stream(
        spark,
        {table_path(folder, "txns"): txns(spark, folder).schema, table_path(folder, "txn_late"): txn_late(spark, folder).schema},
        RECORD_COLUMNS, f"{root}/out", f"{root}/checkpoint", max_files_per_trigger=FILES_PER_BATCH,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    out = spark.read.parquet(f"{root}/out")
    return out.select(*RECORD_COLUMNS, "avg_past_amount", "channel", "ingest_ts")
