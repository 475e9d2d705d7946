"""Scan, sink, layout and job queries over a folder of transaction tables.

Queries that write create a new folder under the session's shared
checkpoint folder and return the rows read back from it, so the result
shows what a reader of the written data would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.operators.partitioning import partition_sizes, rebalance
from spark_features.plans.features import DISCOVERED_SPEC, EXACT_SPEC
from spark_features.plans.jobs import RunSummary, run, run_both, run_distributed, run_single_file
from spark_features.queries.tables import table_path, txn_late, txns
from spark_features.sources.parquet import read_table, union_all, write_table
from spark_features.sources.workdir import fresh_folder

# The main delivery as stored.
TXNS_SQL = "SELECT * FROM txns"

# Both deliveries stacked by column name, every row kept.
TXNS_UNION_LATE_SQL = "SELECT * FROM txns UNION ALL BY NAME SELECT * FROM txn_late"

# The input file pattern of the jobs: the main delivery only.
TXNS_FILE = "txns.parquet"


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The main delivery with the schema its Parquet file declares."""
    return read_table(spark, table_path(folder, "txns"))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Both deliveries stacked by column name, duplicates and corrections kept."""
    return union_all(txns(spark, folder), txn_late(spark, folder))


def sink_parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transactions as Snappy Parquet into a new nested folder and read them back."""
    out = fresh_folder(spark, "sink") + "/nested/txns"
    write_table(txns(spark, folder), out)
    return spark.read.parquet(out)


def sink_parquet_n_files(spark: SparkSession, folder: str, n_files: int = 10) -> DataFrame:
    """Write the transactions as exactly ``n_files`` Parquet files and read them back."""
    out = fresh_folder(spark, "sink-files")
    write_table(txns(spark, folder), out, num_files=n_files)
    return spark.read.parquet(out)


def rebalance_round_robin(spark: SparkSession, folder: str, workers: int = 4, factor: int = 4) -> DataFrame:
    """Rows per partition after a round-robin rebalance to ``workers * factor`` partitions."""
    return partition_sizes(rebalance(txns(spark, folder), workers, factor), workers * factor)


def _summary_frame(spark: SparkSession, summaries: dict[str, RunSummary]) -> DataFrame:
    return spark.createDataFrame(
        [(job, s.rows_written, s.partitions, s.output_path) for job, s in summaries.items()],
        "job string, rows_written bigint, partitions int, output_path string",
    )


def features_job_distributed(spark: SparkSession, folder: str) -> DataFrame:
    """The distributed job on the main delivery; the written features read back."""
    out = fresh_folder(spark, "features-distributed")
    run_distributed(spark, folder, out, glob=TXNS_FILE)
    return spark.read.parquet(out)


def features_job_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The single-file job on the main delivery; the written features read back."""
    out = fresh_folder(spark, "features-single-file")
    run_single_file(spark, folder, out, glob=TXNS_FILE)
    return spark.read.parquet(out)


def feature_job_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job (exact threshold, fixed vocabulary) written and read back."""
    out = fresh_folder(spark, "features-round-trip")
    run(spark, folder, out, EXACT_SPEC, glob=TXNS_FILE)
    return spark.read.parquet(out)


def features_job_mixed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Features of both deliveries at once, whose files differ in columns; the features read back."""
    out = fresh_folder(spark, "features-mixed-files")
    run(spark, folder, out, DISCOVERED_SPEC, glob="txn*.parquet")
    return spark.read.parquet(out)


def features_job_rebalanced(spark: SparkSession, folder: str, workers: int = 4, factor: int = 4) -> DataFrame:
    """The distributed job with its rows spread evenly first; the number of feature rows in each written file."""
    out = fresh_folder(spark, "features-rebalanced")
    run(spark, folder, out, glob=TXNS_FILE, workers=workers, factor=factor)
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    return spark.read.parquet(out).groupBy(name.alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))


def job_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written, written partitions and output path of a distributed job run."""
    out = fresh_folder(spark, "features-summary")
    s = run_distributed(spark, folder, out, glob=TXNS_FILE)
    return spark.createDataFrame(
        [(s.rows_written, s.partitions, s.output_path)], "rows_written bigint, partitions int, output_path string"
    )


def features_job_both(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs on the main delivery; one summary row per job."""
    return _summary_frame(spark, run_both(spark, folder, fresh_folder(spark, "features-both"), glob=TXNS_FILE))
