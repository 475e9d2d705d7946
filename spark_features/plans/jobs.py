"""Parquet-to-Parquet feature jobs and their run summaries.

A job scans its input once for its statistics and once for the write. An
exact threshold adds a histogram pass over the amount column alone, and a
discovered vocabulary a distinct over the category column alone, run
alongside. No row is shuffled unless the caller asks for a rebalance or
for several output files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spark_features.operators.partitioning import rebalance
from spark_features.plans.features import (
    DISCOVERED_SPEC,
    DISTRIBUTED_SPEC,
    FeatureSpec,
    FeatureStats,
    fit,
    require_columns,
    save_stats,
    transform,
)
from spark_features.sources.parquet import check_output_path, data_files, read_table, write_table


@dataclass(frozen=True)
class RunSummary:
    """What a job wrote: rows, data files (one per written partition), path."""

    rows_written: int
    partitions: int
    output_path: str
    stats: FeatureStats


def write_with_summary(
    df: DataFrame,
    output_path: str,
    stats: FeatureStats,
    *,
    inputs: list[str],
    num_files: int | None = None,
    compression: str = "snappy",
) -> RunSummary:
    """Write ``df`` and count its rows as they are written, without a second pass."""
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    write_table(observed, output_path, num_files=num_files, compression=compression, inputs=inputs)
    rows = int(observation.get["rows"])
    partitions = max(1, len(data_files(df.sparkSession, output_path)))
    return RunSummary(rows, partitions, output_path, stats)


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: FeatureSpec = DISTRIBUTED_SPEC,
    *,
    glob: str | None = None,
    num_files: int | None = None,
    workers: int | None = None,
    factor: int = 4,
    compression: str = "snappy",
    stats_path: str | None = None,
    stats: FeatureStats | None = None,
) -> RunSummary:
    """Read Parquet, add the features of ``spec``, replace ``output_path``.

    The output path is refused before anything is read or deleted when it
    equals, contains or lies inside the input. Missing required columns fail
    before any data is read. ``glob`` restricts the input folder to its
    matching top-level entries; ``num_files`` fixes the number of output
    files; ``workers`` rebalances round-robin to ``workers * factor``
    partitions before the features are added. Columns
    that only some input files have are kept, with NULL elsewhere. A rerun after a stop replaces any partial
    output with the complete new one. ``stats_path`` also saves the fitted
    statistics there, so later data can be scored with exactly these values.
    With ``stats``, those are used and nothing is fitted.
    """
    check_output_path(output_path, [input_path])
    df = read_table(spark, input_path, glob=glob, merge_schema=True)
    require_columns(df, spec.required)
    fitted = fit(df, spec) if stats is None else stats
    if workers is not None:  # before the projection, while the rows are narrow
        df = rebalance(df, workers, factor)
    features = transform(df, fitted, spec)
    summary = write_with_summary(
        features, output_path, fitted, inputs=[input_path], num_files=num_files, compression=compression
    )
    if stats_path is not None:
        save_stats(spark, fitted, stats_path)
    return summary


def run_distributed(
    spark: SparkSession, input_path: str, output_path: str, *, glob: str | None = None, workers: int | None = None
) -> RunSummary:
    """The distributed job: sketched threshold, fixed vocabulary, a Parquet folder."""
    return run(spark, input_path, output_path, DISTRIBUTED_SPEC, glob=glob, workers=workers)


def run_single_file(
    spark: SparkSession, input_path: str, output_path: str, *, glob: str = "*.parquet"
) -> RunSummary:
    """The single-file job: exact threshold, discovered vocabulary, one data file.

    Only top-level entries of the input folder matching ``glob`` are read.
    """
    return run(spark, input_path, output_path, DISCOVERED_SPEC, glob=glob, num_files=1)


def run_both(
    spark: SparkSession, input_path: str, output_root: str, *, glob: str = "*.parquet"
) -> dict[str, RunSummary]:
    """Both jobs on one input, writing ``<output_root>/single_file`` and
    ``<output_root>/distributed``.

    The statistics are fitted once. The two writes then run side by side from
    two driver threads and share the cluster.
    """
    root = output_root.rstrip("/")
    paths = {"single_file": f"{root}/single_file", "distributed": f"{root}/distributed"}
    for path in paths.values():
        check_output_path(path, [input_path])
    df = read_table(spark, input_path, glob=glob, merge_schema=True)
    require_columns(df, DISCOVERED_SPEC.required)
    stats = fit(df, DISCOVERED_SPEC, both_thresholds=True)
    fixed = replace(stats, threshold=stats.p95_approx, vocabulary=tuple(DISTRIBUTED_SPEC.categories))
    job = inheritable_thread_target(spark)(run)
    with ThreadPoolExecutor(max_workers=2) as pool:
        single = pool.submit(job, spark, input_path, paths["single_file"], DISCOVERED_SPEC, glob=glob, num_files=1, stats=stats)
        distributed = pool.submit(job, spark, input_path, paths["distributed"], DISTRIBUTED_SPEC, glob=glob, stats=fixed)
        return {"single_file": single.result(), "distributed": distributed.result()}
