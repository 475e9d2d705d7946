"""Scoring transactions as they arrive with Structured Streaming.

Statistics are fitted once on a stored batch and enter the stream as
literals, so scoring is a stateless projection: no watermark is needed, no
state grows, and late rows are scored like any other. The Parquet file
sink with a checkpoint gives exactly-once output: after a stop, a restart
with the same checkpoint resumes at the first uncommitted batch, and
readers of the output folder see only committed files.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spark_features.plans.features import (
    DISTRIBUTED_SPEC,
    FeatureSpec,
    FeatureStats,
    fit,
    load_stats,
    save_stats,
    transform,
)

_GLOB_SPECIALS = re.compile(r"([\\{}\[\]*?,])")


def _escape_glob(text: str) -> str:
    return _GLOB_SPECIALS.sub(r"\\\1", text)


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A single file becomes a one-file glob, since the file source lists folders; the path can lie in any store."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(place) and store.getFileStatus(place).isFile():
        parent, name = posixpath.split(path)
        return posixpath.join(_escape_glob(parent), "{" + _escape_glob(name) + "}")
    return path


def read_stream_table(
    spark: SparkSession, path: str, schema: StructType, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(spark, path))


def score_stream(stream: DataFrame, fitted: FeatureStats, spec: FeatureSpec = DISTRIBUTED_SPEC) -> DataFrame:
    """The feature projection applied to a streaming DataFrame."""
    return transform(stream, fitted, spec)


def write_feature_stream(
    scored: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append scored rows to a Parquet folder, tracking progress in ``checkpoint_path``.

    ``available_now`` processes everything present and stops; otherwise the
    query runs every ``processing_time`` until stopped.
    """
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output_path)


def start_feature_stream(
    spark: SparkSession,
    batch: DataFrame,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    spec: FeatureSpec = DISTRIBUTED_SPEC,
    *,
    fitted: FeatureStats | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, FeatureStats]:
    """Fit on ``batch`` once, then stream ``source_path`` into ``output_path``.

    The fitted statistics are kept beside the checkpoint, at
    ``<checkpoint_path>/feature_stats``. A restart with the same checkpoint
    reads them back instead of fitting again, so scores never change
    mid-stream, even when the restart happens in a new driver. ``fitted``
    supplies statistics explicitly. The stream reads with the batch's schema.
    """
    stats_path = posixpath.join(checkpoint_path.rstrip("/"), "feature_stats")
    if fitted is None:
        try:
            fitted = load_stats(spark, stats_path)
        except (FileNotFoundError, AnalysisException):
            fitted = fit(batch, spec)
            save_stats(spark, fitted, stats_path)
    else:
        save_stats(spark, fitted, stats_path)
    stream = read_stream_table(spark, source_path, batch.schema, max_files_per_trigger=max_files_per_trigger)
    query = write_feature_stream(
        score_stream(stream, fitted, spec),
        output_path,
        checkpoint_path,
        available_now=available_now,
        processing_time=processing_time,
    )
    return query, fitted
