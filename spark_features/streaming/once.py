"""Passing on each different record of repeating deliveries once, as it arrives.

Sources redeliver transactions, weeks late at times, so no watermark may forget what was seen: every different record
leaves a digest of 32 bytes in the stream's state for good. The state is divided over the shuffle partitions and kept
in RocksDB on the executors' disks rather than in their memory. Its changes are stored in the checkpoint with the
progress, so that after a stop or a lost executor no record is lost or passed on again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, FloatType, StructType

from spark_features.streaming.features import read_stream_table, write_feature_stream

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def record_digest(schema: StructType, columns: Sequence[str]) -> Column:
    """A digest that two rows share when all ``columns`` are equal: NULL to NULL, NaN to NaN, 0 to -0, text exactly."""
    parts = [F.col(c) + F.lit(0.0) if isinstance(schema[c].dataType, (DoubleType, FloatType)) else F.col(c) for c in columns]
    named = F.struct(*[p.alias(f"c{i}") for i, p in enumerate(parts)])
    return F.unhex(F.sha2(F.to_json(named, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256))


def each_once(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``stream`` without rows that repeat all of ``columns`` of an earlier row, however long ago that was."""
    return stream.withColumn("__record", record_digest(stream.schema, columns)).dropDuplicates(["__record"]).drop("__record")


def start_once_stream(
    spark: SparkSession,
    sources: Mapping[str, StructType],
    columns: Sequence[str],
    output_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each different record of all ``sources`` (Parquet paths with their schemas) to a Parquet folder once.

    Records are the same if all ``columns`` are equal. The sources' other columns are kept too, from the record that
    came first, NULL where a source lacks them. Start again with the same checkpoint to go on after a stop.
    """
    arriving = None
    for path, schema in sources.items():
        part = read_stream_table(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
        arriving = part if arriving is None else arriving.unionByName(part, allowMissingColumns=True)
    others = [c for c in arriving.columns if c not in columns]
    once = each_once(arriving.select(*columns, *others), columns)
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # a query keeps the settings it was started with
    try:
        return write_feature_stream(once, output_path, checkpoint_path, available_now=available_now, processing_time=processing_time)
    finally:
        spark.conf.set(_PROVIDER, before)
