"""Streaming: batch-fitted features on a stream, exactly once across a restart."""

from pyspark.sql import functions as F

from spark_features import EXACT_SPEC, fit, transform
from spark_features.streaming import start_feature_stream

SCHEMA = "transaction_id long, amount double, category string, tenure_days long, num_past_txns long"


def test_stream_matches_batch_and_survives_restart(spark, scratch):
    rows = [(i, float(i % 97), ["food", "travel", None][i % 3], i % 11 - 1, i % 7) for i in range(600)]
    batch = spark.createDataFrame(rows, SCHEMA)
    source = f"{scratch}/source"
    batch.repartition(6).write.parquet(source)
    fitted = fit(batch, EXACT_SPEC)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    q, _ = start_feature_stream(
        spark, batch, source, out, ckpt, EXACT_SPEC, fitted=fitted,
        max_files_per_trigger=1, available_now=False, processing_time="0 seconds",
    )
    while q.isActive and q.lastProgress is None:
        q.awaitTermination(0.1)
    q.stop()
    # Restart as a new driver would: no statistics passed, so they come from the checkpoint.
    q, restored = start_feature_stream(spark, batch.limit(0), source, out, ckpt, EXACT_SPEC, max_files_per_trigger=1)
    assert restored == fitted
    q.awaitTermination()
    assert q.exception() is None
    streamed = spark.read.parquet(out)
    expected = transform(batch, fitted, EXACT_SPEC)
    assert streamed.count() == 600
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
    assert streamed.where(F.col("high_value_flag").isNull()).count() == 0


def test_single_file_stream_under_a_folder_with_glob_characters(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.types import LongType, StructField, StructType

    from spark_features.streaming import read_stream_table

    folder = os.path.join(scratch, "run[1]{a,b}")
    os.makedirs(folder)
    pq.write_table(pa.table({"id": list(range(7))}), os.path.join(folder, "t.parquet"))
    schema = StructType([StructField("id", LongType())])
    stream = read_stream_table(spark, os.path.join(folder, "t.parquet"), schema)
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/out")
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 7


def test_repeats_pass_once_across_a_restart(spark, odd, scratch):
    """Stopped after its first batch and started again, the stream loses and repeats nothing."""
    from spark_features.queries.streams import DIFFERENT_RECORDS_SQL, RECORD_COLUMNS
    from spark_features.queries.tables import txn_late, txns
    from spark_features.streaming.once import start_once_stream
    from tests.helpers import duck, frames_differ

    sources = {}
    for name, rows in (("txns", txns(spark, odd)), ("late", txn_late(spark, odd))):
        rows.repartition(3).write.parquet(f"{scratch}/{name}")
        sources[f"{scratch}/{name}"] = rows.schema
    places = f"{scratch}/out", f"{scratch}/checkpoint"
    query = start_once_stream(spark, sources, RECORD_COLUMNS, *places, max_files_per_trigger=1, available_now=False, processing_time="0 seconds")
    while query.isActive and query.lastProgress is None:
        query.awaitTermination(0.2)
    query.stop()
    first = spark.read.parquet(places[0]).count()
    start_once_stream(spark, sources, RECORD_COLUMNS, *places, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(places[0]).toPandas()
    want = duck(odd).sql(DIFFERENT_RECORDS_SQL).df()
    assert 0 < first < len(got) and frames_differ(got[list(RECORD_COLUMNS)], want) is None
    start_once_stream(spark, sources, RECORD_COLUMNS, *places).awaitTermination()
    assert spark.read.parquet(places[0]).count() == len(got)
