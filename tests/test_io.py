"""Parquet scans and sinks: filters, merged schemas, overwrites, file counts, safe paths."""

import os

import pytest
from pyspark.sql import functions as F

from spark_features.plans.features import EXACT_SPEC
from spark_features.plans.jobs import run
from spark_features.sources.parquet import UnsafeOutputPathError, read_table, union_all, write_table


def test_glob_skips_stray_files_and_subfolders(spark, scratch):
    spark.range(0, 10).write.parquet(f"{scratch}/a.parquet")
    spark.range(10, 15).write.parquet(f"{scratch}/b.parquet")
    spark.range(100, 200).write.parquet(f"{scratch}/sub")
    # A made-up note and an empty marker, neither of them Parquet.
    with open(f"{scratch}/notes.txt", "w") as fh:
        fh.write("not parquet\n")
    open(f"{scratch}/_DONE", "w").close()
    ids = sorted(r["id"] for r in read_table(spark, scratch, glob="*.parquet").collect())
    assert ids == list(range(15))


def test_merged_schema_keeps_every_column(spark, scratch):
    folder = f"{scratch}/mixed"
    spark.createDataFrame([(1,)], "a long").write.parquet(folder)
    spark.createDataFrame([("x", 2)], "b string, a long").write.mode("append").parquet(folder)
    df = read_table(spark, folder, merge_schema=True)
    assert sorted(df.columns) == ["a", "b"]
    assert sorted((r["a"], r["b"]) for r in df.collect()) == [(1, None), (2, "x")]


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, 2.0)], "id long, x double")
    b = spark.createDataFrame([("c", 3)], "channel string, id long")
    out = union_all(a, b)
    assert out.columns == ["id", "x", "channel"]
    assert sorted(out.collect(), key=lambda r: r["id"]) == [(1, 2.0, None), (3, None, "c")]


def test_overwrite_replaces_and_creates_parents(spark, scratch):
    target = f"{scratch}/deep/er/out"
    write_table(spark.range(0, 100), target, inputs=[])
    write_table(spark.range(5, 8), target, inputs=[])
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [5, 6, 7]


def test_exact_file_count(spark, scratch):
    for n in (1, 3, 10):
        target = f"{scratch}/n{n}"
        write_table(spark.range(0, 1000, 1, 4), target, num_files=n, inputs=[])
        back = spark.read.parquet(target)
        assert len(back.inputFiles()) == n and back.count() == 1000 and back.columns == ["id"]


def test_values_survive_a_round_trip(spark, scratch):
    # Made-up awkward values: spaces, a tab, a no-break space, a long string, NaN, NULL.
    rows = [(" a", float("nan")), ("b\t", None), ("c ", 1.5), ("x" * 1200, -0.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "s string, v double")
    write_table(df, f"{scratch}/rt", inputs=[])
    back = spark.read.parquet(f"{scratch}/rt")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@pytest.mark.parametrize("relation", ["equal", "inside", "containing"])
def test_unsafe_output_refused_before_deleting(spark, scratch, relation):
    src = f"{scratch}/data/in"
    spark.createDataFrame(
        [(1, 5.0, "food", 3, 1)], "transaction_id long, amount double, category string, tenure_days long, num_past_txns long"
    ).write.parquet(src)
    out = {"equal": src, "inside": f"{src}/features", "containing": f"{scratch}/data"}[relation]
    with pytest.raises(UnsafeOutputPathError):
        run(spark, src, out, EXACT_SPEC)
    with pytest.raises(UnsafeOutputPathError):
        write_table(spark.read.parquet(src), out)
    assert spark.read.parquet(src).count() == 1


def test_job_rerun_replaces_partial_output(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    spark.createDataFrame(
        [(i, float(i), "food", 3, 1) for i in range(50)],
        "transaction_id long, amount double, category string, tenure_days long, num_past_txns long",
    ).write.parquet(src)
    os.makedirs(f"{out}/_temporary/0", exist_ok=True)
    # A made-up leftover file from an interrupted earlier run.
    spark.range(0, 3).write.parquet(f"{out}/stale")
    summary = run(spark, src, out, EXACT_SPEC)
    back = spark.read.parquet(out)
    assert summary.rows_written == 50 and back.count() == 50
    assert back.where(F.col("high_value_flag") == 1).count() == 3


def test_exact_file_count_from_tiny_partitions(spark, scratch):
    for parts in (12, 25):
        target = f"{scratch}/tiny{parts}"
        write_table(spark.range(0, parts, 1, parts), target, num_files=10, inputs=[])
        back = spark.read.parquet(target)
        assert len(back.inputFiles()) == 10 and back.count() == parts
    write_table(spark.range(0, 4, 1, 4), f"{scratch}/few", num_files=10, inputs=[])
    assert len(spark.read.parquet(f"{scratch}/few").inputFiles()) == 4


def test_exact_file_count_many_tiny_partitions(spark, scratch):
    # Many thin input partitions still give exactly the requested files.
    df = spark.range(0, 3000, 1, 600)
    write_table(df, f"{scratch}/thin", num_files=40, inputs=[])
    back = spark.read.parquet(f"{scratch}/thin")
    assert len(back.inputFiles()) == 40 and back.count() == 3000 and back.columns == ["id"]


def test_overlap_found_through_escaped_paths(spark, scratch):
    src = f"{scratch}/with space/in"
    spark.range(0, 3).write.parquet(src)
    with pytest.raises(UnsafeOutputPathError):
        write_table(spark.read.parquet(src), f"{src}/sub")
    assert spark.read.parquet(src).count() == 3


def test_job_saves_its_statistics(spark, scratch):
    from spark_features.plans.features import load_stats

    src = f"{scratch}/in"
    spark.createDataFrame(
        [(i, float(i), "food", 3, 1) for i in range(20)],
        "transaction_id long, amount double, category string, tenure_days long, num_past_txns long",
    ).write.parquet(src)
    summary = run(spark, src, f"{scratch}/out", EXACT_SPEC, stats_path=f"{scratch}/stats")
    assert load_stats(spark, f"{scratch}/stats") == summary.stats
    assert len(spark.read.parquet(f"{scratch}/out").inputFiles()) >= 1


@pytest.mark.parametrize(("output", "source"), [
    ("/data/in/out", "hdfs://nn:8020/data/in"), ("/data", "hdfs://nn:8020/data/in"), ("s3://b/in/x", "s3a://b/in"), ("/data/2026/out", "/data/*/"),
])
def test_overlaps_between_stores_and_patterns(output, source):
    from spark_features.sources.parquet import check_output_path

    with pytest.raises(UnsafeOutputPathError):
        check_output_path(output, [source])
    check_output_path("s3://b/out", ["s3a://b/in", "hdfs://nn/out", "s3a://b/output"])


def test_jobs_keep_columns_of_all_files(spark, sf_small):
    from spark_features.queries.storage import features_job_mixed_files, features_job_rebalanced

    mixed = features_job_mixed_files(spark, sf_small)
    rows = [spark.read.parquet(f"{sf_small}/{t}.parquet").count() for t in ("txns", "txn_late")]
    assert {"channel", "avg_past_amount"} <= set(mixed.columns) and mixed.count() == sum(rows)
    assert mixed.where("channel IS NOT NULL").count() > 0
    files = [r["rows"] for r in features_job_rebalanced(spark, sf_small).collect()]
    assert len(files) == 16 and sum(files) == rows[0] and max(files) < 1.1 * rows[0] / 16
