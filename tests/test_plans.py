"""Plan shape: features are one projection; statistics read only what they need."""

from spark_features import DISCOVERED_SPEC, DISTRIBUTED_SPEC, EXACT_SPEC, fit, transform
from spark_features.queries.tables import table_path


def plan_text(df, mode="formatted"):
    return df._jdf.queryExecution().executedPlan().toString() if mode == "physical" else df._explain_string(mode)


def formatted(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_transform_adds_no_exchange_and_no_python(spark, sf_small):
    df = spark.read.parquet(table_path(sf_small, "txns"))
    for spec in (EXACT_SPEC, DISTRIBUTED_SPEC, DISCOVERED_SPEC):
        plan = formatted(transform(df, fit(df, spec), spec))
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "[codegen id" in plan


def test_statistics_read_only_needed_columns(spark, sf_small):
    df = spark.read.parquet(table_path(sf_small, "txns"))
    from pyspark.sql import functions as F

    from spark_features.operators.stats import moment_columns, quantile_sketch_columns

    plan = formatted(df.agg(*moment_columns("a", "amount"), *quantile_sketch_columns("a", "amount")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("amount" in s and "category" not in s and "user_id" not in s for s in read_schema)
    assert "ObjectHashAggregate" in plan or "HashAggregate" in plan
    distinct = formatted(df.select("category").where(F.col("category").isNotNull()).distinct())
    tree = distinct.split("\n\n")[0]
    # A partial aggregate below the exchange and a final one above it.
    assert tree.count("HashAggregate") == 2 and tree.index("HashAggregate") < tree.index("Exchange")


def test_rows_for_a_store_are_shuffled_once(spark, monkeypatch, scratch):
    """Dealt by time, a transaction's records already share a task, and so do most of a day's rows."""
    from spark_features.plans import store

    plans, write = [], store._write
    monkeypatch.setattr(store, "_write", lambda df, *a: plans.append(formatted(df).split("\n\n")[0]) or write(df, *a))
    rows = spark.range(500).selectExpr("id AS transaction_id", "timestamp_seconds(id * 9000) AS txn_ts", "1.0D AS amount", "timestamp_seconds(id) AS ingest_ts")
    store.create_store(f"{scratch}/store", rows)
    assert store.merge_into_store(spark, f"{scratch}/store", rows, "again") == 52
    assert [p.count("Exchange") for p in plans] == [1, 1, 0]
    files = store.read_store(spark, f"{scratch}/store").inputFiles()
    assert len(files) <= 52 + 8 and store.read_store(spark, f"{scratch}/store").count() == 500
