"""Synthetic transactions: reproducible across partition counts, balanced, in range."""

import math

from pyspark.sql import functions as F

from spark_features.plans.features import FeatureSpec, build_features
from spark_features.sources.parquet import write_table
from spark_features.sources.synthetic import row_ids, split_summary, transactions


def test_same_rows_for_any_partition_count(spark):
    a = transactions(spark, 2000, seed=42, n_partitions=1)
    b = transactions(spark, 2000, seed=42, n_partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = transactions(spark, 2000, seed=43, n_partitions=7)
    assert c.exceptAll(a).count() > 1900


def test_balanced_split_of_23_rows(spark):
    sizes = sorted(r["row_count"] for r in split_summary(row_ids(spark, 23, 10), 10).collect())
    assert sizes == [2] * 7 + [3] * 3


def test_columns_ranges_and_rates(spark):
    n = 100_000
    df = transactions(spark, n, seed=42, n_partitions=8)
    assert df.columns == [
        "user_id", "transaction_id", "amount", "category", "age", "tenure_days", "num_past_txns",
        "avg_past_amount", "is_international", "hour_of_day", "day_of_week", "label",
    ]
    r = df.agg(
        *[F.min(c).alias(f"min_{c}") for c in ("user_id", "transaction_id", "age", "tenure_days", "num_past_txns", "hour_of_day", "day_of_week", "amount")],
        *[F.max(c).alias(f"max_{c}") for c in ("user_id", "transaction_id", "age", "tenure_days", "num_past_txns", "hour_of_day", "day_of_week")],
        F.avg("amount").alias("mean_amount"), F.avg("avg_past_amount").alias("mean_past"),
        F.avg("is_international").alias("intl"), F.avg("label").alias("fraud"),
        F.count_distinct("category").alias("cats"),
        F.sum(F.when(F.col("amount") != F.bround("amount", 2), 1).otherwise(0)).alias("unrounded"),
    ).first()
    assert r["min_user_id"] >= 1 and r["max_user_id"] <= 999_999
    assert r["min_age"] == 18 and r["max_age"] == 79 and r["min_hour_of_day"] == 0 and r["max_hour_of_day"] == 23
    assert r["min_tenure_days"] >= 1 and r["max_tenure_days"] <= 3649 and r["max_day_of_week"] == 6
    assert r["min_amount"] >= 0 and r["unrounded"] == 0 and r["cats"] == 5
    assert abs(r["mean_amount"] - 50) < 4 * 50 / math.sqrt(n)
    assert abs(r["mean_past"] - 45) < 4 * 45 / math.sqrt(n)
    assert abs(r["intl"] - 0.15) < 4 * math.sqrt(0.15 * 0.85 / n)
    assert abs(r["fraud"] - 0.03) < 4 * math.sqrt(0.03 * 0.97 / n)
    assert df.where(F.greatest(*[F.col(c).isNull() for c in df.columns])).count() == 0


def test_generated_files_and_features(spark, scratch):
    out = f"{scratch}/generated"
    write_table(transactions(spark, 1003, seed=1, n_partitions=10), out, inputs=[])
    back = spark.read.parquet(out)
    files = back.inputFiles()
    assert len(files) <= 10 and back.count() == 1003
    counts = [spark.read.parquet(f).count() for f in files]
    assert max(counts) - min(counts) <= 1
    feats = build_features(back, FeatureSpec(threshold="exact"))
    r = feats.agg(
        F.avg("amount_zscore").alias("m"), F.stddev_samp("amount_zscore").alias("s"),
        F.min(sum(F.col(c) for c in feats.columns if c.startswith("cat_"))).alias("lo"),
        F.max(sum(F.col(c) for c in feats.columns if c.startswith("cat_"))).alias("hi"),
    ).first()
    assert abs(r["m"]) < 1e-9 and abs(r["s"] - 1) < 1e-9 and r["lo"] == r["hi"] == 1
