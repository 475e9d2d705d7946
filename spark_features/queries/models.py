"""Queries that train a fraud classifier on earlier transactions and apply it to later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.plans import fraud
from spark_features.queries.tables import txns

# Transactions before this instant teach the model; the later ones are scored.
TRAINING_END = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Mondays whose weeks are scored by a model of everything before them.
BACKTEST_WEEKS = [dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=i) for i in range(9)]


def fraud_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud scores of the later transactions by a classifier that has only seen the earlier ones."""
    rows = txns(spark, folder)
    model = fraud.train(rows.where(F.col("txn_ts") < F.lit(TRAINING_END)))
    return rows.where(F.col("txn_ts") >= F.lit(TRAINING_END)).select("transaction_id", "txn_ts", "label", fraud.fraud_score(model).alias("fraud_score"))


def fraud_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Week by week, how well a classifier of all earlier transactions recognises the week's fraud."""
    weeks = fraud.backtest(txns(spark, folder), BACKTEST_WEEKS, dt.timedelta(weeks=1))
    day = F.date_from_unix_date((F.unix_seconds("start") / 86400).cast("int"))
    return weeks.select(day.alias("week_start"), *[c for c in weeks.columns if c != "start"])
