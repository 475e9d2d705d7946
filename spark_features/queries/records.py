"""Queries that work on transactions rather than on received records: histories, merged deliveries, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_features.operators.records import changed_records, merge_deliveries, probable_repeats
from spark_features.plans.history import account_history
from spark_features.plans.store import create_store, merge_into_store, read_store
from spark_features.queries.tables import txn_late, txns
from spark_features.sources.workdir import fresh_folder

# Columns whose corrections change features or labels.
CORRECTED_COLUMNS = (
    "user_id", "amount", "category", "age", "tenure_days", "num_past_txns", "is_international", "hour_of_day", "day_of_week", "label",
)

# Each transaction's latest record, then window sums over its account's earlier instants.
ACCOUNT_HISTORY_SQL = """
WITH t AS (
  SELECT transaction_id, txn_ts, user_id, amount FROM txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id, txn_ts
    ORDER BY ingest_ts DESC, user_id DESC NULLS LAST, amount DESC NULLS LAST) = 1)
SELECT transaction_id, txn_ts, user_id, amount,
  CASE WHEN user_id IS NOT NULL THEN count(*) OVER past END AS num_past_txns,
  CASE WHEN user_id IS NOT NULL THEN avg(CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END) OVER past END AS avg_past_amount,
  CASE WHEN user_id IS NOT NULL THEN count(*) OVER day END AS txns_last_day
FROM t
WINDOW past AS (PARTITION BY user_id ORDER BY txn_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       day AS (PARTITION BY user_id ORDER BY txn_ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

# Each delivery's latest record per transaction: ties go to the greatest record in the table's column order.
_CANDIDATES = """
WITH a AS (
  SELECT * FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id, txn_ts ORDER BY ingest_ts DESC,
    user_id DESC NULLS LAST, amount DESC NULLS LAST, category DESC NULLS LAST, age DESC NULLS LAST, tenure_days DESC NULLS LAST,
    num_past_txns DESC NULLS LAST, avg_past_amount DESC NULLS LAST, is_international DESC NULLS LAST, hour_of_day DESC NULLS LAST,
    day_of_week DESC NULLS LAST, label DESC NULLS LAST) = 1),
b AS (
  SELECT * FROM txn_late QUALIFY row_number() OVER (PARTITION BY transaction_id, txn_ts ORDER BY ingest_ts DESC,
    user_id DESC NULLS LAST, amount DESC NULLS LAST, category DESC NULLS LAST, channel DESC NULLS LAST, age DESC NULLS LAST,
    tenure_days DESC NULLS LAST, num_past_txns DESC NULLS LAST, is_international DESC NULLS LAST, hour_of_day DESC NULLS LAST,
    day_of_week DESC NULLS LAST, label DESC NULLS LAST) = 1)"""

# The merged table: the later arrival's values, avg_past_amount and channel from the one delivery that has them.
MERGED_CTE = (
    _CANDIDATES
    + """,
merged AS (
  SELECT transaction_id, """
    + ", ".join(
        f"CASE WHEN b.transaction_id IS NOT NULL AND (a.transaction_id IS NULL OR b.ingest_ts >= a.ingest_ts) THEN b.{c} ELSE a.{c} END AS {c}"
        for c in (*CORRECTED_COLUMNS, "ingest_ts")
    )
    + """, txn_ts, a.avg_past_amount, b.channel, CAST(txn_ts AS DATE) AS event_date
  FROM a FULL JOIN b USING (transaction_id, txn_ts))"""
)

# One row per transaction of either delivery.
MERGED_TRANSACTIONS_SQL = (
    MERGED_CTE
    + """
SELECT transaction_id, user_id, amount, category, age, tenure_days, num_past_txns, avg_past_amount, is_international,
  hour_of_day, day_of_week, label, txn_ts, ingest_ts, channel, event_date FROM merged"""
)

# Transactions of both deliveries whose values differ, with the differing columns' names.
LATE_CORRECTIONS_SQL = (
    _CANDIDATES
    + """
SELECT * FROM (
  SELECT transaction_id, txn_ts, list_filter(["""
    + ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in CORRECTED_COLUMNS)
    + """], lambda x: x IS NOT NULL) AS changed_columns,
    a.amount AS amount_main, b.amount AS amount_late, a.label AS label_main, b.label AS label_late
  FROM a JOIN b USING (transaction_id, txn_ts))
WHERE len(changed_columns) > 0"""
)

# The latest of all earlier matching transactions, found by comparing each with every other of its account and amount.
PROBABLE_REPEATS_SQL = (
    MERGED_CTE
    + """
SELECT y.transaction_id, y.txn_ts, y.user_id, y.amount, x.transaction_id AS earlier_transaction_id, x.txn_ts AS earlier_txn_ts
FROM merged y JOIN merged x ON x.user_id = y.user_id AND x.amount = y.amount AND x.transaction_id <> y.transaction_id
  AND (x.txn_ts, x.transaction_id) < (y.txn_ts, y.transaction_id) AND x.txn_ts >= y.txn_ts - INTERVAL 10 MINUTE
WHERE isfinite(y.amount) OR isinf(y.amount)
QUALIFY row_number() OVER (PARTITION BY y.transaction_id, y.txn_ts ORDER BY x.txn_ts DESC, x.transaction_id DESC) = 1"""
)


def account_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """What each transaction's account had done before it, from the records of the main delivery."""
    return account_history(txns(spark, folder))


def transactions_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the main delivery by event day, merge the late one into the days it touches, and read the store back."""
    store = f"{fresh_folder(spark, 'transaction-store')}/txns"
    create_store(store, txns(spark, folder), extra=["channel string"])
    merge_into_store(spark, store, txn_late(spark, folder), "late", from_delivery=["channel"])
    return read_store(spark, store)


def merged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Both deliveries as one row per transaction, without a store."""
    return merge_deliveries(txns(spark, folder), txn_late(spark, folder))


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose values the late delivery changed, and which columns changed."""
    return changed_records(txns(spark, folder), txn_late(spark, folder), CORRECTED_COLUMNS, ["amount", "label"])


def probable_repeat_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of the same account and amount as an earlier one under another id within ten minutes."""
    return probable_repeats(merged_transactions(spark, folder))
