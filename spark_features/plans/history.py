"""Account history of every transaction, computed from the records themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_features.functions.columns import valid_double
from spark_features.operators.records import latest_records
from spark_features.operators.running import running_totals

DAY_MICROS = 86_400_000_000


def account_history(records: DataFrame, *, recent_micros: int = DAY_MICROS) -> DataFrame:
    """One row per transaction with what its account had done before.

    Adds ``num_past_txns`` (transactions of the account at an earlier instant), ``avg_past_amount`` (mean of their
    valid amounts) and ``txns_last_day`` (those at most ``recent_micros`` earlier). Redelivered records count once.
    Transactions without an account have NULL in all three.

    Every transaction enters twice: when it happens and when it leaves the recent span. What has come less what has
    gone is then the recent count, so one sorted pass gives all three without comparing rows with each other.
    """
    txns = latest_records(records, ["transaction_id", "txn_ts", "user_id", "amount"])
    x = valid_double("amount")
    at = F.unix_micros("txn_ts")
    came = F.struct(at.alias("at"), F.lit(1).alias("came"), F.lit(0).alias("gone"), x.alias("value"), F.when(x.isNotNull(), 1).otherwise(0).alias("valid"))
    gone = F.struct((at + recent_micros).alias("at"), F.lit(0).alias("came"), F.lit(1).alias("gone"), F.lit(None).cast("double").alias("value"), F.lit(0).alias("valid"))
    moves = txns.select("*", F.inline(F.array(came, gone)))
    sums = {"n_before": "came", "gone_before": "gone", "value_before": "value", "valid_before": "valid"}
    past = running_totals(moves, ["user_id"], "at", sums).where("came = 1")
    known = F.col("user_id").isNotNull()
    return past.select(
        "transaction_id", "txn_ts", "user_id", "amount",
        F.when(known, F.col("n_before")).alias("num_past_txns"),
        F.when(known, F.try_divide("value_before", "valid_before")).alias("avg_past_amount"),
        F.when(known, F.col("n_before") - F.col("gone_before")).alias("txns_last_day"),
    )
