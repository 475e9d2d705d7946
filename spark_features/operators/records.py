"""One row per transaction out of deliveries that repeat and correct their records.

A transaction is named by its id and event time together, since ids are reused. Of its records in one delivery the
latest arrival counts, and among equal arrivals the greatest record, column by column (NULL lowest, NaN highest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRANSACTION_KEY = ("transaction_id", "txn_ts")
ARRIVAL = "ingest_ts"


def by_time(df: DataFrame) -> DataFrame:
    """``df`` dealt by ranges of event time and id, so that a day's rows lie in few partitions and a crowded day is split.

    All records of a transaction share a partition: reducing them to one row needs no further shuffle.
    """
    return df.repartitionByRange(*reversed(TRANSACTION_KEY))


def latest_record(columns: Sequence[str]) -> Column:
    """Aggregate that picks a transaction's counting record as a struct; ties are compared in the order of ``columns``."""
    return F.max(F.struct(ARRIVAL, *[c for c in columns if c != ARRIVAL]))


def latest_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``df`` reduced to one row per transaction, with ``columns`` (default: all)."""
    values = [c for c in columns or df.columns if c not in TRANSACTION_KEY]
    one = df.groupBy(*TRANSACTION_KEY).agg(latest_record(values).alias("r"))
    return one.select(*[F.col(c) if c in TRANSACTION_KEY else F.col(f"r.{c}") for c in columns or df.columns])


def _candidates(first: DataFrame, second: DataFrame, *, days_together: bool = False) -> DataFrame:
    """Each transaction's counting record in either delivery, as structs ``a`` and ``b`` (NULL where it has none).

    One shuffle and no join: both deliveries are aggregated together. Each task reduces its own rows first, unless
    ``days_together`` has them dealt by time.
    """
    def record(df: DataFrame) -> Column:
        return F.struct(ARRIVAL, *[c for c in df.columns if c not in (ARRIVAL, *TRANSACTION_KEY)])

    a = first.select(*TRANSACTION_KEY, record(first).alias("a"))
    b = second.select(*TRANSACTION_KEY, record(second).alias("b"))
    both = a.unionByName(b, allowMissingColumns=True)
    return (by_time(both) if days_together else both).groupBy(*TRANSACTION_KEY).agg(F.max("a").alias("a"), F.max("b").alias("b"))


def merge_deliveries(current: DataFrame, delivery: DataFrame, *, from_delivery: Sequence[str] = (), days_together: bool = False) -> DataFrame:
    """One row per transaction of either table, with the columns of ``current``, then those that only ``delivery`` has.

    The record that arrived later wins as a whole, NULLs included; ``delivery`` wins a tie. Columns that ``delivery``
    lacks keep their values from ``current``. Columns that only ``delivery`` has, and those in ``from_delivery``,
    take its values wherever it holds the transaction. Merging the same delivery again changes nothing.
    ``days_together`` leaves each day's rows in few partitions, for writing by day.
    """
    both = _candidates(current, delivery, days_together=days_together)
    newer = F.col("b").isNotNull() & (F.col("a").isNull() | (F.col(f"b.{ARRIVAL}") >= F.col(f"a.{ARRIVAL}")))

    def value(c: str) -> Column:
        if c in TRANSACTION_KEY:
            return F.col(c)
        if c not in delivery.columns:
            return F.col(f"a.{c}")
        if c not in current.columns:
            return F.col(f"b.{c}")
        chosen = F.col("b").isNotNull() if c in from_delivery else newer
        return F.when(chosen, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}"))

    names = [*current.columns, *[c for c in delivery.columns if c not in current.columns]]
    return both.select(*[value(c).alias(c) for c in names])


def changed_records(current: DataFrame, delivery: DataFrame, compared: Sequence[str], shown: Sequence[str]) -> DataFrame:
    """Transactions of both tables whose values in ``compared`` differ, with the names of those columns.

    Adds ``<column>_main`` and ``<column>_late`` for each of ``shown``. NULL equals NULL, NaN equals NaN and 0
    equals -0; text is compared exactly.
    """
    both = _candidates(current, delivery).where("a IS NOT NULL AND b IS NOT NULL")
    names = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in compared]))
    pairs = [F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in shown for side, name in (("a", "main"), ("b", "late"))]
    return both.select(*TRANSACTION_KEY, names.alias("changed_columns"), *pairs).where(F.size("changed_columns") > 0)


def probable_repeats(txns: DataFrame, *, within_seconds: int = 600) -> DataFrame:
    """Transactions that follow one of the same account and amount under another id within a time span.

    ``txns`` holds one row per transaction. Returns each such transaction with the latest one before it that
    matches. NULL accounts and NULL or NaN amounts match nothing.

    Time is cut into buckets as long as the span, and every row also goes into the next bucket, where it is only
    looked back at. All that a row can match is then in its own bucket, so no history of an account is gathered in
    one task, and no pairs are formed: in each bucket the rows are read once in order of time.
    """
    span = within_seconds * 1_000_000
    at = F.unix_micros("txn_ts")
    rows = txns.where("user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)").select(*TRANSACTION_KEY, "user_id", "amount", at.alias("at"))
    bucket = F.floor((F.col("at") - F.pmod(F.col("at"), F.lit(span))) / span)
    spread = rows.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("bucket", bucket + F.col("step"))
    order = Window.partitionBy("user_id", "amount", "bucket").orderBy("txn_ts", "transaction_id")
    previous = F.lag(F.struct("txn_ts", "transaction_id")).over(order)
    # Within a run of one id, what precedes the run is the latest transaction of another id.
    found = spread.withColumn("p", previous).withColumn("p", F.when(F.col("p.transaction_id") != F.col("transaction_id"), F.col("p")))
    found = found.withColumn("p", F.last("p", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where((F.col("step") == 0) & (F.col("at") - F.unix_micros("p.txn_ts") <= span)).select(
        *TRANSACTION_KEY, "user_id", "amount", F.col("p.transaction_id").alias("earlier_transaction_id"), F.col("p.txn_ts").alias("earlier_txn_ts")
    )
