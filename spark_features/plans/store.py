"""A transaction store divided by event day, and deliveries merged into it.

A merge first writes the new contents of the days it touches to a folder beside the store, then notes that they are
complete, and only then replaces those days. A stop before the note leaves the store as it was; after it, running the
merge again finishes the replacement. Either way the rerun ends with the complete result.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.operators.records import by_time, latest_records, merge_deliveries

DAY = "event_date"
_NOTE = "staged string, days array<date>"


def event_day(ts: str = "txn_ts") -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    at = F.unix_micros(ts)
    return F.date_from_unix_date(((at - F.pmod(at, F.lit(86_400_000_000))) / 86_400_000_000).cast("int"))


def _write(df: DataFrame, path: str, mode: str) -> None:
    """Write whole days. ``df`` must hold each day's rows in few partitions, since every partition writes a file per day."""
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def create_store(path: str, records: DataFrame, *, extra: Sequence[str] = ()) -> None:
    """Start a store at the new folder ``path``: one row per transaction of ``records``.

    ``extra`` declares columns, as in ``"channel string"``, that only later deliveries fill.
    """
    rows = latest_records(by_time(records))
    for column in extra:
        name, kind = column.split(maxsplit=1)
        rows = rows.withColumn(name, F.lit(None).cast(kind))
    _write(rows.withColumn(DAY, event_day()), path, "errorifexists")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's rows, one per transaction."""
    return spark.read.parquet(path)


def _note(spark: SparkSession, path: str):
    """What an earlier run noted at ``path``; None if it didn't get that far."""
    try:
        return spark.read.schema(_NOTE).json(path).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_into_store(spark: SparkSession, path: str, delivery: DataFrame, name: str, *, from_delivery: Sequence[str] = ()) -> int:
    """Merge ``delivery`` into the store and return how many days it touched; the other days' files stay as they are.

    ``name`` identifies the delivery. After a stop, call again with the same name to finish; a finished delivery is
    not merged twice. One merge may run at a time. See ``merge_deliveries`` for which values win.
    """
    log = posixpath.join(path.rstrip("/") + "-merges", name)
    done, ready = _note(spark, f"{log}/done"), _note(spark, f"{log}/ready")
    if done is not None:
        return len(done["days"])
    if ready is None:
        ready = stage_merge(spark, path, delivery, log, from_delivery=from_delivery)
    if ready["days"]:
        # Repeating this gives the same store, so a rerun may do it again. Each staged file holds one day: no shuffle is needed.
        _write(spark.read.parquet(ready["staged"]), path, "overwrite")
    _put_note(spark, f"{log}/done", ready["staged"], ready["days"])
    return len(ready["days"])


def _put_note(spark: SparkSession, path: str, staged: str, days: list) -> None:
    spark.createDataFrame([(staged, days)], _NOTE).coalesce(1).write.mode("append").json(path)


def stage_merge(spark: SparkSession, path: str, delivery: DataFrame, log: str, *, from_delivery: Sequence[str] = ()):
    """Write the touched days' new contents beside the store and note them as ready; the store isn't changed."""
    # A list of days: it grows with the calendar, not with the rows.
    days = [r[DAY] for r in delivery.select(event_day().alias(DAY)).distinct().collect()]
    staged = f"{log}/staged-{uuid.uuid4().hex}"
    dated = [d for d in days if d is not None]
    touched = F.col(DAY).isin(dated) | F.col(DAY).isNull() if len(dated) < len(days) else F.col(DAY).isin(dated)
    current = read_store(spark, path).where(touched).drop(DAY)
    merged = merge_deliveries(current, delivery, from_delivery=from_delivery, days_together=True)
    _write(merged.withColumn(DAY, event_day()), staged, "errorifexists")
    _put_note(spark, f"{log}/ready", staged, days)
    return _note(spark, f"{log}/ready")

