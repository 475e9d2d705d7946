"""Checks on incoming transactions: clean rows go on to the feature jobs, the rest to quarantine with reasons."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spark_features.plans.features import DEFAULT_CATEGORIES
from spark_features.sources.parquet import write_table


def _within(c: str, low: int, high: int) -> Column:
    return F.col(c).between(low, high)


def _finite_amount(c: str) -> Column:
    return (F.col(c) >= 0) & (F.col(c) < float("inf"))  # NaN is greater than infinity


def transaction_rules() -> dict[str, Column]:
    """The value ranges that the feature jobs expect, by column. A condition that comes out NULL counts as broken.

    An open case has no label yet, and an account without earlier transactions has no mean of them.
    """
    return {
        "user_id": F.col("user_id").isNotNull(),
        "amount": _finite_amount("amount"),
        "category": F.col("category").isin(*DEFAULT_CATEGORIES),
        "age": _within("age", 18, 79),
        "tenure_days": _within("tenure_days", 1, 3649),
        "num_past_txns": _within("num_past_txns", 0, 499),
        "avg_past_amount": F.when(F.col("avg_past_amount").isNull(), F.col("num_past_txns") == 0).otherwise(_finite_amount("avg_past_amount")),
        "is_international": _within("is_international", 0, 1),
        "hour_of_day": _within("hour_of_day", 0, 23),
        "day_of_week": _within("day_of_week", 0, 6),
        "label": F.col("label").isNull() | _within("label", 0, 1),
    }


def violations(df: DataFrame, rules: Mapping[str, Column]) -> Column:
    """Names of the columns that break their rule, in the table's column order."""
    broken = [F.when(~F.coalesce(rules[c], F.lit(False)), F.lit(c)) for c in df.columns if c in rules]
    return F.array_compact(F.array(*broken))


@dataclass(frozen=True)
class ScreeningSummary:
    """How many rows went where."""

    clean_rows: int
    quarantined_rows: int
    clean_path: str
    quarantine_path: str


def screen(df: DataFrame, clean_path: str, quarantine_path: str, rules: Mapping[str, Column] | None = None, *, column: str = "violations") -> ScreeningSummary:
    """Write the sound rows of ``df`` to one Parquet folder and the others, with the broken columns' names, to another.

    Clean rows keep exactly the columns of ``df``, so their folder can be the input of a feature job. Every row goes
    to one of the two. Each folder is one pass over the input, which is cheaper than keeping a marked copy for both,
    and each pass counts its rows as it writes them. A rerun replaces both folders.
    """
    checked = df.withColumn(column, violations(df, rules or transaction_rules()))
    counts = {}
    for path, part in ((clean_path, checked.where(F.size(column) == 0).drop(column)), (quarantine_path, checked.where(F.size(column) > 0))):
        seen = Observation()
        write_table(part.observe(seen, F.count(F.lit(1)).alias("rows")), path)
        counts[path] = int(seen.get["rows"])
    return ScreeningSummary(counts[clean_path], counts[quarantine_path], clean_path, quarantine_path)

