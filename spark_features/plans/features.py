"""The transaction feature table: fit statistics once, then project.

``fit`` reads only the columns the statistics need and returns a few
scalars; ``transform`` is a single projection that carries them as literals,
so applying features adds no shuffle, no join and no Python to the plan.
``build_features`` is both in a row.

The six features, in output order after the input columns minus category:

* ``amount_log``        ln(1 + amount)
* ``amount_zscore``     (amount - mean) / sample sd over the whole table
* ``amount_per_tenure`` amount / (tenure_days + 1)
* ``high_value_flag``   1 when amount is strictly above its 95th percentile
* ``txn_velocity``      num_past_txns / (tenure_days + 1)
* indicators            ``cat_<value>`` columns, or one ``category_flags`` map
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_features.functions.columns import (
    above,
    indicator,
    indicator_map,
    log1p_feature,
    safe_ratio,
    zscore,
)
from spark_features.operators import stats
from spark_features.operators.project import append_columns, check_indicator_names

# The fixed category vocabulary of the transaction table, in indicator order.
DEFAULT_CATEGORIES = ("entertainment", "food", "health", "shopping", "travel")

# Output names of the five numeric features, in output order.
FEATURE_COLUMNS = ("amount_log", "amount_zscore", "amount_per_tenure", "high_value_flag", "txn_velocity")


class MissingColumnError(ValueError):
    """The input lacks a column a feature needs."""


@dataclass(frozen=True)
class FeatureSpec:
    """What to compute and from which columns.

    ``threshold`` chooses the 95th-percentile rule: ``"exact"`` interpolates
    between order statistics, ``"approx"`` takes a sketched data value whose
    rank is within ``relative_error * n`` of the target.

    ``categories`` is the indicator vocabulary; None discovers it from the
    data (sorted, at most ``max_categories``). ``encoding`` is ``"columns"``
    for one ``<prefix>_<value>`` int column per value or ``"map"`` for a
    single ``category_flags`` map column.

    ``flag_null_as_zero`` and ``indicator_null_as_zero`` make an invalid
    amount or a NULL category give 0 instead of NULL.
    """

    amount: str = "amount"
    tenure: str = "tenure_days"
    past_txns: str = "num_past_txns"
    category: str = "category"
    quantile: float = 0.95
    threshold: str = "approx"
    relative_error: float = stats.DEFAULT_RELATIVE_ERROR
    categories: tuple[str, ...] | None = DEFAULT_CATEGORIES
    encoding: str = "columns"
    prefix: str = "cat"
    map_column: str = "category_flags"
    max_categories: int = stats.DEFAULT_MAX_CATEGORIES
    flag_null_as_zero: bool = False
    indicator_null_as_zero: bool = False
    drop_category: bool = True

    def __post_init__(self) -> None:
        if self.threshold not in ("exact", "approx"):
            raise ValueError(f"threshold must be 'exact' or 'approx', got {self.threshold!r}")
        if self.encoding not in ("columns", "map"):
            raise ValueError(f"encoding must be 'columns' or 'map', got {self.encoding!r}")
        if not 0.0 <= self.quantile <= 1.0:
            raise ValueError(f"quantile must lie in [0, 1], got {self.quantile}")

    @property
    def required(self) -> tuple[str, ...]:
        return (self.amount, self.tenure, self.past_txns, self.category)


# The distributed path: sketched threshold, fixed vocabulary, NULL for invalid input.
DISTRIBUTED_SPEC = FeatureSpec()
# The same with the exact interpolated threshold.
EXACT_SPEC = FeatureSpec(threshold="exact")
# The single-machine path: exact threshold, discovered vocabulary as one map,
# and 0 rather than NULL for invalid amounts and categories.
DISCOVERED_SPEC = FeatureSpec(
    threshold="exact",
    categories=None,
    encoding="map",
    flag_null_as_zero=True,
    indicator_null_as_zero=True,
)


@dataclass(frozen=True)
class FeatureStats:
    """Statistics fitted on a table; everything ``transform`` needs."""

    n_rows: int
    n_amounts: int
    mean: float | None
    sd: float | None
    threshold: float | None
    vocabulary: tuple[str, ...]
    p95_exact: float | None = None
    p95_approx: float | None = None


_STATS_SCHEMA = (
    "n_rows bigint, n_amounts bigint, mean double, sd double, threshold double, "
    "vocabulary array<string>, p95_exact double, p95_approx double"
)


def save_stats(spark, fitted: FeatureStats, path: str) -> None:
    """Write fitted statistics as one JSON row to ``path`` (replacing it)."""
    row = (
        fitted.n_rows,
        fitted.n_amounts,
        fitted.mean,
        fitted.sd,
        fitted.threshold,
        list(fitted.vocabulary),
        fitted.p95_exact,
        fitted.p95_approx,
    )
    spark.createDataFrame([row], _STATS_SCHEMA).coalesce(1).write.mode("overwrite").json(path)


def load_stats(spark, path: str) -> FeatureStats:
    """Read statistics written by ``save_stats``."""
    r = spark.read.schema(_STATS_SCHEMA).json(path).first()
    if r is None:
        raise FileNotFoundError(f"no fitted statistics at {path!r}")
    return FeatureStats(
        n_rows=r["n_rows"],
        n_amounts=r["n_amounts"],
        mean=r["mean"],
        sd=r["sd"],
        threshold=r["threshold"],
        vocabulary=tuple(r["vocabulary"] or ()),
        p95_exact=r["p95_exact"],
        p95_approx=r["p95_approx"],
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``MissingColumnError`` naming every absent column.

    Names match case-insensitively, as Spark resolves them.
    """
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"missing required column(s): {', '.join(missing)}")


def fit(df: DataFrame, spec: FeatureSpec = DISTRIBUTED_SPEC, *, both_thresholds: bool = False) -> FeatureStats:
    """Fit the statistics of ``spec`` on ``df``.

    One scan gives the row count, the amount moments and the sketched threshold,
    aggregated per group of tasks first so that no single task merges every
    partial sketch. The exact threshold adds histogram passes over the amount
    column only, usually one. A discovered vocabulary adds one distinct over the
    category column, run alongside. ``both_thresholds`` fits both thresholds.
    """
    require_columns(df, spec.required)
    with ThreadPoolExecutor(max_workers=1) as pool:
        # The vocabulary scan is independent of the amount passes; run it
        # alongside them so the two jobs share the cluster. The thread keeps
        # the caller's job group and scheduler pool.
        vocab_job = None
        if spec.categories is None:
            in_thread = inheritable_thread_target(df.sparkSession)
            vocab_job = pool.submit(in_thread(stats.vocabulary), df, spec.category, spec.max_categories)
        fitted = _fit_amount(df, spec, both_thresholds)
        vocab = tuple(vocab_job.result()) if vocab_job is not None else tuple(spec.categories)
    return replace(fitted, vocabulary=vocab)


def _fit_amount(df: DataFrame, spec: FeatureSpec, both_thresholds: bool) -> FeatureStats:
    groups = stats.sketch_groups(df)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += stats.moment_columns("amt", spec.amount)
    aggs += stats.quantile_sketch_columns("amt", spec.amount, spec.relative_error)
    grouped = df.groupBy(stats.task_group(groups).alias("task_group")).agg(*aggs)
    merged = grouped.agg(
        F.collect_list(F.struct("n_rows", *stats.moment_names("amt"))).alias("groups"),
        *stats.merged_sketch_columns("amt", spec.quantile, spec.relative_error),
    ).first()
    rows, sketch = merged["groups"], stats.read_sketch(merged, "amt")
    m = stats.read_grouped_moments(rows, "amt")
    want_exact = spec.threshold == "exact" or both_thresholds
    want_approx = spec.threshold == "approx" or both_thresholds
    exact, approx = None, None
    if sketch.n:
        q = stats.quantiles(
            df,
            {"amount": F.col(spec.amount)},
            spec.quantile,
            exact=want_exact,
            approx=want_approx,
            relative_error=spec.relative_error,
            sketches={"amount": sketch},
        )["amount"]
        exact, approx = q.exact, q.approx
    return FeatureStats(
        n_rows=sum(int(r["n_rows"]) for r in rows),
        n_amounts=m.n,
        mean=m.mean,
        sd=m.sd,
        threshold=exact if spec.threshold == "exact" else approx,
        vocabulary=(),
        p95_exact=exact,
        p95_approx=approx,
    )


def feature_columns(spec: FeatureSpec, fitted: FeatureStats) -> list[tuple[str, Column]]:
    """``(name, column)`` pairs of the derived columns of ``spec``, in output order."""
    cols = [
        ("amount_log", log1p_feature(spec.amount)),
        ("amount_zscore", zscore(spec.amount, fitted.mean, fitted.sd)),
        ("amount_per_tenure", safe_ratio(spec.amount, spec.tenure)),
        ("high_value_flag", above(spec.amount, fitted.threshold, null_as_zero=spec.flag_null_as_zero)),
        ("txn_velocity", safe_ratio(spec.past_txns, spec.tenure)),
    ]
    return cols + indicator_columns(spec, fitted.vocabulary)


def indicator_columns(spec: FeatureSpec, vocabulary: Sequence[str]) -> list[tuple[str, Column]]:
    """``(name, column)`` pairs of the one-hot columns of ``spec``."""
    if spec.encoding == "map":
        return [(spec.map_column, indicator_map(spec.category, vocabulary, null_as_zero=spec.indicator_null_as_zero))]
    names = [f"{spec.prefix}_{v}" for v in vocabulary]
    check_indicator_names(names)
    return [
        (name, indicator(spec.category, v, null_as_zero=spec.indicator_null_as_zero))
        for v, name in zip(vocabulary, names)
    ]


def transform(df: DataFrame, fitted: FeatureStats, spec: FeatureSpec = DISTRIBUTED_SPEC) -> DataFrame:
    """Append the features to every row in one projection; rows never change.

    Works on batch and streaming DataFrames alike. The category column is
    dropped when ``spec.drop_category``; a feature whose name equals an input
    column replaces it.
    """
    require_columns(df, spec.required)
    return append_columns(df, feature_columns(spec, fitted), drop=[spec.category] if spec.drop_category else [])


def build_features(df: DataFrame, spec: FeatureSpec = DISTRIBUTED_SPEC) -> DataFrame:
    """``transform(df, fit(df, spec), spec)``: the whole feature table."""
    return transform(df, fit(df, spec), spec)
