"""Column-appending operators: one-hot encoding and standardisation.

Each is a single projection after, at most, one small aggregate, so rows
are never shuffled or dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_features.functions.columns import indicator, indicator_map, zscore
from spark_features.operators import stats


def column(name: str) -> Column:
    """A column reference that takes ``name`` literally, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def check_indicator_names(names: Sequence[str]) -> None:
    """Refuse indicator names that Spark would resolve to the same column."""
    seen: dict[str, str] = {}
    for name in names:
        key = name.lower()
        if key in seen:
            raise ValueError(f"indicator columns {seen[key]!r} and {name!r} collide; Spark ignores case in names")
        seen[key] = name


def append_columns(df: DataFrame, new: Sequence[tuple[str, Column]], drop: Sequence[str] = ()) -> DataFrame:
    """One ``select`` that keeps the input columns and appends ``new``.

    A new column whose name equals an input column (ignoring case, as Spark
    resolves names) takes that column's place; ``drop`` names are removed,
    and a name that does not exist is ignored.
    """
    replaced = {name.lower(): (name, col) for name, col in new}
    dropped = {d.lower() for d in drop}
    out: list[Column] = []
    for c in df.columns:
        key = c.lower()
        if key in dropped and key not in replaced:
            continue
        if key in replaced:
            name, col = replaced.pop(key)
            out.append(col.alias(name))
        else:
            out.append(column(c))
    out.extend(col.alias(name) for name, col in new if name.lower() in replaced)
    return df.select(*out)


def one_hot(
    df: DataFrame,
    column: str,
    categories: Sequence[str] | None = None,
    *,
    prefix: str = "cat",
    drop: bool = True,
    null_as_zero: bool = False,
    as_map: str | None = None,
    max_categories: int = stats.DEFAULT_MAX_CATEGORIES,
) -> DataFrame:
    """One indicator per category value, appended after the other columns.

    ``categories`` fixes the vocabulary and its order: a listed value absent
    from the data still gets a column of 0s, an unlisted value gets all 0s.
    None discovers the sorted distinct non-null values (one extra distinct
    over ``column``). A NULL category gives NULL indicators, or 0 with
    ``null_as_zero``. ``as_map`` names a single ``map<string,int>`` column to
    hold the indicators instead of one ``<prefix>_<value>`` column each.
    """
    vocab = list(categories) if categories is not None else stats.vocabulary(df, column, max_categories)
    if as_map is not None:
        new = [(as_map, indicator_map(column, vocab, null_as_zero=null_as_zero))]
    else:
        names = [f"{prefix}_{v}" for v in vocab]
        check_indicator_names(names)
        new = [(n, indicator(column, v, null_as_zero=null_as_zero)) for v, n in zip(vocab, names)]
    return append_columns(df, new, drop=[column] if drop else [])


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    *,
    suffix: str = "_zscore",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Z-score several columns against their whole-table moments.

    One aggregate fits the mean and sample standard deviation of every
    column (NULL and NaN skipped); one projection then appends
    ``<column><suffix>``, NULL where the value is invalid or the deviation is
    NULL or 0. ``keep`` selects the input columns to carry along (all when
    None).
    """
    fitted = stats.moments(df, list(columns))
    new = [(f"{c}{suffix}", zscore(c, fitted[c].mean, fitted[c].sd)) for c in columns]
    if keep is None:
        return append_columns(df, new)
    return df.select(*[column(k) for k in keep], *[col.alias(name) for name, col in new])
