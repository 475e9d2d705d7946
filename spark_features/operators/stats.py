"""Table-wide statistics: counts, moments, quantiles and vocabularies.

All of them are aggregates whose partial results are computed inside every
task, so no input row is shuffled, a hot key cannot overload one task, and
only a few scalars reach the driver.

Quantiles need more care at scale. Each task sketches its values, groups of
tasks merge their sketches, and one last merge takes a sketch per group, so
an approximate quantile needs a single scan. For an exact one, ``quantiles``
takes a bracket from the sketch and refines it with exact histograms: each
pass counts the values below the current range and groups those inside it
into at most ``buckets`` buckets (log-spaced over wide ranges, equal-width or
one per value over narrow ones), keeping only the buckets that hold the
target ranks. Every pass sends at most ``buckets`` small rows per task and
range, each narrows the range by up to ``buckets`` times, and every count is
exact, so the result never depends on the sketch being right.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_features.functions.columns import valid_double

DEFAULT_BUCKETS = 4096
DEFAULT_RELATIVE_ERROR = 0.001
DEFAULT_MAX_CATEGORIES = 1000


class VocabularyTooLargeError(ValueError):
    """A discovered vocabulary exceeded its limit."""


@dataclass(frozen=True)
class Moments:
    """Count, mean, sample standard deviation and extremes of valid values."""

    n: int
    mean: float | None
    sd: float | None
    min: float | None
    max: float | None


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: every row counted, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sample_deviation(x: Column) -> Column:
    """Sample standard deviation of ``x``; exactly 0 when all its values are equal, without rounding residue."""
    return F.when((F.min(x) == F.max(x)) & (F.count(x) > 1), 0.0).otherwise(F.stddev_samp(x))


def moment_columns(prefix: str, c: str | Column) -> list[Column]:
    """Aggregate columns for ``moments``, to embed in a larger ``agg``."""
    x = valid_double(c)
    return [
        F.count(x).alias(f"{prefix}__n"),
        F.avg(x).alias(f"{prefix}__mean"),
        sample_deviation(x).alias(f"{prefix}__sd"),
        F.min(x).alias(f"{prefix}__min"),
        F.max(x).alias(f"{prefix}__max"),
    ]


def moment_names(prefix: str) -> list[str]:
    """Names of the fields that ``moment_columns`` writes."""
    return [f"{prefix}__{name}" for name in ("n", "mean", "sd", "min", "max")]


def read_moments(row, prefix: str) -> Moments:
    """Read back the fields written by ``moment_columns``."""
    return Moments(
        n=int(row[f"{prefix}__n"]),
        mean=row[f"{prefix}__mean"],
        sd=row[f"{prefix}__sd"],
        min=row[f"{prefix}__min"],
        max=row[f"{prefix}__max"],
    )


def moments(df: DataFrame, columns: Sequence[str] | Mapping[str, str | Column]) -> dict[str, Moments]:
    """Moments of several columns in one pass; NULL and NaN are skipped.

    The standard deviation divides by ``n - 1`` and is None when ``n < 2``.
    """
    named = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    aggs = []
    for i, expr in enumerate(named.values()):
        aggs.extend(moment_columns(f"m{i}", expr))
    row = df.agg(*aggs).first()
    return {name: read_moments(row, f"m{i}") for i, name in enumerate(named)}


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name, n, mean, sd, min_value, max_value``.

    All statistics come from a single aggregate over the table; the one wide
    result row is then unpivoted, which touches no data.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs.extend(moment_columns(f"m{i}", c))
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"m{i}__n").cast("long").alias("n"),
            F.col(f"m{i}__mean").alias("mean"),
            F.col(f"m{i}__sd").alias("sd"),
            F.col(f"m{i}__min").alias("min_value"),
            F.col(f"m{i}__max").alias("max_value"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------------------
# Quantile sketches, merged in two levels


@dataclass(frozen=True)
class Sketch:
    """What one sketch pass learns about the valid values of a column.

    ``approx`` is a data value near the target quantile; ``lo`` and ``hi`` lie to both sides of it.
    """

    n: int
    min: float | None
    max: float | None
    lo: float | None
    approx: float | None
    hi: float | None


def sketch_groups(df: DataFrame) -> int:
    """How many task groups merge quantile sketches first: as many as the session has shuffle partitions.

    A global sketch aggregate merges one partial sketch per task in a single
    final task; grouping the tasks spreads those merges over the cluster.
    """
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def task_group(groups: int) -> Column:
    """The sketch group of the task reading each row."""
    return F.spark_partition_id() % F.lit(groups)


def _sketch_size(relative_error: float) -> Column:
    """Size of a KLL sketch whose rank error stays well below ``relative_error``: about a third of it in 99% of cases."""
    if not 0 < relative_error < 1:
        raise ValueError(f"relative_error must lie in (0, 1), got {relative_error}")
    return F.lit(min(65_535, max(8, math.ceil(16 / relative_error))))


def quantile_sketch_columns(prefix: str, c: str | Column, relative_error: float = DEFAULT_RELATIVE_ERROR) -> list[Column]:
    """Aggregate columns that sketch the values of ``c``, to embed in an aggregate per task group.

    Merge the groups' rows with ``merged_sketch_columns``.
    """
    x = valid_double(c)
    return [
        F.count(x).alias(f"{prefix}__qn"),
        F.min(x).alias(f"{prefix}__qmin"),
        F.max(x).alias(f"{prefix}__qmax"),
        F.kll_sketch_agg_double(x, _sketch_size(relative_error)).alias(f"{prefix}__qsketch"),
    ]


def merged_sketch_columns(prefix: str, p: float, relative_error: float = DEFAULT_RELATIVE_ERROR) -> list[Column]:
    """Aggregate columns that merge the groups' sketches and read the ``p``-quantile from them, for ``read_sketch``."""
    n = F.sum(f"{prefix}__qn")
    sketch = F.kll_merge_agg_double(f"{prefix}__qsketch", _sketch_size(relative_error))
    margin = 2.0 * relative_error
    ranks = F.array(*[F.lit(min(max(r, 0.0), 1.0)) for r in (p - margin, p, p + margin)])
    return [
        n.alias(f"{prefix}__qn"),
        F.min(f"{prefix}__qmin").alias(f"{prefix}__qmin"),
        F.max(f"{prefix}__qmax").alias(f"{prefix}__qmax"),
        F.when(n > 0, F.kll_sketch_get_quantile_double(sketch, ranks)).alias(f"{prefix}__q"),
    ]


def read_sketch(row, prefix: str) -> Sketch:
    """Read back the fields written by ``merged_sketch_columns``; no row counts as no values."""
    if row is None or not row[f"{prefix}__qn"]:
        return Sketch(0, None, None, None, None, None)
    return Sketch(int(row[f"{prefix}__qn"]), row[f"{prefix}__qmin"], row[f"{prefix}__qmax"], *row[f"{prefix}__q"])


def read_grouped_moments(rows: Sequence, prefix: str) -> Moments:
    """Combine per-group ``moment_columns`` rows (Chan's parallel formula)."""
    rows = [r for r in rows if r[f"{prefix}__n"]]
    if not rows:
        return Moments(0, None, None, None, None)
    if len(rows) == 1:
        return read_moments(rows[0], prefix)
    n = sum(int(r[f"{prefix}__n"]) for r in rows)
    mean = sum(int(r[f"{prefix}__n"]) * r[f"{prefix}__mean"] for r in rows) / n
    low, high = min(r[f"{prefix}__min"] for r in rows), max(r[f"{prefix}__max"] for r in rows)
    m2 = 0.0
    for r in rows:
        k, sd, mu = int(r[f"{prefix}__n"]), r[f"{prefix}__sd"], r[f"{prefix}__mean"]
        m2 += (sd * sd * (k - 1) if sd is not None else 0.0) + k * (mu - mean) ** 2
    return Moments(
        n=n,
        mean=mean,
        sd=None if n < 2 else 0.0 if low == high else math.sqrt(m2 / (n - 1)),
        min=low,
        max=high,
    )


# ---------------------------------------------------------------------------
# Exact quantiles by histogram refinement


@dataclass(frozen=True)
class Quantiles:
    """``n`` valid values, their exact ``p``-quantile and a sketched one.

    The sketched value is a data value whose rank lies within
    ``relative_error * n + 1`` of ``p * n``.
    """

    n: int
    exact: float | None
    approx: float | None


def _ordered_key(x: float) -> int:
    """An integer that orders doubles like their values (0.0 and -0.0 equal)."""
    i = struct.unpack(">q", struct.pack(">d", x))[0]
    return i if i >= 0 else -(i & 0x7FFFFFFFFFFFFFFF)


def _doubles_between(a: float, b: float) -> int:
    """How many distinct double values lie in ``[a, b]``."""
    return _ordered_key(b) - _ordered_key(a) + 1


def _spread(v: Column) -> Column:
    """sign(v) * ln(1 + |v|): monotone, and even over many orders of magnitude."""
    return F.signum(v) * F.log1p(F.abs(v))


def _wide(lo: float, hi: float) -> bool:
    if lo > 0:
        return hi / lo > 1024.0
    if hi < 0:
        return lo / hi > 1024.0
    return hi - lo > 2.0


@dataclass
class _Slot:
    """A value range of one column holding ranks still to be resolved."""

    feature: str
    lo: float
    hi: float
    start: int | None  # rank of the first value in range; None until counted
    expected: int | None  # values in range, when known
    targets: list[int]  # 0-based ranks
    linear: bool = False
    widened: bool = False


def _bucket(v: Column, s: _Slot, buckets: int) -> Column:
    """A bucket key that never decreases as ``v`` grows within ``[lo, hi]``."""
    if _doubles_between(s.lo, s.hi) <= buckets:
        return v  # few enough distinct doubles: one bucket per value
    if math.isinf(s.lo) or math.isinf(s.hi):
        # Split off the infinities; the finite values get a finite range next.
        inf = float("inf")
        return F.when(v == F.lit(-inf), F.lit(0.0)).when(v == F.lit(inf), F.lit(2.0)).otherwise(F.lit(1.0))
    if not s.linear and _wide(s.lo, s.hi):
        g_lo = math.copysign(math.log1p(abs(s.lo)), s.lo)
        g_hi = math.copysign(math.log1p(abs(s.hi)), s.hi)
        scale = buckets / (g_hi - g_lo)
        raw = F.floor((_spread(v) - _spread(F.lit(s.lo))) * F.lit(scale))
    else:
        # A range too narrow to divide by only holds values below about
        # 2^-900; scaling them by 2^1000 first is exact and keeps halving exact.
        factor = 1.0 if math.isfinite(buckets / (s.hi * 0.5 - s.lo * 0.5)) else 2.0**1000
        lo, hi = s.lo * factor, s.hi * factor
        scale = buckets / (hi * 0.5 - lo * 0.5)
        if not math.isfinite(scale):
            raise ArithmeticError(f"cannot bucket the range [{s.lo!r}, {s.hi!r}] of {s.feature!r}")
        w = v if factor == 1.0 else v * F.lit(factor)
        raw = F.floor((w * F.lit(0.5) - F.lit(lo * 0.5)) * F.lit(scale))
    return F.least(F.greatest(raw.cast("double"), F.lit(0.0)), F.lit(float(buckets - 1)))


def _refine(s: _Slot, rows: list, n: int, bounds: tuple[float, float], found: dict) -> list[_Slot]:
    """Resolve what one histogram settles for a slot; return follow-up slots."""
    if s.start is None:
        below = sum(r["cnt"] for r in rows if r["pos"] == -1)
        above = sum(r["cnt"] for r in rows if r["pos"] == 1)
        inner = [r for r in rows if r["pos"] == 0]
        within = sum(r["cnt"] for r in inner)
        if below + within + above != n:
            raise RuntimeError(f"the input of {s.feature!r} changed while its quantile was computed")
        if any(not below <= rank < below + within for rank in s.targets):
            if s.widened:
                raise RuntimeError(f"ranks of {s.feature!r} fell outside its full value range")
            return [_Slot(s.feature, bounds[0], bounds[1], None, None, s.targets, widened=True)]
        start = below
    else:
        inner = rows
        if sum(r["cnt"] for r in inner) != s.expected:
            raise RuntimeError(f"the input of {s.feature!r} changed while its quantile was computed")
        start = s.start
    pending: dict[tuple, list[int]] = {}
    for r in sorted(inner, key=lambda r: r["bucket"]):
        cnt, mn, mx = r["cnt"], r["mn"], r["mx"]
        for rank in s.targets:
            if start <= rank < start + cnt:
                if mn == mx or rank == start:
                    found[(s.feature, rank)] = mn
                elif rank == start + cnt - 1:
                    found[(s.feature, rank)] = mx
                else:
                    pending.setdefault((mn, mx, start, cnt), []).append(rank)
        start += cnt
    follow = []
    for (mn, mx, first, cnt), targets in pending.items():
        stuck = (mn, mx) == (s.lo, s.hi)
        if stuck and s.linear:
            raise ArithmeticError(f"cannot narrow the range [{mn!r}, {mx!r}] of {s.feature!r}")
        follow.append(_Slot(s.feature, mn, mx, first, cnt, targets, linear=stuck or s.linear))
    return follow


def _resolve(values: DataFrame, slots: list[_Slot], counts: dict, bounds: dict, buckets: int, multi: bool) -> dict:
    found: dict = {}
    v, feature = F.col("value"), F.col("feature")
    while slots:
        slot_expr = pos_expr = bucket_expr = None
        for i, s in enumerate(slots):
            same = (feature == F.lit(s.feature)) if multi else F.lit(True)
            inside = (v >= F.lit(s.lo)) & (v <= F.lit(s.hi))
            if s.start is None:
                cond = same
                pos = F.when(v < F.lit(s.lo), F.lit(-1)).when(v > F.lit(s.hi), F.lit(1)).otherwise(F.lit(0))
                b = F.when(inside, _bucket(v, s, buckets))
            else:
                cond = same & inside
                pos, b = F.lit(0), _bucket(v, s, buckets)
            if slot_expr is None:
                slot_expr, pos_expr, bucket_expr = F.when(cond, F.lit(i)), F.when(cond, pos), F.when(cond, b)
            else:
                slot_expr = slot_expr.when(cond, F.lit(i))
                pos_expr = pos_expr.when(cond, pos)
                bucket_expr = bucket_expr.when(cond, b)
        hist = (
            values.select(slot_expr.alias("slot"), pos_expr.alias("pos"), bucket_expr.alias("bucket"), v)
            .where(F.col("slot").isNotNull())
            .groupBy("slot", "pos", "bucket")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("value").alias("mn"), F.max("value").alias("mx"))
            .collect()
        )
        by_slot: dict[int, list] = {i: [] for i in range(len(slots))}
        for r in hist:
            by_slot[r["slot"]].append(r)
        slots = [
            follow
            for i, s in enumerate(slots)
            for follow in _refine(s, by_slot[i], counts[s.feature], bounds[s.feature], found)
        ]
    return found


def _long_values(df: DataFrame, named: Mapping[str, str | Column]) -> tuple[DataFrame, bool]:
    """``(feature, value)`` rows of the valid values of every named column."""
    if len(named) == 1:
        (name, expr), = named.items()
        values = df.select(F.lit(name).alias("feature"), valid_double(expr).alias("value"))
        multi = False
    else:
        values = df.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(n).alias("feature"), valid_double(e).alias("value")) for n, e in named.items()]
                )
            )
        )
        multi = True
    return values.where(F.col("value").isNotNull()), multi


def quantiles(
    df: DataFrame,
    columns: Mapping[str, str | Column] | Sequence[str],
    p: float = 0.95,
    *,
    exact: bool = True,
    approx: bool = False,
    relative_error: float = DEFAULT_RELATIVE_ERROR,
    buckets: int = DEFAULT_BUCKETS,
    sketches: Mapping[str, Sketch] | None = None,
) -> dict[str, Quantiles]:
    """Exact and/or sketched ``p``-quantiles of several columns.

    The exact value interpolates linearly at zero-based position
    ``(n - 1) * p`` of the sorted valid (non-null, non-NaN) values; the
    sketched one is a data value whose rank is within
    ``relative_error * n + 1`` of ``p * n``. Both are None when ``n == 0``.

    ``sketches`` may carry the result of a sketch pass the caller already
    ran (``quantile_sketch_columns``, merged and read with ``read_sketch``);
    otherwise one pass computes them, which is all that the sketched value
    needs. Each further pass groups
    the values inside the current ranges into at most ``buckets`` buckets per
    range, so memory in every task and on the driver stays bounded.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError(f"p must lie in [0, 1], got {p}")
    named = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    values, multi = _long_values(df, named)
    if sketches is None:
        groups = (
            values.groupBy("feature", task_group(sketch_groups(df)).alias("group"))
            .agg(*quantile_sketch_columns("s", F.col("value"), relative_error))
        )
        rows = {r["feature"]: r for r in groups.groupBy("feature").agg(*merged_sketch_columns("s", p, relative_error)).collect()}
        sketches = {name: read_sketch(rows.get(name), "s") for name in named}
    slots, counts, bounds = [], {}, {}
    for name in named:
        sk = sketches[name]
        if exact and sk.n:
            counts[name], bounds[name] = sk.n, (sk.min, sk.max)
            below = math.floor((sk.n - 1) * p)
            ranks = sorted({below, min(below + 1, sk.n - 1)}) if (sk.n - 1) * p > below else [below]
            slots.append(_Slot(name, sk.lo, sk.hi, None, None, ranks))
    found = _resolve(values, slots, counts, bounds, buckets, multi) if slots else {}
    result = {}
    for name in named:
        sk, value = sketches[name], None
        if exact and sk.n:
            position = (sk.n - 1) * p
            below = math.floor(position)
            low = found[(name, below)]
            high = found.get((name, below + 1), low)
            value = low + (position - below) * (high - low) if high != low else low
        result[name] = Quantiles(sk.n, value, sk.approx if approx else None)
    return result


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, str | Column] | Sequence[str],
    p: float = 0.95,
    *,
    relative_error: float = DEFAULT_RELATIVE_ERROR,
    buckets: int = DEFAULT_BUCKETS,
    sketches: Mapping[str, Sketch] | None = None,
) -> dict[str, tuple[int, float | None]]:
    """``{name: (n, exact p-quantile)}``; see ``quantiles``."""
    got = quantiles(df, columns, p, relative_error=relative_error, buckets=buckets, sketches=sketches)
    return {name: (q.n, q.exact) for name, q in got.items()}


# ---------------------------------------------------------------------------
# Vocabularies


def vocabulary(df: DataFrame, c: str, max_categories: int = DEFAULT_MAX_CATEGORIES) -> list[str]:
    """Distinct non-null values of ``c`` in ascending code-point order.

    Values compare exactly: case, white space and accents distinguish them.
    The distinct runs as a partial aggregate in each task, so a value held by
    a large share of rows collapses before the shuffle. At most
    ``max_categories + 1`` values reach the driver; more raise an error that
    names the count and the limit.
    """
    distinct = df.select(F.col(c).alias("v")).where(F.col("v").isNotNull()).distinct()
    rows = distinct.limit(max_categories + 1).collect()
    if len(rows) > max_categories:
        total = distinct.count()
        raise VocabularyTooLargeError(
            f"column {c!r} has {total} distinct values, more than the limit of {max_categories}"
        )
    return sorted(r["v"] for r in rows)


def vocabulary_table(df: DataFrame, c: str, max_categories: int = DEFAULT_MAX_CATEGORIES) -> DataFrame:
    """``vocabulary`` as a table of ``(c, position)``, position 1-based."""
    values = vocabulary(df, c, max_categories)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(v, i + 1) for i, v in enumerate(values)], f"`{c}` string, position int"
    )
