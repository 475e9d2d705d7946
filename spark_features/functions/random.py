"""Reproducible random draws as column expressions.

A draw is a pure function of ``(seed, column name, row id)``: a 64-bit
xxhash of the three, of which the top 52 bits become a uniform value in
(0, 1). Rows therefore never depend on how the ids are partitioned, and any
executor can recompute any row after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def hashed_uniform(seed: int, name: str, row_id: str | Column = "id") -> Column:
    """Uniform double in the open interval (0, 1) for each row id."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit(name), rid), 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """Integer in ``[lo, hi)``, each value with probability ``1 / (hi - lo)``."""
    if hi <= lo:
        raise ValueError(f"need lo < hi, got lo={lo}, hi={hi}")
    span = hi - lo
    offset = F.least(F.floor(u * F.lit(float(span))), F.lit(span - 1))
    return (F.lit(lo) + offset).cast("long")


def exponential(u: Column, scale: float, decimals: int = 2) -> Column:
    """Exponential draw with mean ``scale``, rounded half to even."""
    return F.bround(-F.lit(float(scale)) * F.log(u), decimals)


def choice(u: Column, values: Sequence[str]) -> Column:
    """One of ``values``, each with probability ``1 / len(values)``."""
    if not values:
        raise ValueError("choice needs at least one value")
    k = len(values)
    idx = F.least(F.floor(u * F.lit(float(k))), F.lit(k - 1)).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def weighted_choice(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """One of ``values`` with the given probabilities (normalised to sum 1)."""
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    expr = F.lit(values[-1])
    cumulative = 0.0
    bounds = []
    for w in weights[:-1]:
        cumulative += w / total
        bounds.append(cumulative)
    for v, b in reversed(list(zip(values[:-1], bounds))):
        expr = F.when(u < F.lit(b), F.lit(v)).otherwise(expr)
    return expr
