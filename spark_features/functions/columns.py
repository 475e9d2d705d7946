"""Column expressions for transaction features.

Every function here returns a ``Column`` built from Spark's own functions, so
features run in the JVM with no Python in the row path, inside whole-stage
code generation except the indicator map, whose higher-order function Spark
evaluates directly. Statistics fitted on the driver enter as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_double(c: str | Column) -> Column:
    """``c`` as a double, with NaN turned into NULL.

    Spark orders NaN above every number and lets it poison sums, so all
    statistics and features treat NaN exactly like a missing value.
    """
    return F.nanvl(_col(c).cast("double"), _null_double())


def log1p_feature(c: str | Column) -> Column:
    """``ln(1 + x)``; NULL for NULL, NaN and any ``x <= -1``."""
    x = valid_double(c)
    return F.when(x > -1.0, F.log1p(x))


def safe_ratio(num: str | Column, den: str | Column, offset: float = 1.0) -> Column:
    """True division ``num / (den + offset)`` as a double.

    NULL when either side is NULL or NaN, or when the divisor is zero
    (``den == -offset``): a zero divisor never raises an error or gives an
    infinity. An infinite numerator stays infinite.
    """
    return F.try_divide(valid_double(num), valid_double(den) + F.lit(float(offset)))


def zscore(c: str | Column, mean: float | None, sd: float | None) -> Column:
    """``(x - mean) / sd``; NULL when ``x`` is invalid or ``sd`` is NULL or 0."""
    if mean is None or sd is None or sd == 0.0:
        return _null_double()
    return (valid_double(c) - F.lit(float(mean))) / F.lit(float(sd))


def above(c: str | Column, threshold: float | None, *, null_as_zero: bool = False) -> Column:
    """1 where ``x > threshold``, else 0, as an int.

    Invalid ``x`` (NULL or NaN) or a NULL threshold gives NULL, or 0 when
    ``null_as_zero`` is set.
    """
    if threshold is None:
        flag = F.lit(None).cast("int")
    else:
        flag = (valid_double(c) > F.lit(float(threshold))).cast("int")
    return F.coalesce(flag, F.lit(0)) if null_as_zero else flag


def indicator(c: str | Column, value: str, *, null_as_zero: bool = False) -> Column:
    """1 where the string column equals ``value`` exactly, else 0, as an int.

    The comparison is byte for byte: case, white space and accents count.
    """
    flag = (_col(c) == F.lit(value)).cast("int")
    return F.coalesce(flag, F.lit(0)) if null_as_zero else flag


def indicator_map(c: str | Column, vocabulary: Sequence[str], *, null_as_zero: bool = True) -> Column:
    """A ``map<string,int>`` with one key per vocabulary value.

    Each key maps to that value's indicator. The keys form one constant map
    whose values are replaced row by row, so no map is rebuilt or checked
    for duplicate keys per row.
    """
    if not vocabulary:
        return F.create_map().cast("map<string,int>")
    template = F.create_map(*[x for v in vocabulary for x in (F.lit(v), F.lit(0))])
    category = _col(c)

    def flag(key: Column, _: Column) -> Column:
        hit = (category == key).cast("int")
        return F.coalesce(hit, F.lit(0)) if null_as_zero else hit

    return F.transform_values(template, flag)
