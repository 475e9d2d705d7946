"""Comparison helpers for tests: multiset equality with a float tolerance."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with views txns, txn_late and category_list over ``folder``."""
    con = duckdb.connect()
    for t in ("txns", "txn_late", "category_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        known = s.dropna()
        if len(known) and isinstance(known.iloc[0], datetime.date) and s.dtype == object:
            s = pd.to_datetime(s)
        elif len(known) and isinstance(known.iloc[0], (list, np.ndarray)):
            df[c] = s.map(lambda v: list(v) if isinstance(v, (list, np.ndarray)) else v)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype("int64")
    return df


def frames_differ(a: pd.DataFrame, b: pd.DataFrame, *, rtol: float = 1e-9, atol: float = 1e-9) -> str | None:
    """None when ``a`` and ``b`` hold the same rows in any order, else a reason."""
    a, b = _normalise(a), _normalise(b)
    if sorted(a.columns) != sorted(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    b = b[list(a.columns)]
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    keys = []
    for c in list(a.columns):
        k = "_key_" + c
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            a[c], b[c] = a[c].astype("float64"), b[c].astype("float64")
            a[k], b[k] = a[c].round(6).fillna(-1e300), b[c].round(6).fillna(-1e300)
        else:
            a[k], b[k] = a[c].astype(str), b[c].astype(str)
        keys.append(k)
    a = a.sort_values(keys, kind="mergesort").reset_index(drop=True)
    b = b.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in [c for c in a.columns if not c.startswith("_key_")]:
        if pd.api.types.is_float_dtype(a[c]):
            x, y = a[c].to_numpy(), b[c].to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            if not ok.all():
                i = int(np.where(~ok)[0][0])
                return f"column {c}: {x[i]!r} vs {y[i]!r} ({int((~ok).sum())} rows differ)"
        else:
            x = a[c].astype(str).where(a[c].notna(), "<NULL>").to_numpy()
            y = b[c].astype(str).where(b[c].notna(), "<NULL>").to_numpy()
            if not (x == y).all():
                i = int(np.where(x != y)[0][0])
                return f"column {c}: {x[i]!r} vs {y[i]!r}"
    return None
