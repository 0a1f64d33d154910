"""Comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ticks", "daily_bars", "index_levels", "security_master", "portfolio_members", "sector_limits",
          "param_grid", "candle_payloads", "account_snapshots", "order_fills"]


def duckdb_rows(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if len(s) and isinstance(s.iloc[0], (np.ndarray, list)):
            out[c] = s = s.map(tuple)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") and not isinstance(
            s.dropna().iloc[0], pd.Timestamp
        ):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal values row by row after
    sorting on every non-float column (floats compared with a tolerance)."""
    got, want = _normalise(got), _normalise(want[list(got.columns)])
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    keys = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c])]
    floats = [c for c in got.columns if c not in keys]
    if not keys:
        keys = list(got.columns)
    got = got.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    for c in keys:
        a, b = got[c].tolist(), want[c].tolist()
        bad = [i for i, (x, y) in enumerate(zip(a, b)) if not (x == y or (pd.isna(x) and pd.isna(y)))]
        assert not bad, f"column {c} differs at rows {bad[:5]}: {[a[i] for i in bad[:3]]} vs {[b[i] for i in bad[:3]]}"
    for c in floats:
        a = got[c].to_numpy(dtype=float)
        b = want[c].to_numpy(dtype=float)
        both_nan = np.isnan(a) & np.isnan(b)
        close = np.isclose(a, b, rtol=rel, atol=abs_) | both_nan
        bad = np.nonzero(~close)[0]
        assert not len(bad), f"column {c} differs at rows {bad[:5].tolist()}: {a[bad[:3]]} vs {b[bad[:3]]}"


def isclose(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
