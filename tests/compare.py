"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["match_events", "feed_messages", "saved_snapshots", "shot_samples", "state_samples",
          "request_log", "match_lookups", "what_if_shots"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if Path(f"{folder}/{t}.parquet").exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and isinstance(s.dropna().head(1).tolist()[0] if s.notna().any() else None,
                                              datetime.date):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                 atol: float = 1e-9) -> list[str]:
    """Differences between two frames compared by ``key``; empty when they agree."""
    problems = []
    a, e = _normalise(actual), _normalise(expected)
    if sorted(a.columns) != sorted(e.columns):
        return [f"columns differ: {sorted(a.columns)} vs {sorted(e.columns)}"]
    if len(a) != len(e):
        problems.append(f"row count {len(a)} vs {len(e)}")
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    e = e.sort_values(key, na_position="first").reset_index(drop=True)[a.columns]
    if len(a) != len(e):
        ka = set(map(tuple, a[key].astype(str).values))
        ke = set(map(tuple, e[key].astype(str).values))
        problems.append(f"keys only in actual: {list(ka - ke)[:5]}, only expected: {list(ke - ka)[:5]}")
        return problems
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            bad = ~(np.isclose(xv, yv, atol=atol, rtol=0, equal_nan=True))
        else:
            bad = ~((x.astype(object).where(x.notna(), None).values
                     == y.astype(object).where(y.notna(), None).values)
                    | (x.isna().values & y.isna().values))
        if bad.any():
            i = int(np.argmax(bad))
            problems.append(f"{c}: {int(bad.sum())} rows differ, first at key "
                            f"{a.loc[i, key].tolist()}: {x.iloc[i]!r} vs {y.iloc[i]!r}")
    return problems
