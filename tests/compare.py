"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = [f"{f}_{k}" for k in ("components", "readings", "corrections") for f in ("power", "speed", "temp", "vibration")]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "NaN"
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = (v - v.utcoffset()).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        # Dates and midnight timestamps compare alike; column types are checked separately.
        return datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray, dict)) and pd.isna(x)) else x,
                               digits) for x in rec))
    return out


def _sort_key(r: tuple) -> tuple:
    # Floats sort coarsely so values differing in the last digits line up.
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in r)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, sql: str, base: str, digits: int = 9, tol: float = 1e-6) -> int:
    """Spark rows equal the reference rows as multisets, floats within ``tol`` (relative)."""
    got = spark_df.toPandas()
    con = duck(base)
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a = sorted(rows(got, cols, digits), key=_sort_key)
    b = sorted(rows(want, cols, digits), key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{len(a)} vs {len(b)} rows; first differences (spark, reference): {bad[:3]}")
    return len(a)
