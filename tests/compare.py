"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("edge_lines", "follow_events", "accounts", "job_requests")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when the two frames hold the same rows (floats within ``rel``), else a reason."""
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra, rb = rows(a), rows(b)
    if len(ra) != len(rb):
        return f"row counts differ: {len(ra)} vs {len(rb)}"
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row differs: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return f"row differs: {x} vs {y}"
            elif u != v:
                return f"row differs: {x} vs {y}"
    return None
