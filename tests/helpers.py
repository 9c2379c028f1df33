"""Comparison helpers: Spark results against plain SQL run by DuckDB on the same files."""

from __future__ import annotations

import glob
import math
import os
import re
from decimal import Decimal

import duckdb
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    return duck_connection(folder).execute(sql).fetchdf()


def shuffles_of(df, column: str) -> int:
    """How many shuffles of the plan of ``df`` carry ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"\) Exchange\nInput [^\n]*\b{column}#", plan))


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.date() if v == v.normalize() and v.hour == 0 else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, tol) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)) or hasattr(a, "tolist"):
        return list(a) == list(b)
    return a == b


def mismatches(actual: pd.DataFrame, expected: pd.DataFrame, key, tol: float = 1e-9,
               columns=None) -> dict:
    """Per column, the number of keyed rows whose values differ (plus row-set differences)."""
    key = [key] if isinstance(key, str) else list(key)
    columns = columns or [c for c in expected.columns if c not in key]
    a = actual.copy()
    e = expected.copy()
    for k in key:
        a[k] = a[k].map(_norm).astype(str)
        e[k] = e[k].map(_norm).astype(str)
    merged = a.merge(e, on=key, how="outer", suffixes=("_a", "_e"), indicator=True)
    out = {}
    only = merged[merged["_merge"] != "both"]
    if len(only):
        out["_rows_not_matched"] = len(only)
    both = merged[merged["_merge"] == "both"]
    for c in columns:
        bad = sum(not _same(x, y, tol) for x, y in zip(both[f"{c}_a"], both[f"{c}_e"]))
        if bad:
            out[c] = bad
    return out


def first_mismatch(actual: pd.DataFrame, expected: pd.DataFrame, key, column: str, tol: float = 1e-9):
    key = [key] if isinstance(key, str) else list(key)
    merged = actual.merge(expected, on=key, suffixes=("_a", "_e"))
    for _, row in merged.iterrows():
        if not _same(row[f"{column}_a"], row[f"{column}_e"], tol):
            return row
    return None
