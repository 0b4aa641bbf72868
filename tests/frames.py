"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ["log_lines", "log_archive", "file_ledger", "rollup_history", "report_requests",
                "ip_blocks", "country_coords"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "hour") and hasattr(v, "year"):
        v = pd.Timestamp(v)
        return v.tz_convert(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, float) else f"{x:.4f}") for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) \
            if pd.Timestamp(a).tzinfo or pd.Timestamp(b).tzinfo else pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, max_report: int = 5) -> list[str]:
    """Compare as multisets of rows over the Spark result's columns; returns problems."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    bad = 0
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= max_report:
                problems.append(f"got  {a}\nwant {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
