"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["demand_long", "demand_wide", "event_calendar", "promo_weeks"]


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v, 17) for v in rec))
    # Sort on coarsely rounded numbers so that last-digit noise cannot reorder rows.
    return sorted(out, key=lambda r: tuple((x is None, str(_norm(x, 6) if isinstance(x, float) else x)) for x in r))


def _same(x, y, digits: int) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        tol = 10.0 ** (1 - digits)
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    return x == y


def assert_same(spark_df, sql: str, folder: str, digits: int = 9) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows(got, list(got.columns), digits), rows(want, list(want.columns), digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    mismatches = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(p, q, digits) for p, q in zip(x, y))]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
