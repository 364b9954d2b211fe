"""Helpers to run DuckDB statements over Parquet tables and compare results with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.5e}")
    return (x is None, str(x))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, int):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    return x == y


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([list(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Rows of a Spark DataFrame equal the expected rows, in any order."""
    got = spark_rows(spark_df)
    columns = columns or list(spark_df.columns)
    assert list(expected.columns)[: len(columns)] == columns or set(columns) <= set(expected.columns), (
        f"columns differ: {list(expected.columns)} vs {columns}")
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for x, y in zip(a, b):
        assert close(x, y), f"first difference:\n spark    {x}\n expected {y}"
