"""Helpers shared by the tests: DuckDB views over a table folder and frame comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, bool):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat() if not hasattr(v, "hour") or True else v
    if v is pd.NA:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e, a = set(expected), set(actual)
    only_e = [r for r in expected if r not in a][:limit]
    only_a = [r for r in actual if r not in e][:limit]
    return (f"expected {len(expected)} rows, got {len(actual)}\n"
            f"missing: {only_e}\nunexpected: {only_a}")
