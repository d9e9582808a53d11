"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["sensor_log", "machines", "sensor_frames", "upload_requests", "sheet_rows"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if type(v) is dt.date:  # DuckDB's frames hold dates as midnights
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not hasattr(v, "item")) or \
            (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False):
        out.append(tuple(None if (x is pd.NaT) else _norm(x) for x in rec))
    return out


def assert_same(spark_df, duck_pdf: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, same rows (matched by key), doubles within tolerance."""
    columns = list(spark_df.columns)
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    mine = spark_df.toPandas()
    left = {tuple(r[columns.index(k)] for k in key): r for r in rows(mine, columns)}
    right = {tuple(r[columns.index(k)] for k in key): r for r in rows(duck_pdf, columns)}
    assert len(left) == len(mine), "duplicate keys in the Spark result"
    assert len(right) == len(duck_pdf), "duplicate keys in the DuckDB result"
    missing = set(right) - set(left)
    extra = set(left) - set(right)
    assert not missing and not extra, (sorted(missing, key=str)[:5], sorted(extra, key=str)[:5])
    bad = []
    for k, a in left.items():
        b = right[k]
        for c, x, y in zip(columns, a, b):
            if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
                ok = all((a is None and b is None) or (a is not None and b is not None and
                         math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)) for a, b in zip(x, y))
            elif isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) or (math.isinf(x) and x == y)
            else:
                ok = x == y
            if not ok:
                bad.append((k, c, x, y))
    assert not bad, bad[:10]
