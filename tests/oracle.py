"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and hasattr(v, "ndim"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):  # dates come as timestamps from one side
        return pd.Timestamp(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    left = spark_df.toPandas()
    right = con.execute(sql).fetchdf()
    cols = columns or list(left.columns)
    assert list(right.columns) == cols or set(right.columns) >= set(cols), (list(right.columns), cols)
    left, right = left[cols], right[cols]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    lr, rr = rows_of(left), rows_of(right)
    for a, b in zip(lr, rr):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
