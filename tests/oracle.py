"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _rows(records, digits: int):
    rows = [tuple(_norm(v, digits) for v in rec) for rec in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_matches(spark_df, sql: str, tables_dir: str, digits: int = 6, rel: float = 1e-9) -> None:
    """Rows of ``spark_df`` equal the statement's rows in any order.

    Rows are paired after sorting on values with floats rounded to ``digits``
    significant digits; paired floats must agree to ``rel`` relative error.
    """
    cols = spark_df.columns
    table = spark_df.toArrow()
    got = [tuple(r[c] for c in cols) for r in table.to_pylist()]
    con = duckdb_connection(tables_dir)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    assert sorted(want_cols) == sorted(cols), f"columns differ: spark {cols} vs sql {want_cols}"
    idx = [want_cols.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in cur.fetchall()]
    g, w = _paired(got, digits), _paired(want, digits)
    assert len(g) == len(w), f"row count: spark {len(g)} vs sql {len(w)}"
    for (_, a), (_, b) in zip(g, w):
        assert _close(a, b, rel), f"first differing row:\n spark {a}\n sql   {b}"


def _paired(records, digits: int):
    exact = [tuple(_norm(v, 17) for v in rec) for rec in records]
    keyed = [(tuple(_norm(v, digits) for v in rec), e) for rec, e in zip(records, exact)]
    order = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r[0])
    return sorted(keyed, key=order)
