"""Helpers that run reference SQL in DuckDB and compare it with Spark output."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from carepath.sources.tables import FEED_TABLES

TABLES = FEED_TABLES + ("clinic_extract", "icd_ranges")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return "<NULL>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<NULL>"
        return f"{round(v, 6):.6f}"
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(int(v))
    try:
        import numpy as np

        if isinstance(v, np.generic):
            v = v.item()
            return _norm(v)
    except ImportError:
        pass
    try:
        import pandas as pd

        if v is pd.NaT:
            return "<NULL>"
    except ImportError:
        pass
    if isinstance(v, int):
        return str(v)
    return str(v)


def rows_of_spark(df, ignore=("load_timestamp",)):
    cols = [c for c in df.columns if c not in ignore]
    return cols, sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return sorted(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


def diff(cols, a, b, limit=5):
    """Empty string when equal, else a short report of differing rows."""
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    out = [f"spark rows {len(a)}, sql rows {len(b)}", f"columns {cols}"]
    out += ["spark only: " + str(r) for r in only_a]
    out += ["sql only:   " + str(r) for r in only_b]
    return "\n".join(out)
