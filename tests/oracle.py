"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view \"{name}\" as select * from read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "t", str(x)) for x in row)


def _sorted(rows, places):
    raw = [tuple(_norm(v, 12) for v in r) for r in rows]
    return sorted(raw, key=lambda r: _key(tuple(_norm(v, places) for v in r)))


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, places=6):
    return _sorted(df.collect(), places)


def rows_of_sql(con, sql, places=6):
    return _sorted(con.sql(sql).fetchall(), places)


def assert_same(df, con, sql, places=6, tol=1e-9):
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y, tol) for x, y in zip(g, w)), \
            f"first difference: spark {g} vs sql {w}"
