"""Multiset comparison of a Spark result with a DuckDB reference result over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "stations", "gates", "track_sections", "timetable", "rolling_stock", "surcharges", "corridors",
    "overload_list", "fare_taps", "legacy_taps", "od_demand", "feed_messages",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{round(v, digits):.{digits}f}"
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x, digits) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_norm(x, digits)}" for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return str(v)


def spark_rows(df, digits=6):
    cols = df.columns
    return cols, sorted(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def duck_rows(con, sql, digits=6):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted(tuple(_norm(v, digits) for v in row) for row in res.fetchall())


def assert_same(df, con, sql, digits=6):
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    diff = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not diff, diff[:5]
