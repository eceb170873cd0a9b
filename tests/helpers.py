"""Comparison helpers: Spark results against DuckDB reference SQL or literal rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got_rows, want_rows, columns=None, limit=8):
    got, want = normalised(got_rows), normalised(want_rows)
    if got == want:
        return
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    raise AssertionError(
        f"rows differ (got {sum(got.values())}, want {sum(want.values())}) columns={columns}\n"
        f"missing: {missing}\nextra: {extra}"
    )


def assert_matches_sql(df, data_dir: str, sql: str):
    con = duckdb_over(data_dir)
    result = con.execute(sql)
    want_cols = [d[0] for d in result.description]
    want = result.fetchall()
    assert df.columns == want_cols, f"columns {df.columns} != {want_cols}"
    assert_same_rows(spark_rows(df), want, df.columns)
