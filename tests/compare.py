"""Comparing a Spark result with a DuckDB reference query, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "mail_lines", "review_lines", "topic_lines", "vector_lines", "libsvm_lines",
    "district_stats", "seg_words", "stop_tokens",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, con, sql: str, keys: list[str], tol: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal the SQL's rows (same columns, matched by keys)."""
    cols = spark_df.columns
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    assert want_cols == cols, f"columns differ: {cols} vs {want_cols}"
    want = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    idx = [cols.index(k) for k in keys]
    got.sort(key=lambda r: sort_key([r[i] for i in idx]))
    want.sort(key=lambda r: sort_key([r[i] for i in idx]))
    for g, w in zip(got, want):
        assert all(close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n spark {g}\n duckdb {w}"
    return len(got)
