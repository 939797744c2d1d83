"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLE_NAMES = [
    "click_log", "stream_events", "flower_samples", "scoring_requests", "training_runs",
    "model_weights", "eval_scores", "registry_events", "registry_requests",
]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        if math.isnan(v):
            return (3, 0)
        return (1, round(v, 6))
    if isinstance(v, (int, bool)):
        return (1, v)
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (2, str(v))


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(actual, expected, columns=None, rel=1e-7):
    """Multiset equality with a relative tolerance on floats."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: tuple(_sort_key(v) for v in r))
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: tuple(_sort_key(v) for v in r))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, rel), f"row {i} differs ({columns}):\n spark  {x}\n duckdb {y}"


def assert_matches_sql(df, folder, sql, rel=1e-7):
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(spark_rows(df), expected, cols, rel)
