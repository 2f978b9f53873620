"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("taxi_fixes", "landing_files", "track_requests", "model_params", "model_configs", "events")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sorted(rows, digits):
    keyed = [(repr(tuple(_norm(v, 9) for v in r)), tuple(_norm(v, 12) for v in r)) for r in rows]
    return [r for _, r in sorted(keyed, key=lambda kv: kv[0])]


def rows_of_spark(df, digits=6):
    cols = df.columns
    return _sorted([tuple(r[c] for c in cols) for r in df.collect()], digits), cols


def rows_of_duck(con, sql, cols, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    out = [dict(zip(names, r)) for r in rel.fetchall()]
    return _sorted([tuple(r[c] for c in cols) for r in out], digits)


def _close(a, b, digits):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** -(digits + 3), abs_tol=10.0 ** -digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same(df, con, sql, digits=6):
    got, cols = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, cols, digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b, digits)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
