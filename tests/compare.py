"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("crash_reports", "weather_daily", "holiday_responses")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    got_cols = spark_df.columns
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = normalize(rel.fetchall())
    got = normalize([tuple(r) for r in spark_df.collect()])
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return f"columns differ: {got_cols} vs {want_cols}"
    if got == want:
        return None
    extra = [r for r in got if r not in set(want)][:limit]
    missing = [r for r in want if r not in set(got)][:limit]
    return f"{len(got)} vs {len(want)} rows; only in spark {extra}; only in sql {missing}"
