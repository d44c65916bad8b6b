"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("posts", "feed_lines", "stored_scores", "campaigns", "lexicon")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)
