"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("shot_attempts", "allstar_roster", "allstar_selections", "teams", "season_file_lines")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(x) for x in row) for row in rel.fetchall())
