"""Helpers for comparing Spark results with DuckDB results or hand-made expectations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "post_corpus", "post_stream", "scored_posts", "letter_files", "model_responses", "records_done",
    "match_sheet", "match_table", "geocodes", "departments", "boundaries", "portfolio_items",
]


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in df.collect())


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly reference ({sum((b - a).values())}): {only_b}"
