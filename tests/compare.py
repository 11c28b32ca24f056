"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "raw_customer",
    "customer_delta",
    "landing_lines",
    "country_alias",
    "orders",
    "customer",
    "nation",
]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    only_spark = list((spark_counter - duck_counter).items())[:limit]
    only_duck = list((duck_counter - spark_counter).items())[:limit]
    return f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    s = spark_rows(df, digits)
    d = duck_rows(con, sql, digits)
    assert s == d, f"{sum(s.values())} Spark rows vs {sum(d.values())} DuckDB rows\n" + diff(s, d)
