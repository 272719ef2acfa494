"""Result comparison helpers for the oracle tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "ledgerkit", "plans", "sql")


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(os.path.splitext(os.path.basename(p))[0] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(spark_rows: Counter, oracle_rows: Counter, label: str) -> None:
    if spark_rows == oracle_rows:
        return
    only_spark = list((spark_rows - oracle_rows).elements())[:5]
    only_oracle = list((oracle_rows - spark_rows).elements())[:5]
    raise AssertionError(
        f"{label}: {sum(spark_rows.values())} rows vs oracle {sum(oracle_rows.values())}\n"
        f"only in Spark: {only_spark}\nonly in oracle: {only_oracle}"
    )
