"""Compare a Spark result with reference SQL evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("dial_attempts", "dialer_users", "dim_user", "mailing", "obt_supply",
          "campaign_map", "agent_shifts")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def rows_of_sql(con, sql: str, columns, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall())


def assert_same(df, source_dir: str, sql: str, digits: int = 6) -> None:
    """The Spark DataFrame and the SQL return the same multiset of rows."""
    got = rows_of_spark(df, digits)
    want = rows_of_sql(duck(source_dir), sql, df.columns, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")


def shuffles_of(df) -> list[str]:
    """The lines of a plan that deal rows by key."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
