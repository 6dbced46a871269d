"""Run reference SQL on DuckDB over a tables folder and compare with a Spark result."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["snap_rows", "agent_rows", "snap_pages", "snap_files", "forecasts", "league_list", "old_list", "marks"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(base: str, sql: str):
    return [tuple(_norm(x) for x in r) for r in duck(base).sql(sql).fetchall()]


def assert_same_rows(df, base: str, sql: str):
    got = Counter(rows_of_spark(df))
    exp = Counter(rows_of_sql(base, sql))
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
