"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("web_docs", "raw_feed", "annotations", "doc_vectors", "search_requests", "stop_lists", "run_configs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> None:
    if spark_rows == duck_rows:
        return
    s, d = set(spark_rows), set(duck_rows)
    only_s = [r for r in spark_rows if r not in d][:limit]
    only_d = [r for r in duck_rows if r not in s][:limit]
    raise AssertionError(
        f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows\n"
        f"only in spark: {only_s}\nonly in sql: {only_d}")
