"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ["fetch_runs", "performance_rows", "timetable_pages", "bot_users", "subscriptions",
                  "registration_requests", "subscription_requests", "delivery_log"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        if float(v).is_integer():
            return int(v)
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows(df.toPandas())


def sql_rows(base: str, sql: str) -> list[tuple]:
    return rows(duck(base).sql(sql).df())


def assert_same_bag(actual: list[tuple], expected: list[tuple]) -> None:
    if actual == expected:
        return
    sa, se = set(actual), set(expected)
    missing = [r for r in expected if r not in sa][:5]
    extra = [r for r in actual if r not in se][:5]
    raise AssertionError(
        f"{len(actual)} rows vs {len(expected)} expected; missing e.g. {missing}; extra e.g. {extra}")
