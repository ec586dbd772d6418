"""Comparison of a Spark job's result with a SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "taste_plays", "mismatch_log", "accepted_log", "track_features",
    "genre_labels", "feature_attributes", "file_listing", "feature_lines",
)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def normalised_rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, root: str, sql: str, rel_tol: float = 1e-6) -> None:
    left = spark_df.toPandas()
    right = duckdb_frame(root, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a = normalised_rows(left)
    b = normalised_rows(right)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
