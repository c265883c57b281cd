"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("trips_2023", "trips_2024", "trips_2025", "zone_lookup", "zone_shapes", "crz_boundary",
          "weather_responses", "trip_files")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    records = frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_multiset(left: list[tuple], right: list[tuple]) -> bool:
    return sorted(left, key=_sort_key) == sorted(right, key=_sort_key)


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    expected = duckdb_frame(sql, data_dir)
    actual = spark_df.toPandas()
    if list(actual.columns) != list(expected.columns):
        return False, f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a, e = rows_of(actual), rows_of(expected)
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    if not same_multiset(a, e):
        diff = [r for r in a if r not in e][:3]
        return False, f"rows differ, e.g. {diff}"
    return True, "ok"
