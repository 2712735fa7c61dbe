"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in records)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in Spark {only_a}; only in SQL {only_b}")
