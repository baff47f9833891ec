"""Comparing a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["readings", "stream_records", "csv_lines", "limit_lines", "alert_envelopes", "send_faults"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def close(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol * max(1.0, abs(x)):
                return False
        elif x != y:
            return False
    return True


def diff(spark_rows, duck_rows, tol=1e-6):
    """Rows in one list but not the other, as multisets. Exact matches are
    removed first; the rest are paired up within a float tolerance."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    left, right = list((a - b).elements()), list((b - a).elements())
    only_left = []
    for r in left:
        for i, s in enumerate(right):
            if close(r, s, tol):
                right.pop(i)
                break
        else:
            only_left.append(r)
    return only_left, right


def assert_same(spark_df, con, sql, columns, tol=1e-6):
    a = rows_of_spark(spark_df, columns)
    b = rows_of_duck(con, sql, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    left, right = diff(a, b, tol)
    assert not left and not right, f"only in spark: {left[:5]}; only in sql: {right[:5]}"
