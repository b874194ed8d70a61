"""Compares Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in s_rows] == [tuple(_norm(v) for v in r) for r in d_rows]
        return
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; duckdb only {only_d}")
