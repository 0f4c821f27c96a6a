"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from routeprio.schemas import INPUTS


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in INPUTS:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(row) for row in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, sql_rows, label: str = "") -> None:
    got, want = normalise(spark_rows), normalise(sql_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
