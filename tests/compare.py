"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ["log_lines", "roster_lines", "companies", "committers", "repositories", "commits"]


def _norm(value):
    if isinstance(value, _dt.datetime) and value.tzinfo is not None:
        return value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, base_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(base_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got_n, exp_n = normalise(got), normalise(expected)
    if got_n != exp_n:
        missing = [r for r in exp_n if r not in got_n][:5]
        extra = [r for r in got_n if r not in exp_n][:5]
        raise AssertionError(f"rows differ: {len(got_n)} vs {len(exp_n)}; "
                             f"missing {missing}; extra {extra}")
