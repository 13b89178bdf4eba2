"""Comparison of a job's rows with those of a SQL query run in DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("speed_events", "driver_sessions", "category_history", "site_contacts")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return canon_rows([tuple(r) for r in df.collect()])


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    return canon_rows(duck(tables_dir).execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
