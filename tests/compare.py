"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal

import duckdb

TABLES = [
    "raw_tickets",
    "landing_files",
    "vendor_responses",
    "batch_audit",
    "status_updates",
    "cursor_proposals",
    "watermarks",
    "vendor_records",
    "api_replies",
]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    return sorted((tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()), key=_key)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=_key)


def assert_same(df, tables_dir: str, sql: str) -> None:
    got, expected = spark_rows(df), duckdb_rows(tables_dir, sql)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:3]
        extra = [r for r in got if r not in set(expected)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
