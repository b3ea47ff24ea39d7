"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["bronze_records", "listing_messages", "listing_pages", "service_catalog"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_matches(spark_df, sql: str, data_dir: str, columns: list[str] | None = None) -> int:
    """Assert the two results are equal as multisets of rows; return the count."""
    names, expected = duckdb_rows(sql, data_dir)
    columns = columns or names
    actual = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    index = [names.index(c) for c in columns]
    expected = [tuple(_norm(row[i]) for i in index) for row in expected]
    actual.sort(key=_key)
    expected.sort(key=_key)
    if actual != expected:
        missing = [r for r in expected if r not in actual][:5]
        extra = [r for r in actual if r not in expected][:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(actual)
