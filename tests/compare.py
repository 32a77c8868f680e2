"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = [
    "appraisal_stats", "tract_relationship", "tract_zip_crosswalk", "listing_metrics",
    "listing_deliveries", "market_tracker", "home_value_index", "postal_codes", "source_manifest", "landed_files",
]

SPARK_TO_DUCK = {
    "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE", "boolean": "BOOLEAN", "int": "INTEGER",
    "array<string>": "VARCHAR[]",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, dt.datetime):
        return (3, v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v)
    return (4, v)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str, check_types: bool = True) -> int:
    """Assert the Spark result equals the SQL result (column names, types, rows)."""
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    if check_types:
        got = [SPARK_TO_DUCK.get(t, t) for _, t in spark_df.dtypes]
        want = [str(t) for t in rel.types]
        assert got == want, (got, want)
    expected = sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()], key=repr)
    actual = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=repr)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)
    return len(actual)
