"""Comparison of Spark results with SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from trialscope.sources.tables import SCHEMAS

PROJECT_TABLES = tuple(SCHEMAS)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    return value


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The Spark result equals the SQL result as a multiset of rows, same column names."""
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    assert [c.lower() for c in spark_df.columns] == expected_cols
    expected = canon_rows(rel.fetchall())
    actual = canon_rows(tuple(r) for r in spark_df.collect())
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}")
    return sum(expected.values())
