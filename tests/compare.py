"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

INPUTS = ("crop_stats", "crop_topic", "rainfall_monthly", "field_readings")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUTS:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    g, e = rows_multiset(got), rows_multiset(expected)
    if g != e:
        extra = list((g - e).items())[:5]
        missing = list((e - g).items())[:5]
        raise AssertionError(
            f"{sum(g.values())} rows vs {sum(e.values())} expected; extra {extra}; missing {missing}"
        )
