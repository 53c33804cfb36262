"""Helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, folder: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def duck_rows_from(sql: str, tables: dict):
    """Run ``sql`` over pandas frames registered under their names."""
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame)
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def assert_same(got: Counter, want: Counter):
    """Equal multisets of rows; floats that differ only in the last rounded digit still match."""
    if got == want:
        return
    only_got = sorted((got - want).elements(), key=lambda r: repr(_coarse(r)))
    only_want = sorted((want - got).elements(), key=lambda r: repr(_coarse(r)))
    close = len(only_got) == len(only_want) and all(_close(a, b) for a, b in zip(only_got, only_want))
    assert close, f"only in Spark: {only_got[:5]}\nonly in DuckDB: {only_want[:5]}"
