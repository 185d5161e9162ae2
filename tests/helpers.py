"""Comparison helpers: Spark results against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

from topuplens.sources.tables import table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6) if math.isfinite(value) else value
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01")) if value == value else value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return normalize(tuple(r) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, columns=None) -> list[tuple]:
    rel = con.sql(sql)
    if columns:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return normalize(rel.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple], float_tol: float = 1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=float_tol, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
