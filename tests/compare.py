"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from tardy.sources.tables import RAW_TABLES


def duckdb_rows(data_dir: str, sql: str, tables: Iterable[str] = RAW_TABLES) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with each raw table registered as a view of its Parquet file."""
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(r) for r in result.fetchall()]


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return (2, "nan")
        return (3, f"{float(value):.6e}")
    if isinstance(value, datetime):
        return (4, value.isoformat())
    return (5, str(value))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(
    actual: DataFrame | list[tuple],
    expected: list[tuple],
    columns: list[str] | None = None,
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
) -> None:
    """Assert two results hold the same rows in any order, floats within tolerance."""
    if isinstance(actual, DataFrame):
        if columns is not None:
            assert actual.columns == columns, f"columns differ: {actual.columns} != {columns}"
        actual = [tuple(r) for r in actual.collect()]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
    e_sorted = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (x, y) in enumerate(zip(a_sorted, e_sorted)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        for j, (p, q) in enumerate(zip(x, y)):
            assert _close(p, q, rel, abs_tol), f"row {i} column {j}: {p!r} != {q!r}\n  actual   {x}\n  expected {y}"
