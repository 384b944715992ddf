"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ["credit_snapshots", "demographics", "zip_geography", "region_zips", "zip_shapes", "demographic_listings",
          "zip_assignments"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], tol: float = 1e-6, key_digits: int = 1,
                     ordered: bool = False) -> None:
    """Equal as multisets (or as sequences when ``ordered``), floats within ``tol`` (relative)."""
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    a = [tuple(_norm(x, 9) for x in r) for r in spark_rows]
    b = [tuple(_norm(x, 9) for x in r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=lambda r: _sort_key(tuple(_norm(x, key_digits) for x in r)))
        b = sorted(b, key=lambda r: _sort_key(tuple(_norm(x, key_digits) for x in r)))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"


def shuffles(df) -> int:
    """Shuffles in the plan of ``df``, as Spark first plans it."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
