"""Helpers shared by the tests: data folders, small frames and row comparison."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    """A folder of raw tables under TEST_DATA_DIR (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(round(v, 8))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__ if x is not None else "", x if x is not None else 0) for x in row)


def same_rows(actual, expected, tol: float = 1e-6) -> tuple[bool, str]:
    """Compare two bags of rows, ignoring order, with a relative tolerance on floats."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""


def frame(spark, table: str, rows: list[dict]):
    """A raw table built from a few rows (missing columns are NULL), typed by the declared schema."""
    from leadlake.schemas import raw_struct

    schema = raw_struct(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
