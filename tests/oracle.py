"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet inputs."""

from __future__ import annotations

import math
import os

import duckdb

INPUT_TABLES = ("estimates", "fx_rates", "holdings", "factors", "class_links",
                "fund_links", "fund_returns")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if hasattr(v, "is_finite") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float)
                 else (1, f"{v:.6g}") for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same(df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9,
                check_columns: bool = True):
    """Assert equal column names and equal rows, ignoring row order."""
    dcols, drows = duckdb_rows(sql, data_dir)
    scols = df.columns
    if check_columns:
        assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    srows = [tuple(_norm(v) for v in r) for r in df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    srows.sort(key=_key)
    drows.sort(key=_key)
    bad = 0
    first = None
    for s, d in zip(srows, drows):
        if not all(_close(a, b, rel, abs_) for a, b in zip(s, d)):
            bad += 1
            first = first or (s, d)
    assert bad == 0, f"{bad} rows differ; first: spark {first[0]} vs sql {first[1]}"
    return len(srows)
