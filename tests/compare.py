"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 6) if abs(x) < 1e6 else float(f"{x:.10g}")
        if isinstance(x, bool):
            x = int(x)
        out.append((x is None, 0 if isinstance(x, (int, float)) else 1, x if x is not None else 0))
    return tuple(out)


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    """Rows as tuples of plain Python values (NaN as None), sorted with
    floats rounded so that float noise does not reorder rows."""
    rows = [tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, cols=None) -> str | None:
    """None when both hold the same rows (floats within tolerance)."""
    cols = list(cols or duck_pdf.columns)
    missing = [c for c in cols if c not in spark_pdf.columns]
    if missing:
        return f"columns missing in Spark result: {missing}"
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(close(x, y) for x, y in zip(ra, rb)):
            return f"row {i}: {ra} != {rb}"
    return None
