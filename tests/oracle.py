"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v) if not hasattr(v, "__len__") else False) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def compare(spark_df, sql: str, folder: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as messages."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, folder)
    problems = []
    if list(got.columns) != list(want.columns):
        if sorted(got.columns) != sorted(want.columns):
            return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
        want = want[list(got.columns)]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
        return problems
    g, w = _rows(got), _rows(want)
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: spark {a} vs sql {b}")
            if len(problems) >= max_report:
                break
    return problems
