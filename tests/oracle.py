"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not hasattr(v, "item")) or \
            (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9,
                abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    key = key or columns
    g = sorted(rows(got, columns), key=lambda r: tuple((x is None, str(x)) for x in _key(r, columns, key)))
    e = sorted(rows(expected, columns), key=lambda r: tuple((x is None, str(x)) for x in _key(r, columns, key)))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for name, x, y in zip(columns, a, b):
            if isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y) and all(
                    math.isclose(float(p), float(q), rel_tol=rel, abs_tol=abs_tol) for p, q in zip(x, y)), (name, a, b)
            elif isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (name, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (name, a, b)
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    x, y = pd.Timestamp(x).tz_localize(None) if pd.Timestamp(x).tzinfo else pd.Timestamp(x), \
                        pd.Timestamp(y).tz_localize(None) if pd.Timestamp(y).tzinfo else pd.Timestamp(y)
                assert x == y, (name, a, b)


def _key(r, columns, key):
    return tuple(r[columns.index(k)] for k in key)
