"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.infer_dtype(s, skipna=True) == "date":
            out[c] = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def _plain(df: pd.DataFrame) -> list[tuple]:
    return [tuple(None if (x is None or (not hasattr(x, "__len__") and pd.isna(x))) else x for x in r)
            for r in df.itertuples(index=False, name=None)]


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(_plain(df), key=lambda r: tuple(_key(v) for v in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b or str(a) == str(b)


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-9, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the DuckDB SQL give the same multiset of rows."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duckdb_frame(sql, data_dir))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = _plain(got) if ordered else _rows(got)
    w = _plain(want) if ordered else _rows(want)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(got.columns, a, b):
            assert _close(x, y, tol), f"row {i} column {c}: spark={x!r} duckdb={y!r}"
    return len(got)
