"""Compare a Spark result with SQL run on DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _canon(v.asDict())
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_canon(x) for x in v)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def _sort_key(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return repr(v)


def canonical_rows(rows) -> list[tuple]:
    out = [tuple(_canon(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _sort_key(x)) for x in r))


def close(a, b) -> bool:
    """Equal, with floats compared to a relative tolerance of 1e-9."""
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(sql: str, folder: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, sql: str, folder: str, tables: list[str]) -> int:
    """Assert that ``df`` and the DuckDB result of ``sql`` hold the same multiset of rows."""
    cols, expected = duckdb_rows(sql, folder, tables)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = canonical_rows(tuple(r) for r in df.collect())
    want = canonical_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert close(a, b), (a, b)
    return len(got)
