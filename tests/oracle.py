"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

# Doubles agree when within this relative (or absolute, near zero) tolerance:
# sums of doubles depend on the order rows are added in.
TOLERANCE = 1e-9


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1e6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        v = float(v)
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", v)


def _sort_key(row: tuple) -> str:
    """Order rows on every value; doubles within tolerance of each other only
    reorder rows that agree on everything else."""
    return repr(row)


def _same(a: tuple, b: tuple) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_matches(df, sql: str, data_dir: str) -> int:
    """Assert same columns and the same bag of rows (doubles within tolerance)."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalise(df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want)
                  if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w))]
    assert not mismatched, mismatched[:5]
    return len(got)
