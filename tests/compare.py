"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets. Doubles are first compared after rounding to
nine significant digits; when that differs, both sides are sorted on a
coarser rounding and compared row by row with a relative tolerance, so that
summing in a different order (a few ulps, possibly across a rounding
boundary) does not count as a difference. Every other value must match
exactly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from supplyplan.sources.tables import SCHEMAS


def duckdb_with_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if v is None:
        return (0, "")
    return (1, v) if not isinstance(v, (str, dt.date)) else (2, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _tolerant_equal(got: list[tuple], expected: list[tuple]) -> bool:
    if len(got) != len(expected):
        return False
    def key(row):
        return tuple(_coarse(v) for v in row)

    return all(len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e))
               for g, e in zip(sorted(got, key=key), sorted(expected, key=key)))


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = rows_of_duckdb(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = rows_of_spark(df)
    cg, ce = Counter(got), Counter(expected)
    if cg == ce or _tolerant_equal(got, expected):
        return None
    extra = list((cg - ce).elements())[:limit]
    missing = list((ce - cg).elements())[:limit]
    return f"rows spark={len(got)} sql={len(expected)}; only in spark {extra}; only in sql {missing}"
