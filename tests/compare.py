"""Compare a Spark result with reference rows, ignoring row order.

Floating-point values are compared with a relative tolerance; timestamps and
dates compare as values; lists compare element by element.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def run_duckdb(sql: str, tables_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    """Run reference SQL with each raw table registered as a view of its name."""
    con = duckdb.connect()
    try:
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def diff_rows(actual: list[tuple], expected: list[tuple], digits: int = 6) -> tuple[list, list]:
    """Rows only in ``actual`` and rows only in ``expected`` (as multisets)."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in actual)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    return list((a - e).elements()), list((e - a).elements())
