"""Compare a Spark result with a SQL statement run by DuckDB over the same
Parquet tables (each registered as a view under its own name)."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, root: str, sql: str, digits: int = 4) -> None:
    """Same columns, same number of rows, and row by row (after sorting on
    values rounded to ``digits``) equal up to floating-point noise."""
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v, 12) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, 12) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))

    def order(r):
        return tuple((x is None, str(_norm(x, digits))) for x in r)

    got.sort(key=order)
    want.sort(key=order)
    diffs = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not diffs, diffs[:5]
