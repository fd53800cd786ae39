"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("n", float(v), v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if v is None:
        return ("0",)
    return ("s", v)


def _sort_key(row):
    return tuple((k[0], str(k[1]) if len(k) > 1 else "") for k in map(_norm, row))


def _same(a, b, rel=1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] != nb[0]:
        return False
    if na[0] == "n":
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=1e-9)
    return na == nb


def assert_rows_equal(got, expected, ordered: bool = False, rel: float = 1e-9):
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert len(g) == len(e), f"row {i}: width {len(g)} != {len(e)}"
        for a, b in zip(g, e):
            assert _same(a, b, rel), f"row {i}: {g} != {e}"


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-9):
    names, expected = duckdb_rows(sql, folder)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = [tuple(r) for r in df.collect()]
    assert_rows_equal(got, expected, ordered=ordered, rel=rel)
