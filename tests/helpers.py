"""Comparison helpers: run a DuckDB statement over the Parquet tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _convert(records, cols, json_cols):
    idx = {i: json_cols[c] for i, c in enumerate(cols) if c in (json_cols or {})}
    for r in records:
        yield tuple(norm(idx[i](x) if i in idx else x) for i, x in enumerate(r))


def assert_same(df, sql: str, root: str, json_cols=None):
    """The frame and the DuckDB statement give the same rows (as multisets). ``json_cols`` maps a
    column name to a function that canonicalises its JSON text before comparing."""
    cols, expected = duck(sql, root)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(_convert(df.collect(), df.columns, json_cols))
    want = Counter(_convert(expected, cols, json_cols))
    missing = want - got
    extra = got - want
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif x != y:
            return False
    return True


def _pair_close(missing: Counter, extra: Counter):
    """Match rows that differ only by floating-point rounding."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                right.pop(i)
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)
