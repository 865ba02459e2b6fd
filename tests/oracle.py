"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<root>/<name>.parquet`` registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v, digits: int = 9):
    """A hashable, order-comparable normal form: floats rounded, times in UTC, nested values as tuples."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("n", float(v))
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if f == 0:
            return ("n", 0.0)
        return ("n", float(f"{f:.{digits}g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("s", tuple(norm(x, digits) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("s", tuple(norm(x, digits) for x in v))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(norm(x, digits) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    return ("x", str(v))


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, ordered: bool = False, digits: int = 9) -> None:
    """Spark rows equal DuckDB rows as a multiset (or in order), with matching column names."""
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = [tuple(norm(x, digits) for x in r) for r in s_rows]
    b = [tuple(norm(x, digits) for x in r) for r in d_rows]
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"
