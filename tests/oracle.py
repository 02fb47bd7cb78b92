"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_for(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, bool) and not isinstance(v, int):
        return float(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row, digits=6):
    def one(x):
        if isinstance(x, tuple):
            return (False, "t", str(x))
        if isinstance(x, float):
            return (False, "n", round(x, digits))
        if isinstance(x, int) and not isinstance(x, bool):
            return (False, "n", x)
        return (x is None, str(type(x)), x if x is not None else 0)

    return tuple(one(x) for x in row)


def compare(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-6) -> None:
    """Assert the two results hold the same rows (order-free, floats to ``digits``)."""
    cols, expected = sql_rows(data_dir, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, cols):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and (isinstance(a, float) or isinstance(b, float)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits), (c, g, e)
            elif isinstance(a, tuple) and isinstance(b, tuple):
                assert len(a) == len(b) and all(
                    math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits) if isinstance(x, float) else x == y for x, y in zip(a, b)
                ), (c, g, e)
            else:
                assert a == b, (c, g, e)
