"""Comparison helpers: Spark results against DuckDB results or plain Python values."""

from __future__ import annotations

import math

import duckdb

from riskloom.sources.tables import RAW_TABLES, table_path


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_rows_close(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                      abs_tol: float = 1e-9):
    """Order-insensitive comparison with a relative tolerance on floats."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(r) for r in actual), key=lambda r: _key(_coarse(r)))
    e = sorted((tuple(r) for r in expected), key=lambda r: _key(_coarse(r)))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                    continue
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def _coarse(row):
    return tuple(v if not isinstance(v, float) else round(v, 3) for v in row)


def compare_with_sql(df, base: str, sql: str, rel: float = 1e-9):
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert_rows_close(actual, expected, rel=rel)
