"""Helpers to compare a job's rows with those of SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every ``<name>.parquet`` of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df, columns=None):
    """Rows of a Spark DataFrame as tuples of plain values."""
    return [tuple(_norm(r[c]) for c in (columns or df.columns)) for r in df.collect()]


def duck_rows(con, sql, columns=None):
    """Rows of a DuckDB query as tuples, columns picked by name."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns] if columns else list(range(len(names)))
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def _sort_key(row):
    return tuple((0, round(v, 4), "") if isinstance(v, float) else (1, 0.0, repr(v)) for v in row)


def assert_same_rows(got, want, tol=1.5e-6):
    """Same multiset of rows; floats equal within ``tol`` (sums of doubles depend on order)."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol, (g, w)
            else:
                assert a == b, (g, w)
