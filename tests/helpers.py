"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in ("web_events", "revenue_by_date", "weekly_revenue"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns=None, digits=6):
    cols = columns or df.columns
    return sorted(
        (tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()),
        key=repr,
    )


def sql_rows(con, sql, digits=6):
    rel = con.sql(sql)
    return sorted((tuple(_norm(v, digits) for v in r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql, digits=6):
    got = rows_of(df, digits=digits)
    want = sql_rows(con, sql, digits=digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
