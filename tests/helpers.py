"""Small helpers for comparing DataFrames with expected rows."""

from __future__ import annotations

import datetime as dt

import duckdb

from dealscope.sources.schemas import SCHEMAS

TABLES = tuple(SCHEMAS)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sorted_rows(items) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in items), key=_key)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    result = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, sorted_rows(result)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
