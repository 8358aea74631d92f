"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("regions", "landings", "trade_items", "raw_docs", "fetch_pages", "sale_history")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, v)
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (3, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def _float_key(v: float) -> tuple:
    if math.isfinite(v) and v == int(v):
        return (0, int(v))
    return (1, float(f"{v:.6g}"))


def _sort_key(row: tuple) -> tuple:
    return tuple((k, _float_key(v) if isinstance(v, float) else v) for k, v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _row_close(a: tuple, b: tuple) -> bool:
    for (ka, va), (kb, vb) in zip(a, b):
        if ka != kb:
            return False
        if isinstance(va, float) and isinstance(vb, float):
            if not math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif va != vb:
            return False
    return True


def assert_same_rows(df, sql: str, tables_dir: str, columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the SQL give the same rows, in any order, on the same columns."""
    cols, expected = duckdb_rows(sql, tables_dir)
    columns = columns or df.columns
    got = [tuple(r[c] for c in columns) for r in df.collect()]
    idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in expected]
    g, e = normalized(got), normalized(expected)
    if len(g) != len(e) or not all(_row_close(a, b) for a, b in zip(g, e)):
        extra = [r for r in g if not any(_row_close(r, x) for x in e)][:5]
        missing = [r for r in e if not any(_row_close(r, x) for x in g)][:5]
        raise AssertionError(
            f"{len(g)} rows from Spark, {len(e)} from SQL; only in Spark: {extra}; only in SQL: {missing}")
