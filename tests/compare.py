"""Helpers to compare a Spark result with DuckDB reference SQL over the same raw files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from touchline.sources.raw import RAW_TABLES


def duckdb_rows(root: str, sql: str, given: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    for name, path in (given or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    out = []
    for tag, v in row:
        if v is None:
            out.append((0, ""))
        elif tag == "f":
            out.append((1, repr(round(v, 4))))
        else:
            out.append((1, repr(v)))
    return out


def _same(a, b) -> bool:
    (ta, va), (tb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ta == "f" or tb == "f":
        return math.isclose(float(va), float(vb), rel_tol=1e-9, abs_tol=1e-6)
    if ta == "d" and tb == "d":
        return va == vb
    return va == vb


def assert_same_rows(spark_df, root: str, sql: str, label: str = "", given: dict[str, str] | None = None) -> int:
    """Spark rows equal the reference rows as a multiset, column by column."""
    cols, ref = duckdb_rows(root, sql, given)
    got_cols = spark_df.columns
    assert got_cols == cols, f"{label}: columns differ\n spark {got_cols}\n ref   {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in ref), key=_sort_key)
    assert len(got) == len(exp), f"{label}: {len(got)} rows vs {len(exp)} reference rows"
    for i, (g, e) in enumerate(zip(got, exp)):
        if not all(_same(x, y) for x, y in zip(g, e)):
            raise AssertionError(f"{label}: row {i} differs\n spark {g}\n ref   {e}")
    return len(got)
