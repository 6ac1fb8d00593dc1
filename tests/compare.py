"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from decimal import Decimal

import duckdb

STAR_TABLES = ("fact_sales", "dim_products", "dim_customers", "customer_updates", "landed_sales_csv", "country_aliases")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in STAR_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan",)
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("n",)
    return (type(v).__name__, v)


def _sort_key(row):
    return tuple(repr(_norm(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, _dt.datetime) and isinstance(b, _dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(df, folder: str, sql: str, max_report: int = 5) -> int:
    """Assert ``df`` holds the same multiset of rows as ``sql`` over the tables in ``folder``."""
    want_cols, want = duckdb_rows(folder, sql)
    got_cols = df.columns
    assert got_cols == want_cols, f"columns differ: {got_cols} != {want_cols}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got_sorted = sorted(got, key=_sort_key)
    want_sorted = sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got_sorted, want_sorted)
           if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: " + "\n".join(
        f"spark={g}\nref  ={w}" for g, w in bad[:max_report])
    return len(got)
