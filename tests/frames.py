"""Comparing a Spark result with a DuckDB result as unordered sets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

VIEW_TABLES = ("bar_landings", "series_payloads", "fx_bars", "listings", "series_catalog",
               "holidays", "market_periods", "prefix_rules")
IGNORED = {"created_at", "updated_at"}


def duckdb_rows(root: str, sql: str, views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, files in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x))
                 for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, root: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9,
            views: dict[str, str] | None = None) -> list[str]:
    """Differences between the Spark frame and the SQL result; empty when they agree."""
    cols = [c for c in spark_df.columns if c not in IGNORED]
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    sql_cols, sql_rows = duckdb_rows(root, sql, views)
    index = {c: i for i, c in enumerate(sql_cols)}
    missing = [c for c in cols if c not in index]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    right = [tuple(_norm(r[index[c]]) for c in cols) for r in sql_rows]
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for a, b in zip(left, right):
        bad = [c for c, x, y in zip(cols, a, b) if not _close(x, y, rel, abs_)]
        if bad:
            problems.append(f"{bad}: spark={a} sql={b}")
            if len(problems) > 5:
                break
    return problems
