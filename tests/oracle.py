"""Comparing a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

LANDINGS = ("gl_entries_raw", "vendor_entries_raw", "customer_entries_raw", "vendor_master", "customer_master",
            "project_master", "cost_center_master", "pnl_layout", "plan_lines",
            "vendor_applications_raw")


def duckdb_rows(sql: str, landing_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDINGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, landing_dir: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines (empty when equal)."""
    cols, sql_rows = duckdb_rows(sql, landing_dir)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    a = multiset(tuple(r[i] for i in keep) for r in spark_df.collect())
    b = multiset(tuple(r[i] for i in keep) for r in sql_rows)
    only_a, only_b = a - b, b - a
    if only_a or only_b:
        problems.append(f"rows: spark={sum(a.values())} sql={sum(b.values())} spark_only={sum(only_a.values())} "
                        f"sql_only={sum(only_b.values())}")
        for r in list(only_a)[:3]:
            problems.append(f"  spark only: {r}")
        for r in list(only_b)[:3]:
            problems.append(f"  sql only:   {r}")
    return problems
