"""Comparing a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "order_changes", "order_item_changes", "customer_changes", "categories", "products",
    "inventory_snapshots", "clickstream", "flow_events",
]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(spark_df, folder: str, sql: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, drows = duck(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    s, d = bag(spark_df.collect()), bag(drows)
    if s == d:
        return None
    only_s, only_d = s - d, d - s
    return (
        f"{sum(only_s.values())} rows only in spark, {sum(only_d.values())} only in duckdb; "
        f"e.g. spark {list(only_s)[:2]} duckdb {list(only_d)[:2]}"
    )
