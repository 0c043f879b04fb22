"""Running oracle SQL in DuckDB and comparing it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from listing_analytics.plans.oracles import TABLES


def run_duckdb(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(v)
    if isinstance(v, dt.datetime):
        # Spark hands back naive local times, DuckDB aware ones; compare instants in UTC.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return Decimal(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def differences(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Rows present on one side only, as readable lines (empty when equal)."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"spark {len(a)} rows, duckdb {len(b)} rows"] + [f"spark only: {r}" for r in only_a] + [
        f"duckdb only: {r}" for r in only_b
    ]
