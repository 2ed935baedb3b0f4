"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["review_feed", "review_dump", "tag_exports", "market_snapshots", "questions"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET enable_progress_bar = false")
    con.execute("SET memory_limit = '8GB'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, data_dir: str, sql: str) -> str | None:
    """None when the two results hold the same rows (order-free, doubles to 6 places)."""
    cols, drows = duckdb_rows(data_dir, sql)
    srows = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalise_rows(srows), normalise_rows(drows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"{len(a)} spark rows vs {len(b)} sql rows; only spark: {sorted(sa - sb, key=str)[:3]}; "
            f"only sql: {sorted(sb - sa, key=str)[:3]}")
