"""Helpers that compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("flight_records", "flight_archive", "carrier_names")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    cols, got = rows_of_spark(df)
    ref_cols, want = rows_of_sql(con, sql)
    if list(cols) != list(ref_cols):
        return f"columns differ: {cols} vs {ref_cols}"
    if ordered:
        if got != want:
            bad = [(i, a, b) for i, (a, b) in enumerate(zip(got, want)) if a != b][:3]
            return f"order or rows differ ({len(got)} vs {len(want)}): {bad}"
        return None
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).elements())[:3]
        missing = list((w - g).elements())[:3]
        return f"rows differ ({len(got)} vs {len(want)}): spark-only {extra}; reference-only {missing}"
    return None
