"""Helpers that compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("standings_raw", "fixtures_raw", "league_catalogue_raw", "wanted_leagues")


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(con, sql: str, columns: list[str]) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return names, Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the differences."""
    cols, got = spark_rows(spark_df)
    names, want = duckdb_rows(con, sql, cols) if set(cols) <= set(con.sql(sql).columns) else ([], None)
    if want is None:
        return f"columns differ: spark={cols} reference={con.sql(sql).columns}"
    if sorted(names) != sorted(cols):
        return f"columns differ: spark={cols} reference={names}"
    if got == want:
        return ""
    extra, missing = got - want, want - got
    lines = [f"rows spark={sum(got.values())} reference={sum(want.values())}"]
    lines += [f"  only spark: {r}" for r in list(extra)[:limit]]
    lines += [f"  only reference: {r}" for r in list(missing)[:limit]]
    return "\n".join(lines)
