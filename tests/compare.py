"""Helpers that compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ["dns_queries", "doh_flows", "capture_files", "detector_scores", "score_runs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        if math.isinf(f):
            return f
        r = round(f, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (date, datetime)):
        return str(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    a = spark_rows(spark_df)
    b = sql_rows(con, sql, spark_df.columns)
    out = []
    only_a = a - b
    only_b = b - a
    for r in list(only_a)[:limit]:
        out.append(f"spark only: {r}")
    for r in list(only_b)[:limit]:
        out.append(f"sql only:   {r}")
    if out:
        out.insert(0, f"spark {sum(a.values())} rows, sql {sum(b.values())} rows, "
                      f"{sum(only_a.values())}/{sum(only_b.values())} unmatched")
    return out
