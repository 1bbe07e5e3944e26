"""Helpers comparing a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ["raw_order_lines", "raw_returns", "raw_targets", "region_crosswalk", "user_regions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, sorted(rows, key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    return cols, sorted(rows, key=_key)


def differences(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    out = []
    if len(spark_rows) != len(sql_rows):
        out.append(f"row count {len(spark_rows)} != {len(sql_rows)}")
    a, b = set(spark_rows), set(sql_rows)
    for r in sorted(a - b, key=_key)[:limit]:
        out.append(f"spark only: {r}")
    for r in sorted(b - a, key=_key)[:limit]:
        out.append(f"sql only:   {r}")
    return out
