"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("sellers", "customers", "products", "order_headers", "order_items", "order_reviews", "address_entries")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        # Money has two decimals in both engines; compare the text at that scale.
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(df, con, sql: str) -> list[str]:
    """Problems found (empty when the two results are the same multiset)."""
    problems = []
    cols, duck_rows = rows_of_duck(con, sql)
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark {df.columns} duck {cols}")
    spark_rows = rows_of_spark(df)
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(f"rows differ ({len(spark_rows)} vs {len(duck_rows)}): "
                        f"spark-only {only_s} duck-only {only_d}")
    return problems
