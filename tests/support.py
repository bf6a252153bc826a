"""Helpers for tests: DuckDB over the same Parquet tables, and order-free result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "companies", "warehouses", "product_categories", "products", "product_bundles", "suppliers",
    "product_suppliers", "inventory", "inventory_transactions", "purchase_orders",
    "purchase_order_items", "product_requests",
)


def data_root(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if value != value:
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date, str)):
        return value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str) -> None:
    """The DataFrame and the SQL return the same columns and the same multiset of rows."""
    names, expected = sql_rows(root, sql)
    got_names, got = spark_rows(df)
    assert got_names == names, f"columns {got_names} != {names}"
    left = Counter(tuple(norm(v) for v in row) for row in got)
    right = Counter(tuple(norm(v) for v in row) for row in expected)
    if left != right:
        extra = list((left - right).elements())[:5]
        missing = list((right - left).elements())[:5]
        raise AssertionError(
            f"{sum(left.values())} rows vs {sum(right.values())} expected; "
            f"unexpected {extra}; missing {missing}")
