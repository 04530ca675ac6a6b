"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_names",
    "geolocation",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)) if v is None else "", v if v is not None else 0) for v in row)


def sql_rows(data_dir: str, sql: str, columns):
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same(actual, expected, rel_tol=1e-9, abs_tol=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, f"{ra} != {re_}"
                assert math.isclose(float(va), float(ve), rel_tol=rel_tol, abs_tol=abs_tol), f"{ra} != {re_}"
            else:
                assert va == ve, f"{ra} != {re_}"


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def check(df, data_dir: str, sql: str, rel_tol=1e-9, abs_tol=1e-9):
    columns = df.columns
    assert_same(spark_rows(df, columns), sql_rows(data_dir, sql, columns), rel_tol, abs_tol)
