"""Helpers comparing Spark results with DuckDB reference SQL as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from .expected_sales import clean_tables

TABLES = [
    "raw_sales",
    "sales_loaded_rows",
    "sales_staged_lines",
    "sales_load_history",
    "review_documents",
    "survey_reviews",
    "review_submissions",
    "review_requests",
]


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    raw = os.path.join(data_dir, "raw_sales.parquet")
    if os.path.exists(raw):
        for name, table in zip(("clean_sales", "product_categories"), clean_tables(raw)):
            con.register(name, table)
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, digits: int = 6) -> None:
    """Equal column names and equal row multisets (floats rounded to ``digits``)."""
    got_cols = spark_df.columns
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    assert got_cols == want_cols, (got_cols, want_cols)
    got = normalise(spark_rows(spark_df), digits)
    want = normalise([tuple(r) for r in rel.fetchall()], digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
