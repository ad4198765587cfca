"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["log_topic", "db_topic", "order_log", "receipt_log", "login_log", "ad_click_log", "visit_actions",
          "flow_log", "table_rules", "dim_sku", "dim_province", "dim_city", "events", "documents", "part",
          "lineitem", "orders"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from '{path}'")
    return con


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return sorted((tuple(norm(r[names.index(c)]) for c in cols) for r in res.fetchall()), key=repr)


def assert_same(df, con, sql):
    got = rows_of(df)
    want = sql_rows(con, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, (set(got) - set(want), set(want) - set(got))


def write_table(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
