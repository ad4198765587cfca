"""Jobs that read their tables as streams find every row of a table stored as a folder of files."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwell.plans import applog, cdc, layers, payments, storage
from tests.helpers import rows_of

DAY = dt.datetime(2025, 6, 3, 12)
MS = 1748952000000  # the same time
TOPIC = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"


def app_event(mid: str, page: str, ms: int) -> dict:
    return {"common": {"mid": mid, "ar": "1", "ch": "web", "is_new": "0", "vc": "v1"}, "page": {"page_id": page, "during_time": 5}, "ts": ms}


def change(table: str, kind: str, **data) -> dict:
    return {"database": "shop", "table": table, "type": kind, "ts": MS // 1000, "data": data}


@pytest.fixture(scope="module")
def folders(spark):
    """Made-up messages, orders and dimensions. Each table is a folder, and its rows lie in two files."""
    order = {"id": 10, "user_id": 1, "province_id": 1, "total_amount": 9.5, "create_time": "2025-06-03 12:00:00"}
    startup = {"mid": "a", "uid": "1", "area": "p1", "ch": "web", "type": "startup", "vs": "v1"}
    log = [("app_log", app_event("a", "home", MS)), ("app_log", app_event("b", "home", MS + 1000)), ("app_log", app_event("a", "cart", MS + 2000)),
           ("startup_log", startup | {"ts": MS + 5000}), ("startup_log", startup | {"ts": MS})]
    db = [change("user_info", "insert", id=1, name="first"), change("user_info", "update", id=1, name="second"), change("order_info", "insert", **order, order_status="1001"),
          change("order_info", "update", **order, order_status="1002", operate_time="2025-06-03 12:05:00"),
          change("order_detail", "insert", id=20, order_id=10, sku_id=1, sku_num=1, order_price=9.5, split_total_amount=9.5, create_time="2025-06-03 12:00:00")]
    message = lambda topic, i, value: (topic, 0, i, DAY + dt.timedelta(seconds=i), None, json.dumps(value))
    s = MS // 1000
    tables = {
        "log_topic": (TOPIC, [message(topic, i, value) for i, (topic, value) in enumerate(log)]),
        "db_topic": (TOPIC, [message("db_maxwell", i, value) for i, value in enumerate(db)]),
        "order_log": ("order_id bigint, event_type string, tx_id string, event_time bigint", [(1, "create", "", s), (2, "create", "", s), (1, "pay", "x", s + 60)]),
        "table_rules": ("source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string",
                        [("order_info", "insert", "kafka", "orders", "id,user_id", "id", None), ("user_info", "update", "hbase", "users", "id,name", "id", None)]),
        "dim_province": ("id bigint, name string, region_id string, area_code string, iso_code string, iso_3166_2 string", [(1, "One", "1", "11", "A", "B"), (2, "Two", "1", "12", "C", "D")]),
        "dim_sku": ("id bigint, spu_id bigint, price decimal(10,2), sku_name string, sku_desc string, tm_id bigint, category3_id bigint, spu_name string, tm_name string, "
                    "category3_name string, create_time timestamp, is_sale int", [(i, 1, None, "s", None, 1, 1, "p", "t", "c", DAY, 1) for i in (1, 2)]),
    }
    folder = tempfile.mkdtemp(prefix="run-folders-")
    for name, (schema, rows) in tables.items():
        for half in (rows[::2], rows[1::2]):
            spark.createDataFrame(half, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_changes_routed_by_lists(spark, folders):
    found = cdc.cdc_route_by_lists(spark, folders).select("kind", "target", "kafka_offset")
    assert rows_of(found) == [("dim", "DIM:USER_INFO:1", 1), ("fact", "DWD_ORDER_DETAIL_I", 4), ("fact", "DWD_ORDER_INFO_I", 2), ("fact", "DWD_ORDER_INFO_U", 3)]


def test_changes_routed_by_rules(spark, folders):
    found = cdc.cdc_route_by_rules(spark, folders).select("sink_table", "pk_value", "kafka_offset")
    assert rows_of(found) == [("orders", "10", 2), ("users", "1", 1)]


def test_first_starts(spark, folders):
    assert rows_of(applog.daily_first_start(spark, folders).select("mid", "hour", "ts")) == [("a", 12, "2025-06-03T12:00:00")]


def test_events_in_the_file_sink(spark, folders):
    found = storage.exactly_once_file_sink(spark, folders).select("mid", F.unix_millis("ts").alias("ms"))
    assert rows_of(found) == [("a", MS), ("a", MS + 2000), ("b", MS + 1000)]


def test_current_orders(spark, folders):
    assert rows_of(cdc.gmv_order_upsert(spark, folders).select("id", "order_status", "total_amount", "create_hour")) == [(10, "1002", 9.5, 12)]


def test_order_timeouts(spark, folders):
    root = tempfile.mkdtemp(prefix="run-timeouts-")
    found = payments.order_timeouts(spark, folders, root=root)
    assert rows_of(found) == [(1, MS // 1000, MS // 1000 + 60, "paid"), (2, MS // 1000, None, "timeout")]
    assert [r.order_id for r in spark.read.parquet(f"{root}/timeouts").collect()] == [2]


def test_streamed_layers(spark, folders):
    rows = {r.table: r.rows for r in layers.realtime_warehouse_stream(spark, folders).collect()}
    assert rows == {"ods": 3, "quarantine": 0, "changes": 5, "routed/facts": 1, "order_wide": 1, "routed/dimensions": 1, "user_info": 1, "order_info": 1,
                    "device_totals": 2, "keyword_stats": 0, "province_stats": 1}


def test_page_counts(spark, folders):
    assert rows_of(storage.resumable_page_counts_stream(spark, folders).select("page_id", "pv")) == [("cart", 1), ("home", 2)]


def test_current_users(spark, folders):
    assert rows_of(cdc.user_dimension_upsert(spark, folders).select("id", "name")) == [(1, "second")]
