"""Ties, nulls and rounding at the edges, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clickwell.functions.collections import sliding
from clickwell.functions.timefn import ratio
from clickwell.operators.ordering import with_positions
from clickwell.operators.relational import two_level_agg
from clickwell.plans import events
from clickwell.plans.applog import bounces_of
from clickwell.sources.cdc import normalize_changes


def test_ratio_rounds_once(spark):
    rows = [(10000, 2000001), (1, 200), (1, 8), (5, 0), (2, 3)]
    got = spark.createDataFrame(rows, "a long, b long").select(ratio(F.col("a"), F.col("b"), 2).cast("decimal(10,2)").alias("r")).collect()
    assert [r.r for r in got] == [Decimal(x) for x in ("0.00", "0.01", "0.13", "0.00", "0.67")]


def test_the_first_of_two_entries_at_one_time_bounces(spark):
    at = dt.datetime(2025, 6, 2, 12)
    rows = [("m", at, 1, None), ("m", at, 2, None), ("m", at + dt.timedelta(seconds=3), 3, "home")]
    ev = spark.createDataFrame(rows, "mid string, ts timestamp, eid long, last_page_id string").withColumns(
        {"kind": F.lit("page"), **{c: F.lit("x") for c in ("page_id", "ar", "ch", "vc", "is_new")}})
    assert [r.eid for r in bounces_of(ev).collect()] == [1]


def test_positions_are_64_bit_and_not_broadcast(spark):
    df = with_positions(spark.range(50).withColumn("g", F.col("id") % 7), [F.col("id")], group="g")
    assert dict(df.dtypes)["position"] == "bigint"
    assert "ResolvedHint" not in df._jdf.queryExecution().analyzed().toString()
    assert sorted((r.g, r.id, r.position) for r in df.collect()) == sorted((i % 7, i, i // 7 + 1) for i in range(50))


def test_pairs_of_tied_events(spark, tmp_path):
    at = dt.datetime(2025, 6, 2, 12)
    rows = [(1, at, 7, "error", 1.0, None), (1, at, 7, "error", 2.0, None), (1, at, 7, "error", 2.0, None), (2, at, 7, "error", None, None)]
    spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, event_type string, value double, props string").write.parquet(
        f"{tmp_path}/events.parquet")
    got = sorted(tuple(r) for r in events.sequence_combinations(spark, str(tmp_path)).collect())
    assert got == [(7, 1, 1), (7, 1, 2), (7, 1, 2)]


def test_the_latest_control_message_of_any_user_routes(spark):
    at = dt.datetime(2025, 6, 2)
    # Made-up control messages: every eleventh event, of changing users; code 3 has no route and null none either.
    rows = [(i, at + dt.timedelta(seconds=i), i % 5, "control" if i % 11 == 4 else "data", [1, 2, 3, None][i // 11 % 4]) for i in range(200)]
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, event_type string, code int").withColumns(
        {"value": F.lit(0.0), "props": F.lit("")})
    got = {r.event_id: r.route for r in events.route_by_control(ev, F.col("event_type") == "control", "code", {1: "a", 2: "b"}, "rest").collect()}
    want, code = {}, None
    for i, _, _, kind, sent in rows:
        if kind == "control":
            code = sent
        else:
            want[i] = {1: "a", 2: "b"}.get(code, "rest")
    assert got == want


def test_numbers_of_changes_stay_as_written(spark):
    # Made-up messages with numbers inside quoted text, escapes and exponents.
    maxwell = r'{"database":"d","table":"t","type":"insert","ts":1700000000,"data":{"id":12,"a":12.50,"b":12345678.9,"c":-1e-7,"d":":5,\"6\": 7","e":null,"f":true}}'
    cdc = '{"database":"d","tableName":"t","type":"delete","before":{"id":1.0},"after":null}'
    rows = [("db_maxwell", 0, 1, maxwell), ("db_cdc", 0, 1, cdc), ("db_cdc", 0, 2, "[1]"), ("db_cdc", 0, 3, None)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string").withColumn("kafka_ts", F.current_timestamp())
    got = {r.topic: r for r in normalize_changes(df).collect()}
    assert got["db_maxwell"].after == {"id": "12", "a": "12.50", "b": "12345678.9", "c": "-1e-7", "d": ':5,"6": 7', "e": None, "f": "true"}
    assert got["db_maxwell"].commit_ts is not None and got["db_cdc"].before == {"id": "1.0"} and len(got) == 2


def test_sliding_keeps_a_short_last_window(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5],), ([1],), ([],)], "a array<int>")
    assert [r.w for r in df.select(sliding(F.col("a"), 2, 2).alias("w")).collect()] == [[[1, 2], [3, 4], [5]], [[1]], []]


def test_seed_of_a_two_level_sum_counts_per_bucket(spark):
    df = spark.createDataFrame([("k", 1, 5), ("k", 1, 6), ("k", 2, 7)], "k string, b int, v int")
    assert two_level_agg(df, ["k"], F.col("b"), F.sum("v"), F.sum, seed=lambda v: v + 10).first().value == 38
