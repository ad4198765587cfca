"""The chained layers: what the streams store equals what the batch jobs return."""

from __future__ import annotations

import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from clickwell.plans import applog, cdc, layers, warehouse
from clickwell.streaming import jobs
from tests.helpers import rows_of


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_streamed_layers_equal_batch(spark, data):
    root = tempfile.mkdtemp(prefix="run-layers-")
    first = rows_of(layers.realtime_warehouse_stream(spark, data, root))
    for name, batch in (("keyword_stats", applog.keyword_stats(spark, data)), ("province_stats", warehouse.province_stats(spark, data))):
        assert rows_of(jobs.read_latest(spark, f"{root}/{name}").select(*batch.columns)) == rows_of(batch), name
    assert rows_of(spark.read.parquet(f"{root}/order_wide")) == rows_of(warehouse.order_wide(spark, data))
    routed = cdc.cdc_route_by_rules(spark, data)
    facts = spark.read.parquet(f"{root}/routed/facts").select(*routed.columns)
    assert rows_of(facts) == rows_of(routed.where("sink_type = 'kafka'"))
    dims = jobs.read_latest(spark, f"{root}/routed/dimensions")
    assert dims.count() == routed.where("sink_type = 'hbase'").select("sink_table", "pk_value").distinct().count()
    users = jobs.read_latest(spark, f"{root}/user_info").where("op != 'delete'")
    assert users.count() == cdc.user_dimension_upsert(spark, data).count()
    assert rows_of(layers.realtime_warehouse_stream(spark, data, root)) == first  # a restart repeats nothing


def test_streamed_visitor_summary_equals_batch(spark, data):
    assert rows_of(layers.visitor_stats_stream(spark, data)) == rows_of(warehouse.visitor_stats(spark, data))


def test_daily_refresh_counts_what_it_stores(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-refresh-")
    counted = layers.warehouse_daily_refresh(spark, sf_small, root=root).collect()
    assert len([r for r in counted if r.layer == "ads"]) == 10
    for r in counted:
        assert spark.read.parquet(f"{root}/{r.layer}/{r.table}").agg(F.count("*")).first()[0] == r.rows, r.table
    day = F.to_date("stt") == F.lit(layers.dashboards.DEFAULT_DAY).cast("date")
    for name, whole in (("visitor_stats", warehouse.visitor_stats(spark, sf_small)), ("keyword_stats", applog.keyword_stats(spark, sf_small)),
                        ("product_stats", warehouse.product_stats(spark, sf_small))):
        of_day = rows_of(whole.where(day))
        assert of_day and rows_of(spark.read.parquet(f"{root}/dws/{name}")) == of_day, name


def test_independent_steps_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=30)  # lets nobody through until two wait
    assert sorted(layers._together(spark, both.wait, both.wait)) == [0, 1]
