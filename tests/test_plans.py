"""Physical-plan properties: no exchange under the bucketed join, filters pushed to
the scan, dimensions broadcast, and no unpartitioned window in the app-log layers."""

from __future__ import annotations

from clickwell.plans import applog, clickstream, storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_has_no_exchange(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = storage.bucketed_order_join(spark, sf_small)
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert df.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_topic_filter_reaches_scan(spark, sf_small):
    plan = _plan(applog.ods_log_ingest(spark, sf_small))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_log)" in plan or "EqualTo(topic,app_log)" in plan


def test_dimensions_are_broadcast(spark, sf_small):
    plan = _plan(clickstream.top_products_by_area(spark, sf_small))
    assert "BroadcastHashJoin" in plan


def test_app_log_layers_have_no_device_window(spark, sf_small):
    for df in (applog.daily_unique_visits(spark, sf_small), applog.bounce_detection(spark, sf_small),
               applog.new_visitor_repair(spark, sf_small)):
        plan = _plan(df)
        assert "Window [" not in plan and "WindowExec" not in plan
