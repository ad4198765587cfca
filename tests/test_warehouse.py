"""Wide and summary layers: reference SQL for the wide-order core and province summary,
and reconciliation laws for the visitor and product summaries and the dashboards."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwell.plans import applog, dashboards, warehouse
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_order_wide_core(spark, data):
    cols = ["detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_num", "split_total_amount", "create_time"]
    assert_same(warehouse.order_wide(spark, data).select(*cols), duck(data), warehouse.ORDER_WIDE_CORE_SQL)


def test_province_stats(spark, data):
    assert_same(warehouse.province_stats(spark, data), duck(data), warehouse.PROVINCE_STATS_SQL)


def test_payment_wide_bounds(spark, data):
    rows = warehouse.payment_wide(spark, data).collect()
    for r in rows:
        delta = (r.payment_create_time - r.order_create_time).total_seconds()
        assert -5 <= delta <= 900
    assert len({(r.payment_id, r.detail_id) for r in rows}) == len(rows)


def test_visitor_stats_laws(spark, data):
    vs = warehouse.visitor_stats(spark, data)
    tot = vs.agg(*[F.sum(c).alias(c) for c in ["pv_ct", "uv_ct", "sv_ct", "uj_ct"]]).first()
    assert vs.where("uv_ct > sv_ct or sv_ct > pv_ct or uj_ct > sv_ct").count() == 0
    assert tot.pv_ct == applog.page_views(spark, data).first().pv
    assert tot.uv_ct == applog.daily_unique_visits(spark, data).count()
    assert tot.uj_ct == applog.bounce_detection(spark, data).count()
    pages = applog.pages(spark, data)
    assert tot.sv_ct == pages.where(F.col("last_page_id").isNull()).count()


def test_product_stats_reconciles(spark, data):
    ps = warehouse.product_stats(spark, data)
    tot = ps.agg(F.sum("click_ct").alias("c"), F.sum("order_amount").alias("oa"), F.sum("order_sku_num").alias("n"),
                 F.sum("payment_amount").alias("pa")).first()
    ev = applog.events(spark, data)
    clicks = applog.detail_views(ev).where(F.col("item").try_cast("bigint").isNotNull()).count()
    wide = warehouse.order_wide(spark, data).agg(F.sum("split_total_amount").alias("a"), F.sum("sku_num").alias("n")).first()
    pw = warehouse.payment_wide(spark, data).agg(F.sum("split_total_amount").alias("a")).first()
    assert tot.c == clicks and tot.oa == wide.a and tot.n == wide.n and tot.pa == pw.a
    assert ps.groupBy("stt", "sku_id").count().where("count > 1").count() == 0


def test_dashboards_agree_with_summaries(spark, sf_small):
    day = "2025-06-04"
    ps = warehouse.product_stats(spark, sf_small).where(F.to_date("stt") == F.lit(dt.date(2025, 6, 4)))
    gmv = dashboards.revenue_total(spark, sf_small, day).first().gmv
    assert gmv == (ps.agg(F.sum("order_amount")).first()[0] or 0)
    brands = dashboards.revenue_by_brand(spark, sf_small, day).collect()
    assert [r.rank for r in brands] == list(range(1, len(brands) + 1))
    assert all(a.order_amount >= b.order_amount for a, b in zip(brands, brands[1:]))
    hours = dashboards.visitors_by_hour(spark, sf_small, day).collect()
    assert sorted(r.hr for r in hours) == list(range(24))
    vs = dashboards.visitor_summary(spark, sf_small, day).collect()
    assert sum(r.pv_ct for r in vs) == sum(r.pv for r in hours)
    totals = {r.id: r.value for r in dashboards.daily_totals(spark, sf_small, day).collect()}
    dau = applog.daily_first_start(spark, sf_small).where(F.col("day") == F.lit(dt.date(2025, 6, 4))).count()
    assert totals["dau"] == dau and totals["new_mid"] <= totals["dau"]
    hv = dashboards.hourly_vs_yesterday(spark, sf_small, day).collect()
    assert sum(r.today for r in hv) == dau and len(hv) == 24
