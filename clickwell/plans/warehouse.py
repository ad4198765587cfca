"""Wide and summary layers of the order and visitor warehouse.

Wide orders join headers to their lines inside a small time bound and then look
up users, provinces and products; payment-wide rows attach payments to those
lines. The summaries are epoch-aligned 10-second windows over unions of
zero-filled measures, so each source contributes only the measures it has.
Fixed dimensions (SKUs, provinces) are broadcast; the user dimension grows with
the data and is joined normally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.timefn import age_by_days, calendar_age, day_bounds, on_day
from clickwell.operators.intervals import interval_join
from clickwell.plans import applog
from clickwell.plans import cdc as cdcplans
from clickwell.session import materialize, scratch_path
from clickwell.sources import cdc, keyed
from clickwell.sources.tables import read_table

MONEY = "decimal(16,2)"
WINDOW = "10 seconds"


def _provinces(spark, data_dir):
    return read_table(spark, data_dir, "dim_province").select(
        F.col("id").alias("province_id"), F.col("name").alias("province_name"), "area_code", "iso_code", "iso_3166_2")


def _skus(spark, data_dir):
    return read_table(spark, data_dir, "dim_sku").select(
        F.col("id").alias("sku_id"), F.col("sku_name").alias("dim_sku_name"), F.col("price").alias("sku_price"),
        "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")


def _users(ch):
    return cdcplans.users_of(ch).select(F.col("id").alias("user_id"), "gender", "birthday")


def joined_lines(ch: DataFrame, bound_s: float, day=None) -> DataFrame:
    """Order lines joined to their header when the two create times are at most ``bound_s`` apart.

    With a ``day``, only that day's headers and the lines near it go into the join.
    """
    headers = cdcplans.order_headers_of(ch).drop("kafka_offset", "kafka_partition")
    lines = cdcplans.order_lines_of(ch).drop("kafka_offset", "kafka_partition")
    if day is not None:
        start, end = day_bounds(day)
        bound = dt.timedelta(seconds=bound_s)
        headers = headers.where(on_day(F.col("create_time"), day))
        lines = lines.where((F.col("line_time") >= F.lit(start - bound)) & (F.col("line_time") < F.lit(end + bound)))
    return interval_join(headers, lines, ["order_id"], "create_time", "line_time", -bound_s, bound_s)


def order_wide_of(spark: SparkSession, data_dir: str, ch: DataFrame, bound_s: float = 2.0) -> DataFrame:
    return widened(spark, data_dir, joined_lines(ch, bound_s), _users(ch))


def widened(spark: SparkSession, data_dir: str, lines: DataFrame, users: DataFrame) -> DataFrame:
    """Order lines joined to their header, with user, province and product; ``lines`` may be a stream."""
    wide = (lines.join(users, "user_id", "left")
            .join(F.broadcast(_provinces(spark, data_dir)), "province_id", "left")
            .join(F.broadcast(_skus(spark, data_dir)), "sku_id", "left"))
    return wide.select(
        "detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_num", "order_price", "split_total_amount",
        "split_activity_amount", "split_coupon_amount", "create_time", "gender",
        age_by_days(F.col("birthday"), F.to_date("create_time")).alias("age"),
        "province_name", "area_code", "iso_code", "iso_3166_2", F.col("dim_sku_name").alias("sku_name"), "spu_id",
        "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")


def order_wide(spark: SparkSession, data_dir: str, bound_s: float = 2.0) -> DataFrame:
    """The wide order layer: lines within ``bound_s`` of their header, with user, province and product."""
    return order_wide_of(spark, data_dir, cdcplans.changes(spark, data_dir), bound_s)


def order_wide_buffered(spark: SparkSession, data_dir: str, bound_s: float = 86400.0) -> DataFrame:
    """Lines matched to headers up to 24 hours apart in either order, with user and province."""
    ch = cdcplans.changes(spark, data_dir)
    j = joined_lines(ch, bound_s)
    wide = j.join(_users(ch), "user_id", "left").join(F.broadcast(_provinces(spark, data_dir)), "province_id", "left")
    return wide.select(
        "detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_name", "sku_num", "order_price",
        "split_total_amount", "create_time", "gender",
        calendar_age(F.col("birthday"), F.to_date("create_time")).alias("age"),
        "province_name", "area_code", "iso_code", "iso_3166_2")


def payment_wide_of(ch: DataFrame, wide: DataFrame) -> DataFrame:
    pays = cdcplans.payments_of(ch).select(
        "payment_id", "order_id", "payment_type", F.col("create_time").alias("payment_create_time"), "callback_time",
        F.col("user_id").alias("pay_user_id"), F.col("total_amount").alias("pay_total"))
    w = wide.select("order_id", "detail_id", "sku_id", "sku_num", "split_total_amount", "province_id", "spu_id",
                    "tm_id", "category3_id", F.col("create_time").alias("order_create_time"))
    j = interval_join(w, pays, ["order_id"], "order_create_time", "payment_create_time", -5.0, 900.0)
    return j.select("payment_id", "order_id", "detail_id", "payment_type", "payment_create_time", "callback_time",
                    F.col("pay_user_id").alias("user_id"), F.col("pay_total").alias("total_amount"), "sku_id",
                    "sku_num", "split_total_amount", "province_id", "spu_id", "tm_id", "category3_id",
                    "order_create_time")


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments attached to the order lines of their order placed 5 s after to 15 min before them."""
    ch = cdcplans.changes(spark, data_dir)
    return payment_wide_of(ch, order_wide_of(spark, data_dir, ch))


def _window_cols(w):
    return [F.col(w + ".start").alias("stt"), F.col(w + ".end").alias("edt")]


def visitor_stats_of(ev: DataFrame, day=None, stage_events: bool = True, visits: DataFrame | None = None,
                     bounces: DataFrame | None = None) -> DataFrame:
    """Ten-second visitor summary per (vc, ch, ar, repaired is_new).

    Visit and bounce flags are attached to their page events by the event
    identity, then all measures are summed in one grouped pass. The decoded
    events feed three derivations, so the columns they need are written once to
    the checkpoint folder instead of decoding the topic three times. A caller that
    has already stored the visits and bounces of these events passes them in.
    """
    ev = ev.select("mid", "ts", "eid", "kind", "day", "last_page_id", "page_id", "uid", "is_new", "vc", "ch", "ar",
                   "during_time")
    if stage_events:
        ev = materialize(ev)
    fixed = applog.with_repaired_is_new(ev)
    pg = fixed.where(F.col("kind") == "page")
    visit_ids = (applog.visits_of(ev) if visits is None else visits).select("mid", "ts", "eid", F.lit(1).alias("_visit"))
    bounce_ids = (applog.bounces_of(ev) if bounces is None else bounces).select("mid", "ts", "eid", F.lit(1).alias("_bounce"))
    flagged = pg.join(visit_ids, applog.EVENT_ID, "left").join(bounce_ids, applog.EVENT_ID, "left")
    if day is not None:
        flagged = flagged.where(on_day(F.col("ts"), day) & (F.col("day") == F.lit(day).cast("date")))  # stored events lie in day folders
    out = flagged.groupBy(F.window("ts", WINDOW).alias("w"), "vc", "ch", "ar",
                          F.col("is_new_fixed").alias("is_new")).agg(
        F.coalesce(F.sum("_visit"), F.lit(0)).cast("bigint").alias("uv_ct"), F.count(F.lit(1)).alias("pv_ct"),
        F.count(F.when(F.col("last_page_id").isNull(), 1)).alias("sv_ct"),
        F.coalesce(F.sum("_bounce"), F.lit(0)).cast("bigint").alias("uj_ct"),
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("dur_sum"))
    return out.select(*_window_cols("w"), "vc", "ch", "ar", "is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-second visitor summary."""
    return visitor_stats_of(applog.events(spark, data_dir))


PRODUCT_MEASURES = ["click_ct", "display_ct", "favor_ct", "cart_ct", "order_sku_num", "order_amount", "order_ct",
                    "payment_amount", "paid_order_ct", "refund_amount", "refund_order_ct", "comment_ct",
                    "good_comment_ct"]
GOOD_APPRAISE = "1201"


def product_stats_of(spark: SparkSession, data_dir: str, ev: DataFrame, ch: DataFrame, day=None,
                     wide: DataFrame | None = None, pay_wide: DataFrame | None = None) -> DataFrame:
    """Ten-second product summary per SKU over seven event sources, then product attributes.

    The normalised changes and the wide order lines each feed several sources,
    so they are written once to the checkpoint folder (which also cuts their
    lineage) and read back by every branch. A caller that has already stored the
    wide and payment-wide layers passes them in, and nothing is recomputed.
    """
    if wide is None:
        ch = materialize(ch)
    nul = F.lit(None)

    def src(df, ts, sku, kind, n=None, amount=None, order_id=None):
        return df.select(ts.alias("ts"), sku.try_cast("bigint").alias("sku_id"), F.lit(kind).alias("kind"),
                         (n if n is not None else F.lit(1)).cast("bigint").alias("n"),
                         (amount if amount is not None else nul).cast(MONEY).alias("amount"),
                         (order_id if order_id is not None else nul).cast("bigint").alias("order_id"))

    # Clicks and displays in one pass over the page events: each page contributes
    # its own click (a product-detail view) and one row per displayed product.
    page = ev.where(F.col("kind") == "page")
    click_elem = F.when((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"),
                        F.array(F.struct(F.lit("click").alias("k"), F.col("item").alias("sku"))))
    disp_elems = F.transform(F.filter(F.coalesce("displays", F.array()), lambda x: x.getField("item_type") == "sku_id"),
                             lambda x: F.struct(F.lit("display").alias("k"), x.getField("item").alias("sku")))
    elems = F.concat(F.coalesce(click_elem, F.array().cast("array<struct<k:string,sku:string>>")), disp_elems)
    page_rows = page.select("ts", F.explode(elems).alias("e"))
    views = page_rows.select(F.col("ts"), F.col("e.sku").try_cast("bigint").alias("sku_id"), F.col("e.k").alias("kind"),
                             F.lit(1).cast("bigint").alias("n"), nul.cast(MONEY).alias("amount"),
                             nul.cast("bigint").alias("order_id"))
    a = F.col("after")

    def ins(table, kind, **kw):
        rows = cdc.inserts_of(ch, table)
        return src(rows, cdc.text_time(a.getItem("create_time")), a.getItem("sku_id"), kind, **kw)

    favors = ins("favor_info", "favor")
    carts = ins("cart_info", "cart")
    refunds = ins("order_refund_info", "refund", amount=a.getItem("refund_amount"),
                  order_id=a.getItem("order_id"))
    comments = ins("comment_info", "comment", amount=None,
                   n=F.when(a.getItem("appraise") == GOOD_APPRAISE, 1).otherwise(0) + F.lit(1000))
    if wide is None:
        wide = materialize(order_wide_of(spark, data_dir, ch))
    if pay_wide is None:
        pay_wide = payment_wide_of(ch, wide)
    orders = src(wide, F.col("create_time"), F.col("sku_id"), "order", n=F.col("sku_num"),
                 amount=F.col("split_total_amount"), order_id=F.col("order_id"))
    pays = src(pay_wide, F.col("payment_create_time"), F.col("sku_id"), "payment",
               amount=F.col("split_total_amount"), order_id=F.col("order_id"))
    allrows = (views.unionByName(favors).unionByName(carts).unionByName(refunds)
               .unionByName(comments).unionByName(orders).unionByName(pays)).where(
        F.col("sku_id").isNotNull() & F.col("ts").isNotNull())
    if day is not None:
        allrows = allrows.where(on_day(F.col("ts"), day))
    return _product_summary(spark, data_dir, allrows)


def _product_summary(spark: SparkSession, data_dir: str, allrows: DataFrame) -> DataFrame:
    """Sums by window and SKU. Rows are summed by order first, which leaves one row for each order to count."""
    by_order = allrows.groupBy(F.window("ts", WINDOW).alias("w"), "sku_id", "kind", "order_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("n").alias("n"), F.sum("amount").alias("amount"),
        F.count(F.when(F.col("n") == 1001, 1)).alias("good"))
    k = F.col("kind")

    def cnt(kind):
        return total(kind, "entries")

    def total(kind, col):
        return F.coalesce(F.sum(F.when(k == kind, F.col(col))), F.lit(0))

    def distinct_orders(kind):
        return F.count(F.when(k == kind, F.col("order_id")))

    agg = by_order.groupBy("w", "sku_id").agg(
        cnt("click").alias("click_ct"), cnt("display").alias("display_ct"), cnt("favor").alias("favor_ct"),
        cnt("cart").alias("cart_ct"), total("order", "n").cast("bigint").alias("order_sku_num"),
        total("order", "amount").cast(MONEY).alias("order_amount"), distinct_orders("order").alias("order_ct"),
        total("payment", "amount").cast(MONEY).alias("payment_amount"),
        distinct_orders("payment").alias("paid_order_ct"),
        total("refund", "amount").cast(MONEY).alias("refund_amount"),
        distinct_orders("refund").alias("refund_order_ct"), cnt("comment").alias("comment_ct"),
        total("comment", "good").alias("good_comment_ct"))
    dims = _skus(spark, data_dir)
    out = agg.join(F.broadcast(dims), "sku_id", "left")
    return out.select(*_window_cols("w"), "sku_id", *PRODUCT_MEASURES, F.col("dim_sku_name").alias("sku_name"),
                      "sku_price", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-second product summary."""
    return product_stats_of(spark, data_dir, applog.events(spark, data_dir), cdcplans.changes(spark, data_dir))


def day_sales_of(spark: SparkSession, data_dir: str, ch: DataFrame, day, bound_s: float = 2.0) -> DataFrame:
    """What one day's orders give to the product summary: amount and orders for each ten seconds and SKU.

    Reads the order changes alone, cut to the day before they are joined.
    """
    sales = joined_lines(ch, bound_s, day).where(F.col("sku_id").isNotNull()).groupBy(
        F.window("create_time", WINDOW).alias("w"), "sku_id").agg(
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
        F.count_distinct("order_id").alias("order_ct"))
    return sales.join(F.broadcast(_skus(spark, data_dir)), "sku_id", "left").select(
        *_window_cols("w"), "sku_id", "order_amount", "order_ct", "spu_id", "spu_name", "tm_id", "tm_name",
        "category3_id", "category3_name")


def province_stats_of(spark: SparkSession, data_dir: str, wide: DataFrame, day=None) -> DataFrame:
    if day is not None:
        wide = wide.where(on_day(F.col("create_time"), day))
    agg = wide.groupBy(F.window("create_time", WINDOW).alias("w"), "province_id").agg(
        F.sum("split_total_amount").cast(MONEY).alias("order_amount"),
        F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"))  # a count that streams keep as well
    out = agg.join(F.broadcast(_provinces(spark, data_dir)), "province_id", "left")
    return out.select(*_window_cols("w"), "province_id", "province_name", "area_code", "iso_code", "iso_3166_2",
                      "order_amount", "order_count")


def province_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second order count and amount per province."""
    return province_stats_of(spark, data_dir, order_wide(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Daily unique visits with the visitor's gender, age and province, stored by day, device by device.

    A later run with the same ``table`` rewrites the days that it finds visits for: the earlier visit of a device stays, with the
    user and province as now known.
    """
    table = table or scratch_path(spark, "daily_active_users", fresh=True)
    keys = ["mid", "day"]
    found = active_users_of(spark, data_dir).withColumn("_run", F.current_timestamp())
    latest = F.struct(-F.unix_micros("ts"), F.col("_run"))
    merge = lambda rows: keyed.last_row(keys, ["_latest"])(rows.withColumn("_latest", latest)).drop("_latest")
    keyed.upsert(found, table, keys, merge, part=F.col("day"))
    return keyed.read_current(spark, table).drop("_run")


def active_users_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unique visits with the visitor's gender, calendar age and province codes."""
    visits = applog.daily_unique_visits(spark, data_dir)
    users = cdcplans.users_of(cdcplans.changes(spark, data_dir)).select(
        F.col("id").alias("_uid"), "gender", "birthday")
    prov = _provinces(spark, data_dir)
    j = (visits.withColumn("_uid", F.col("uid").try_cast("bigint"))
         .withColumn("_ar", F.col("ar").try_cast("bigint"))
         .join(users, "_uid", "left")
         .join(F.broadcast(prov), F.col("_ar") == F.col("province_id"), "left"))
    return j.select("mid", "day", F.hour("ts").cast("int").alias("hour"), "ts", "uid", "gender",
                    calendar_age(F.col("birthday"), F.col("day")).alias("age"), "province_id", "province_name",
                    "area_code", "iso_code", "iso_3166_2")


# DuckDB statements stating what the wide layers return; used by the tests.
WIDE_CTE = """
msgs as (select distinct topic, kafka_partition, kafka_offset, value from db_topic
         where value is not null and json_valid(value) and regexp_matches(value, '^\\s*\\{')),
ins as (
  select json_extract_string(value, '$.table') t, value::json -> '$.data' a from msgs
  where topic = 'db_maxwell' and json_extract_string(value, '$.type') in ('insert', 'bootstrap-insert')
  union all
  select json_extract_string(value, '$.tableName'), value::json -> '$.after' from msgs
  where topic = 'db_cdc' and json_extract_string(value, '$.type') in ('insert', 'create')
),
h as (select try_cast(a->>'id' as bigint) order_id, try_cast(a->>'user_id' as bigint) user_id,
             try_cast(a->>'province_id' as bigint) province_id,
             try_strptime(a->>'create_time', '%Y-%m-%d %H:%M:%S') create_time from ins where t = 'order_info'),
l as (select try_cast(a->>'id' as bigint) detail_id, try_cast(a->>'order_id' as bigint) order_id,
             try_cast(a->>'sku_id' as bigint) sku_id, try_cast(a->>'sku_num' as bigint) sku_num,
             try_cast(a->>'split_total_amount' as decimal(16,2)) split_total_amount,
             try_strptime(a->>'create_time', '%Y-%m-%d %H:%M:%S') line_time from ins where t = 'order_detail'),
w as (select l.detail_id, l.order_id, h.user_id, h.province_id, l.sku_id, l.sku_num, l.split_total_amount,
             h.create_time from h join l on h.order_id = l.order_id
             and l.line_time between h.create_time - interval 2 second and h.create_time + interval 2 second)
"""

ORDER_WIDE_CORE_SQL = "with " + WIDE_CTE + """
select detail_id, order_id, user_id, province_id, sku_id, sku_num, split_total_amount, create_time from w
"""

PROVINCE_STATS_SQL = "with " + WIDE_CTE + """
select time_bucket(interval 10 second, create_time) stt, time_bucket(interval 10 second, create_time) + interval 10 second edt,
       w.province_id, p.name province_name, p.area_code, p.iso_code, p.iso_3166_2,
       cast(sum(split_total_amount) as decimal(16,2)) order_amount, count(distinct order_id) order_count
from w left join dim_province p on p.id = w.province_id
group by all
"""
