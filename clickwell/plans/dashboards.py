"""Dashboard answers for one day, read from the summary and detail layers.

Each dashboard builds only the day it needs: the day filter is passed down to
the summary builders so that sources are cut before they are aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.timefn import on_day, ratio
from clickwell.operators.ordering import top_k
from clickwell.plans import applog, cdc as cdcplans, warehouse

DEFAULT_DAY = "2025-06-04"
AMOUNT = "decimal(18,2)"
# Keyword source weights for the keyword score; any other source weighs 0.
SOURCE_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def _day(day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def day_sales(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """The day's order amounts and counts by product."""
    return warehouse.day_sales_of(spark, data_dir, cdcplans.changes(spark, data_dir), day)


def revenue_total(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Gross merchandise value of the day."""
    return revenue_total_of(day_sales(spark, data_dir, day), day)


def revenue_total_of(ps: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    ps = ps.where(on_day(F.col("stt"), day))
    return ps.agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast(AMOUNT).alias("gmv")).select(
        F.lit(_day(day)).alias("day"), "gmv")


def _top_groups(ps: DataFrame, id_col: str, name_col: str, limit: int, extra=()) -> DataFrame:
    agg = ps.groupBy(id_col, name_col).agg(F.sum("order_amount").cast(AMOUNT).alias("order_amount"), *extra)
    pos = agg.where(F.col("order_amount") > 0)
    return top_k(pos, [F.desc("order_amount"), F.asc_nulls_last(id_col)], limit)


def revenue_by_brand(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    """Top brands of the day by order amount."""
    return revenue_by_brand_of(day_sales(spark, data_dir, day), limit)


def revenue_by_brand_of(ps: DataFrame, limit: int = 10) -> DataFrame:
    out = _top_groups(ps, "tm_id", "tm_name", limit)
    return out.select("rank", "tm_id", "tm_name", "order_amount")


def revenue_by_category(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    """Top third-level categories of the day by order amount."""
    return revenue_by_category_of(day_sales(spark, data_dir, day), limit)


def revenue_by_category_of(ps: DataFrame, limit: int = 10) -> DataFrame:
    out = _top_groups(ps, "category3_id", "category3_name", limit)
    return out.select("rank", "category3_id", "category3_name", "order_amount")


def revenue_by_spu(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    """Top products (SPU) of the day by order amount, with summed order counts."""
    return revenue_by_spu_of(day_sales(spark, data_dir, day), limit)


def revenue_by_spu_of(ps: DataFrame, limit: int = 10) -> DataFrame:
    out = _top_groups(ps, "spu_id", "spu_name", limit,
                      extra=[F.sum("order_ct").cast("bigint").alias("order_ct")])
    return out.select("rank", "spu_id", "spu_name", "order_amount", "order_ct")


def revenue_by_province(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Order amount and order count per province for the day."""
    lines = warehouse.joined_lines(cdcplans.changes(spark, data_dir), 2.0, day)
    return revenue_by_province_of(warehouse.province_stats_of(spark, data_dir, lines), day)


def revenue_by_province_of(ps: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    ps = ps.where(on_day(F.col("stt"), day))
    return ps.groupBy("province_id").agg(
        F.first("province_name", ignorenulls=True).alias("province_name"),
        F.sum("order_amount").cast(AMOUNT).alias("order_amount"), F.sum("order_count").cast("bigint").alias(
            "order_count"))


def visitor_stats_for(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    vs = warehouse.visitor_stats_of(applog.events(spark, data_dir), day=day)
    return vs.where(on_day(F.col("stt"), day))


def visitor_summary(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """New against returning visitors: totals, bounce rate, seconds and pages per visit."""
    return visitor_summary_of(visitor_stats_for(spark, data_dir, day), day)


def visitor_summary_of(vs: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    vs = vs.where(on_day(F.col("stt"), day))
    t = vs.groupBy("is_new").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                   ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]])
    uv, sv = F.col("uv_ct"), F.col("sv_ct")
    dur = F.round(ratio(F.col("dur_sum"), sv, 0, guard=uv) / 1000, 1)
    return t.select("is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum",
                    ratio(F.col("uj_ct") * 100, sv, 2, guard=uv).cast("decimal(10,2)").alias("jump_rate"),
                    dur.cast("decimal(12,1)").alias("dur_per_sv"),
                    ratio(F.col("pv_ct"), sv, 2, guard=uv).cast("decimal(10,2)").alias("pv_per_sv"))


def _hours(spark: SparkSession) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("hr"))


def visitors_by_hour(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Visitors, page views and new visitors for each of the 24 hours, zero-filled."""
    return visitors_by_hour_of(visitor_stats_for(spark, data_dir, day), day)


def visitors_by_hour_of(vs: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    spark = vs.sparkSession
    vs = vs.where(on_day(F.col("stt"), day))
    h = vs.groupBy(F.hour("stt").cast("int").alias("hr")).agg(
        F.sum("uv_ct").alias("uv"), F.sum("pv_ct").alias("pv"),
        F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct")).otherwise(0)).alias("new_uv"))
    out = _hours(spark).join(h, "hr", "left")
    return out.select("hr", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["uv", "pv", "new_uv"]])


def top_keywords(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, limit: int = 20) -> DataFrame:
    """The day's most searched keywords with a source-weighted score."""
    return top_keywords_of(applog.keyword_counts(applog.events(spark, data_dir)), day, limit)


def top_keywords_of(ks: DataFrame, day=DEFAULT_DAY, limit: int = 20) -> DataFrame:
    ks = ks.where(on_day(F.col("stt"), day))
    weight = F.lit(0)
    for src, w in SOURCE_WEIGHTS.items():
        weight = F.when(F.col("source") == src, F.lit(w)).otherwise(weight)
    agg = ks.groupBy("keyword").agg(F.sum("ct").cast("bigint").alias("ct"),
                                    F.sum(F.col("ct") * weight).cast("bigint").alias("score"))
    return top_k(agg, [F.desc("ct"), F.asc("keyword")], limit).select("rank", "keyword", "ct", "score")


def daily_totals(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Active devices, new devices and order amount of the day as ``(id, name, value)`` rows."""
    return daily_totals_of(applog.first_starts(applog.startups(spark, data_dir)),
                           cdcplans.orders_of(cdcplans.changes(spark, data_dir)), day)


def daily_totals_of(starts: DataFrame, orders: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    d = _day(day)
    dau = starts.where(F.col("day") == F.lit(d)).agg(F.count(F.lit(1)).alias("v"))
    first_day = starts.groupBy("mid").agg(F.min("day").alias("first_day"))
    new = first_day.where(F.col("first_day") == F.lit(d)).agg(F.count(F.lit(1)).alias("v"))
    amount = orders.where(F.col("create_date") == F.lit(d)).agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("v"))

    def row(df, rid, name):
        return df.select(F.lit(rid).alias("id"), F.lit(name).alias("name"), F.col("v").cast(AMOUNT).alias("value"))

    return row(dau, "dau", "Active devices").unionByName(row(new, "new_mid", "New devices")).unionByName(
        row(amount, "order_amount", "Order amount"))


def hourly_vs_yesterday(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, metric: str = "dau") -> DataFrame:
    """A metric per hour for the day beside the day before, zero-filled."""
    if metric == "dau":
        return hourly_starts_of(applog.first_starts(applog.startups(spark, data_dir)), day)
    elif metric == "order_amount":
        src = cdcplans.orders_of(cdcplans.changes(spark, data_dir)).select(
            F.col("create_date").alias("day"), F.col("create_hour").alias("hr"), F.col("total_amount").alias("v"))
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return _beside_yesterday(src, day)


def hourly_starts_of(starts: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    return _beside_yesterday(starts.select("day", F.col("hour").cast("int").alias("hr"), F.lit(1).cast(AMOUNT).alias("v")), day)


def _beside_yesterday(src: DataFrame, day) -> DataFrame:
    """Sums of ``v`` by hour ``hr`` for a day and the day before."""
    d = _day(day)
    y = d - dt.timedelta(days=1)
    two = src.where(F.col("day").isin(F.lit(d), F.lit(y)))
    h = two.groupBy("hr").agg(F.sum(F.when(F.col("day") == F.lit(d), F.col("v"))).alias("today"),
                              F.sum(F.when(F.col("day") == F.lit(y), F.col("v"))).alias("yesterday"))
    out = _hours(src.sparkSession).join(h, "hr", "left")
    return out.select(F.col("hr").alias("hour"), *[F.coalesce(F.col(c), F.lit(0)).cast(AMOUNT).alias(c)
                                                     for c in ["today", "yesterday"]])


# DuckDB statements stating what the revenue dashboards return for the default day; used by the tests.
_SALES_CTE = "with " + warehouse.WIDE_CTE + f""",
s as (select time_bucket(interval 10 second, w.create_time) stt, w.sku_id, d.spu_id, d.spu_name, d.tm_id, d.tm_name,
             d.category3_id, d.category3_name, coalesce(sum(split_total_amount), 0) order_amount, count(distinct order_id) order_ct
      from w left join dim_sku d on d.id = w.sku_id
      where w.sku_id is not null and cast(w.create_time as date) = date '{DEFAULT_DAY}' group by all)
"""

REVENUE_TOTAL_SQL = _SALES_CTE + f"""
select date '{DEFAULT_DAY}' as day, cast(coalesce(sum(order_amount), 0) as decimal(18,2)) gmv from s
"""

REVENUE_BY_BRAND_SQL = _SALES_CTE + """
select row_number() over (order by sum(order_amount) desc, tm_id nulls last) as rank, tm_id, tm_name,
       cast(sum(order_amount) as decimal(18,2)) order_amount
from s group by tm_id, tm_name having sum(order_amount) > 0 order by rank limit 10
"""

REVENUE_BY_CATEGORY_SQL = _SALES_CTE + """
select row_number() over (order by sum(order_amount) desc, category3_id nulls last) as rank, category3_id, category3_name,
       cast(sum(order_amount) as decimal(18,2)) order_amount
from s group by category3_id, category3_name having sum(order_amount) > 0 order by rank limit 10
"""

REVENUE_BY_SPU_SQL = _SALES_CTE + """
select row_number() over (order by sum(order_amount) desc, spu_id nulls last) as rank, spu_id, spu_name,
       cast(sum(order_amount) as decimal(18,2)) order_amount, cast(sum(order_ct) as bigint) order_ct
from s group by spu_id, spu_name having sum(order_amount) > 0 order by rank limit 10
"""
