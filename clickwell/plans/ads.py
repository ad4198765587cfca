"""Ad-click reports: counts per province and ad, the top ads of each province,
event-time windows, and a running count published as a changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators.ordering import top_k_per_group
from clickwell.sources.tables import read_table


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_log").withColumn("click_ts", F.timestamp_seconds("ts"))


def ad_clicks_of(df: DataFrame) -> DataFrame:
    return df.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (province, ad); identical rows are separate clicks."""
    return ad_clicks_of(clicks(spark, data_dir))


def top_ads_per_province(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads of each province (ties by ad id)."""
    counts = ad_clicks_of(clicks(spark, data_dir))
    ranked = top_k_per_group(counts, ["province"], [F.desc("clicks"), F.asc("ad_id")], k,
                             salt=F.pmod(F.col("ad_id"), F.lit(16)))
    return ranked.select("province", "rank", "ad_id", "clicks")


def windowed_clicks(df: DataFrame, size: str, slide: str | None = None, distinct_users: bool = False) -> DataFrame:
    """Clicks per ad in epoch-aligned tumbling (or sliding) event-time windows."""
    w = F.window("click_ts", size, slide) if slide else F.window("click_ts", size)
    aggs = [F.count(F.lit(1)).alias("clicks")]
    if distinct_users:
        aggs.append(F.count_distinct("user_id").alias("users"))
    out = df.groupBy(w.alias("w"), "ad_id").agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id",
                      *[a for a in ["clicks", "users"] if a in out.columns])


def tumbling_window_counts(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Hourly clicks and distinct users per ad."""
    return windowed_clicks(clicks(spark, data_dir), size, distinct_users=True)


def sliding_window_counts(spark: SparkSession, data_dir: str, size: str = "1 hour",
                          slide: str = "10 minutes") -> DataFrame:
    """Clicks per ad over one-hour windows sliding every ten minutes.

    Rows are first counted per ad and slide-sized slot, so the sliding expansion
    (six windows per slot) runs on pre-aggregated rows rather than raw clicks.
    """
    df = clicks(spark, data_dir)
    slot = windowed_clicks(df, slide).select(F.col("window_start").alias("slot_ts"), "ad_id", "clicks")
    w = F.window("slot_ts", size, slide)
    out = slot.groupBy(w.alias("w"), "ad_id").agg(F.sum("clicks").alias("clicks"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id",
                      "clicks")


CHANGE_CHUNK = 4096


def changelog_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running click count per ad as add and retract rows.

    With ``n`` clicks an ad emits ``2n - 1`` changes: add 1, then for each further
    click a retraction of the old count and an add of the new one. Only the
    per-ad count is aggregated; the change rows are generated from it in chunks
    of ``CHANGE_CHUNK`` spread over tasks, so a hot ad does not produce all of
    its rows in one task.
    """
    counts = clicks(spark, data_dir).groupBy("ad_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.col("n") * 2 - 1
    chunks = counts.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((total - 1) / CHANGE_CHUNK))))
    spread = chunks.repartition("ad_id", "chunk")
    lo = F.col("chunk") * CHANGE_CHUNK + 1
    hi = F.least(total, lo + CHANGE_CHUNK - 1)
    rows = spread.withColumn("change_no", F.explode(F.sequence(lo, hi)))
    is_add = (F.col("change_no") % 2) == 1
    value = F.when(is_add, (F.col("change_no") + 1) / 2).otherwise(F.col("change_no") / 2)
    return rows.select("ad_id", F.col("change_no").cast("bigint"), is_add.alias("is_add"),
                       value.cast("bigint").alias("clicks"))


AD_CLICKS_SQL = "select province, ad_id, count(*) clicks from ad_click_log group by province, ad_id"

TOP_ADS_PER_PROVINCE_SQL = """
with c as (select province, ad_id, count(*) clicks from ad_click_log group by province, ad_id),
r as (select *, row_number() over (partition by province order by clicks desc, ad_id) rk from c)
select province, cast(rk as int) rank, ad_id, clicks from r where rk <= 3
"""

TUMBLING_WINDOW_COUNTS_SQL = """
select to_timestamp(floor(ts / 3600) * 3600)::timestamp window_start,
       to_timestamp(floor(ts / 3600) * 3600 + 3600)::timestamp window_end,
       ad_id, count(*) clicks, count(distinct user_id) users
from ad_click_log group by 1, 2, 3
"""

SLIDING_WINDOW_COUNTS_SQL = """
with s as (select ad_id, floor(ts / 600)::bigint slot from ad_click_log),
w as (select ad_id, slot - k ws from s, range(0, 6) t(k))
select to_timestamp(ws * 600)::timestamp window_start, to_timestamp(ws * 600 + 3600)::timestamp window_end,
       ad_id, count(*) clicks
from w group by ws, ad_id
"""
