"""Reports over raw visit-action lines: top categories, their top sessions,
page-to-page conversion, search words and the top products of each area.

Every report starts from the distinct, well-formed lines (see
``clickwell.sources.flatlogs.visit_actions``) and makes a single pass over them;
per-category counts come from one explode and conditional sums rather than three
separate scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.text import share_remark
from clickwell.operators.ordering import top_k, top_k_per_group
from clickwell.sources.flatlogs import visit_actions
from clickwell.sources.tables import read_table

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_actions(read_table(spark, data_dir, "visit_actions"))


def category_counts(acts: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category in one scan.

    Each line becomes a list of ``(category, kind)`` events: its clicked
    category, and one entry per id of its order and pay lists.
    """
    ev = F.struct
    click = F.when(F.col("click_category_id").isNotNull(),
                   F.array(ev(F.col("click_category_id").alias("c"), F.lit(0).alias("k")))).otherwise(
        F.array().cast("array<struct<c:bigint,k:int>>"))
    orders = F.transform("order_category_ids", lambda x: ev(x.alias("c"), F.lit(1).alias("k")))
    pays = F.transform("pay_category_ids", lambda x: ev(x.alias("c"), F.lit(2).alias("k")))
    exploded = acts.select(F.explode(F.concat(click, orders, pays)).alias("e"))
    return exploded.groupBy(F.col("e.c").alias("category_id")).agg(
        F.count(F.when(F.col("e.k") == 0, 1)).alias("clicks"),
        F.count(F.when(F.col("e.k") == 1, 1)).alias("orders"),
        F.count(F.when(F.col("e.k") == 2, 1)).alias("payments"),
    )


def _top_category_order():
    return [F.desc("clicks"), F.desc("orders"), F.desc("payments"), F.asc("category_id")]


def top_categories_of(acts: DataFrame, k: int = 10) -> DataFrame:
    counts = category_counts(acts)
    return top_k(counts, _top_category_order(), k).select(
        "rank", "category_id", "clicks", "orders", "payments")


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories ranked by clicks, then orders, then payments, then id."""
    return top_categories_of(actions(spark, data_dir), k)


def top_sessions(spark: SparkSession, data_dir: str, categories: int = 10, k: int = 10) -> DataFrame:
    """For each top category, the ``k`` sessions with most clicks on it (ties by session id)."""
    acts = actions(spark, data_dir)
    top = top_categories_of(acts, categories).select(F.col("category_id").alias("click_category_id"))
    clicks = acts.where(F.col("click_category_id").isNotNull()).join(
        F.broadcast(top), "click_category_id", "left_semi")
    per_session = clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(
        F.count(F.lit(1)).alias("clicks"))
    ranked = top_k_per_group(per_session, ["category_id"], [F.desc("clicks"), F.asc("session_id")], k,
                             salt=F.pmod(F.xxhash64("session_id"), F.lit(16)))
    return ranked.select("category_id", "rank", "session_id", "clicks")


def page_conversion(spark: SparkSession, data_dir: str, path=DEFAULT_PATH) -> DataFrame:
    """Single-step conversion along ``path``: A->B moves over all actions on A.

    The next page of each action comes from ``lead`` within its session (sessions
    are small), computed before any filtering so that moves are truly adjacent.
    """
    from pyspark.sql import Window

    acts = actions(spark, data_dir).select("session_id", "page_id", "action_time")
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    steps = [(int(a), int(b)) for a, b in zip(path[:-1], path[1:])]
    step_df = acts.sparkSession.createDataFrame(steps, "from_page bigint, to_page bigint")
    pages = [int(p) for p in path[:-1]]
    moves = (acts.withColumn("next_page", F.lead("page_id").over(w))
             .where(F.col("page_id").isin(pages))
             .groupBy(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("moves"))
             .join(F.broadcast(step_df), ["from_page", "to_page"], "left_semi"))
    visits = acts.where(F.col("page_id").isin(pages)).groupBy(F.col("page_id").alias("from_page")).agg(
        F.count(F.lit(1)).alias("visits"))
    return moves.join(visits, "from_page").select(
        "from_page", "to_page", "moves", "visits", (F.col("moves") / F.col("visits")).cast("double").alias("rate"))


def top_search_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most searched words; each search's words are split on single spaces."""
    acts = actions(spark, data_dir).where(F.col("search_keyword").isNotNull())
    words = acts.select(F.explode(F.split("search_keyword", " ")).alias("word")).where(F.col("word") != "")
    weights = words.groupBy("word").agg(F.count(F.lit(1)).alias("weight"))
    return top_k(weights, [F.desc("weight"), F.asc("word")], k).select("rank", "word", "weight")


def top_products_by_area(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Products ranked ``k`` or better by clicks in each area, with the leading cities' shares.

    Cities and SKUs are fixed-size dimensions and are broadcast. Clicks are
    counted once per ``(area, product, city)``; product totals and the city remark
    are derived from those counts, so the click lines are scanned once.
    """
    acts = actions(spark, data_dir).where(F.col("click_product_id").isNotNull())
    cities = read_table(spark, data_dir, "dim_city").select("city_id", "city_name", "area")
    skus = read_table(spark, data_dir, "dim_sku").select(
        F.col("id").alias("click_product_id"), F.col("sku_name").alias("product_name"))
    clicks = acts.join(F.broadcast(cities), "city_id").join(F.broadcast(skus), "click_product_id")
    per_city = clicks.groupBy("area", F.col("click_product_id").alias("product_id"), "product_name",
                              "city_name").agg(F.count(F.lit(1)).alias("city_clicks"))
    per_product = per_city.groupBy("area", "product_id", "product_name").agg(
        F.sum("city_clicks").alias("clicks"),
        share_remark(F.collect_list(F.struct(F.col("city_name").alias("name"), F.col("city_clicks").alias("n"))),
                     F.sum("city_clicks"), top=2)
        .alias("city_remark"))
    ranked = top_k_per_group(per_product, ["area"], [F.desc("clicks")], k, ties="rank",
                             salt=F.pmod(F.col("product_id"), F.lit(16)))
    return ranked.select("area", "product_id", "product_name", "clicks", "rank", "city_remark")


TOP_CATEGORIES_SQL = """
with lines as (select distinct line from visit_actions where line is not null),
f as (select string_split(line, '_') p from lines where len(string_split(line, '_')) = 13),
ev as (
  select try_cast(p[7] as bigint) c, 0 k from f where p[7] not in ('null', '-1') and try_cast(p[7] as bigint) is not null
  union all
  select try_cast(x as bigint), 1 from f, unnest(string_split(p[9], ',')) t(x)
    where p[9] not in ('null', '-1') and try_cast(x as bigint) is not null and try_cast(x as bigint) <> -1
  union all
  select try_cast(x as bigint), 2 from f, unnest(string_split(p[11], ',')) t(x)
    where p[11] not in ('null', '-1') and try_cast(x as bigint) is not null and try_cast(x as bigint) <> -1
),
agg as (
  select c category_id, count(*) filter (where k = 0) clicks, count(*) filter (where k = 1) orders,
         count(*) filter (where k = 2) payments from ev group by c
)
select cast(row_number() over (order by clicks desc, orders desc, payments desc, category_id) as int) rank,
       category_id, clicks, orders, payments
from agg order by clicks desc, orders desc, payments desc, category_id limit 10
"""

TOP_SEARCH_WORDS_SQL = """
with lines as (select distinct line from visit_actions where line is not null),
f as (select string_split(line, '_') p from lines where len(string_split(line, '_')) = 13),
w as (select x word from f, unnest(string_split(p[6], ' ')) t(x) where p[6] <> 'null' and x <> ''),
agg as (select word, count(*) weight from w group by word)
select cast(row_number() over (order by weight desc, word) as int) rank, word, weight
from agg order by weight desc, word limit 3
"""

_LINES_CTE = """
lines as (select distinct line from visit_actions where line is not null),
f as (select string_split(line, '_') p from lines where len(string_split(line, '_')) = 13),
a as (select p[3] session_id, try_cast(case when p[4] in ('null', '-1') then null else p[4] end as bigint) page_id,
             p[5] action_time,
             try_cast(case when p[7] in ('null', '-1') then null else p[7] end as bigint) click_category_id,
             try_cast(case when p[8] in ('null', '-1') then null else p[8] end as bigint) click_product_id,
             try_cast(case when p[13] in ('null', '-1') then null else p[13] end as bigint) city_id
      from f)
"""

TOP_SESSIONS_SQL = "with " + _LINES_CTE + """,
top as (select category_id from (""" + TOP_CATEGORIES_SQL.replace("with lines as", "with lines2 as").replace(
    "from lines where", "from lines2 where") + """)),
c as (select click_category_id category_id, session_id, count(*) clicks from a
      where click_category_id in (select category_id from top) group by 1, 2),
r as (select *, row_number() over (partition by category_id order by clicks desc, session_id) rk from c)
select category_id, cast(rk as int) rank, session_id, clicks from r where rk <= 10
"""

PAGE_CONVERSION_SQL = "with " + _LINES_CTE + """,
n as (select page_id, lead(page_id) over (partition by session_id order by action_time, page_id) nxt from a),
steps as (select unnest([1, 2, 3, 4, 5, 6]) from_page, unnest([2, 3, 4, 5, 6, 7]) to_page),
m as (select page_id from_page, nxt to_page, count(*) moves from n group by 1, 2),
v as (select page_id from_page, count(*) visits from a group by 1)
select m.from_page, m.to_page, moves, visits, moves / visits rate
from m join steps using (from_page, to_page) join v using (from_page)
"""

TOP_PRODUCTS_BY_AREA_SQL = "with " + _LINES_CTE + """,
c as (select area, click_product_id product_id, sku_name product_name, city_name
      from a join dim_city d on d.city_id = a.city_id join dim_sku s on s.id = a.click_product_id
      where click_product_id is not null),
pc as (select area, product_id, product_name, city_name, count(*) n from c group by all),
p as (select area, product_id, product_name, sum(n) clicks,
             list(struct_pack(name := city_name, n := n) order by n desc, city_name) cities from pc group by all),
r as (select *, rank() over (partition by area order by clicks desc) rk from p),
t as (select *, list_transform(cities[1:2], lambda x: x.name || ' ' || cast(floor(x.n * 100 / clicks) as bigint) || '%') shown,
             list_sum(list_transform(cities[1:2], lambda x: cast(floor(x.n * 100 / clicks) as bigint))) shown_sum
      from r where rk <= 3)
select area, product_id, product_name, clicks::bigint clicks, cast(rk as int) rank,
       array_to_string(shown, ',') || case when len(cities) > 2 then ',other ' || cast(100 - shown_sum as varchar) || '%'
                                           else '' end city_remark
from t
"""
