"""Parsing the delimited logs: visit actions, phone traffic, and the typed logs.

Visit actions are underscore-separated lines of exactly 13 fields; ``null`` and
``-1`` mark an absent value and id lists are comma-joined. Traffic lines are
tab-separated, with upload and download third and second from the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VISIT_FIELDS = ["date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
                "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
                "pay_category_ids", "pay_product_ids", "city_id"]
ABSENT = ("null", "-1")


def present(col: Column) -> Column:
    """The text, or null where it is one of the absent markers."""
    return F.when(col.isin(*ABSENT), F.lit(None)).otherwise(col)


def id_list(col: Column) -> Column:
    """Comma-joined id text as an array of numbers, absent markers and junk removed."""
    parts = F.split(present(col), ",")
    ids = F.transform(F.coalesce(parts, F.array().cast("array<string>")), lambda x: x.try_cast("bigint"))
    return F.filter(ids, lambda x: x.isNotNull() & (x != -1))


def visit_actions(raw: DataFrame) -> DataFrame:
    """Distinct well-formed action lines as typed columns.

    Identical lines count once. Ids stay numbers (null when absent), lists become
    arrays, and ``action_ts`` is the parsed action time.
    """
    lines = raw.where(F.col("line").isNotNull()).select("line").distinct()
    parts = F.split(F.col("line"), "_")
    fielded = lines.withColumn("f", parts).where(F.size("f") == len(VISIT_FIELDS))
    cols = {name: F.col("f")[i] for i, name in enumerate(VISIT_FIELDS)}
    return fielded.select(
        cols["date"].alias("date"),
        present(cols["user_id"]).try_cast("bigint").alias("user_id"),
        cols["session_id"].alias("session_id"),
        present(cols["page_id"]).try_cast("bigint").alias("page_id"),
        cols["action_time"].alias("action_time"),
        F.try_to_timestamp(cols["action_time"], F.lit("yyyy-MM-dd HH:mm:ss")).alias("action_ts"),
        F.when(cols["search_keyword"] == "null", F.lit(None)).otherwise(cols["search_keyword"]).alias(
            "search_keyword"),
        present(cols["click_category_id"]).try_cast("bigint").alias("click_category_id"),
        present(cols["click_product_id"]).try_cast("bigint").alias("click_product_id"),
        id_list(cols["order_category_ids"]).alias("order_category_ids"),
        id_list(cols["order_product_ids"]).alias("order_product_ids"),
        id_list(cols["pay_category_ids"]).alias("pay_category_ids"),
        id_list(cols["pay_product_ids"]).alias("pay_product_ids"),
        present(cols["city_id"]).try_cast("bigint").alias("city_id"),
    )


def whole_number(col: Column) -> Column:
    """The text as a 64-bit integer when it is an optionally signed run of digits, else null."""
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("bigint"))


def traffic_lines(raw: DataFrame) -> DataFrame:
    """Phone, upload and download bytes from tab-separated traffic lines.

    Lines with fewer than six fields, or whose byte counts are not whole numbers,
    are dropped; repeated lines are kept.
    """
    f = F.split(F.col("line"), "\t")
    n = F.size(f)
    rows = raw.where(F.col("line").isNotNull()).select(f.alias("f"), n.alias("n")).where(F.col("n") >= 6)
    typed = rows.select(
        F.col("f")[1].alias("phone"),
        whole_number(F.element_at("f", -3)).alias("up_flow"),
        whole_number(F.element_at("f", -2)).alias("down_flow"),
    )
    return typed.where(F.col("up_flow").isNotNull() & F.col("down_flow").isNotNull())
