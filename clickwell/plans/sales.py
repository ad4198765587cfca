"""Course sales: every cart line with its course and payment, and totals per course.

Lines join courses and payments on the id plus the date and site partition
columns; payments are one row per order, so the join never multiplies lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def sales_detail(courses: DataFrame, carts: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per cart line: ``orderid, courseid, coursename, sellmoney, paymoney, dt, dn``.

    ``courses``: courseid, coursename, dt, dn; ``carts``: orderid, courseid,
    sellmoney, dt, dn; ``payments``: orderid, paymoney, dt, dn. Missing partners
    give nulls.
    """
    c = courses.select("courseid", "coursename", "dt", "dn")
    p = payments.select("orderid", "paymoney", "dt", "dn")
    j = carts.join(c, ["courseid", "dt", "dn"], "left").join(p, ["orderid", "dt", "dn"], "left")
    return j.select("orderid", "courseid", "coursename", F.col("sellmoney").cast(MONEY), F.col("paymoney").cast(MONEY),
                    "dt", "dn")


def sales_by_course(detail: DataFrame) -> DataFrame:
    """Cart value, paid value and line count per course."""
    return detail.groupBy("courseid").agg(
        F.first("coursename", ignorenulls=True).alias("coursename"), F.sum("sellmoney").cast(MONEY).alias("cart_value"),
        F.coalesce(F.sum("paymoney"), F.lit(0)).cast(MONEY).alias("paid_value"), F.count(F.lit(1)).alias("lines"))
