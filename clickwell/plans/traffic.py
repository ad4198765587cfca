"""Phone traffic totals from raw tab-separated traffic lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators.ordering import with_positions
from clickwell.sources.flatlogs import traffic_lines
from clickwell.sources.tables import read_table

# Phone-number prefixes and the output bucket each goes to; any other prefix goes to bucket 4.
PREFIX_BUCKETS = {"136": 0, "137": 1, "138": 2, "139": 3}
OTHER_BUCKET = 4


def totals_of(raw: DataFrame) -> DataFrame:
    lines = traffic_lines(raw)
    return lines.groupBy("phone").agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")) \
        .withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload, download and total bytes per phone (64-bit sums; repeated lines count each time)."""
    return totals_of(read_table(spark, data_dir, "flow_log")).select("phone", "up_flow", "down_flow", "sum_flow")


def prefix_bucket(phone) -> F.Column:
    prefix = F.substring(phone, 1, 3)
    expr = F.lit(OTHER_BUCKET)
    for p, b in PREFIX_BUCKETS.items():
        expr = F.when(prefix == p, F.lit(b)).otherwise(expr)
    return expr.cast("int")


def traffic_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals in five prefix buckets, each in total-descending order with positions.

    Positions come from a range-partitioned sort, so a large bucket is numbered
    by many tasks rather than one.
    """
    totals = totals_of(read_table(spark, data_dir, "flow_log")).withColumn("bucket", prefix_bucket(F.col("phone")))
    order = [F.desc("sum_flow"), F.asc("up_flow"), F.asc("phone")]
    ranked = with_positions(totals, order, group="bucket").withColumn("position", F.col("position").cast("int"))
    return ranked.select("bucket", "position", "phone", "up_flow", "down_flow", "sum_flow")


def write_by_prefix(ranked: DataFrame, path: str) -> None:
    """One sorted output folder per bucket."""
    (ranked.repartition("bucket").sortWithinPartitions("bucket", "position")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


TRAFFIC_TOTALS_SQL = """
with f as (select string_split(line, chr(9)) p from flow_log where line is not null),
g as (select p[2] phone, p[len(p) - 2] u, p[len(p) - 1] d from f where len(p) >= 6),
t as (select phone, cast(u as bigint) u, cast(d as bigint) d from g
      where regexp_full_match(u, '[+-]?[0-9]+') and regexp_full_match(d, '[+-]?[0-9]+'))
select phone, sum(u)::bigint up_flow, sum(d)::bigint down_flow, (sum(u) + sum(d))::bigint sum_flow
from t group by phone
"""

TRAFFIC_BY_PREFIX_SQL = "with t as (" + TRAFFIC_TOTALS_SQL + """),
b as (select cast(case substr(phone, 1, 3) when '136' then 0 when '137' then 1 when '138' then 2 when '139' then 3
                  else 4 end as int) bucket, * from t)
select bucket, cast(row_number() over (partition by bucket order by sum_flow desc, up_flow, phone) as int) position,
       phone, up_flow, down_flow, sum_flow
from b
"""
