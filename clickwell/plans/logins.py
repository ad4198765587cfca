"""Login-failure detection over the login log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.operators.ordering import with_latest, with_neighbors
from clickwell.sources.tables import read_table


def login_failures(spark: SparkSession, data_dir: str, within_s: int = 2) -> DataFrame:
    """Adjacent pairs of failed logins of one user less than ``within_s`` seconds apart.

    Order per user: event time, then failures before successes, then ip.
    Overlapping pairs are all reported, so three quick failures give two rows.
    """
    log = read_table(spark, data_dir, "login_log").distinct()
    w = Window.partitionBy("user_id").orderBy("event_time", F.when(F.col("event_type") == "fail", 0).otherwise(1),
                                              "event_type", "ip")
    nxt = log.select("user_id", "event_type", "event_time", "ip",
                     F.lead("event_type").over(w).alias("n_type"), F.lead("event_time").over(w).alias("n_time"),
                     F.lead("ip").over(w).alias("n_ip"))
    hits = nxt.where((F.col("event_type") == "fail") & (F.col("n_type") == "fail")
                     & ((F.col("n_time") - F.col("event_time")) < within_s))
    return hits.select("user_id", F.col("event_time").alias("first_time"), F.col("n_time").alias("second_time"),
                       F.col("ip").alias("first_ip"), F.col("n_ip").alias("second_ip"))


def login_failure_bursts(spark: SparkSession, data_dir: str, n: int = 2, within_s: int = 2) -> DataFrame:
    """Longest runs of at least ``n`` failed logins, each less than ``within_s`` seconds after the
    one before, and whether the user then got in.

    A burst starts at a failure that continues no other. Every row looks up the latest start before
    it, without a window over all logins of a user.
    """
    fail = F.col("event_type") == "fail"
    log = read_table(spark, data_dir, "login_log").distinct().withColumn("turn", F.when(fail, 0).otherwise(1))
    order = ["event_time", "turn", "event_type", "ip"]
    log = with_neighbors(log, "user_id", order, ["event_type", "event_time"], offset=-1, prefix="last_")
    after_fail = F.coalesce(F.col("last_event_type") == "fail", F.lit(False))
    goes_on = after_fail & (F.col("event_time") - F.col("last_event_time") < within_s)
    log = with_latest(log, ["user_id", *order], F.when(fail & ~goes_on, F.struct(*order)), "start")
    rows = log.where(fail | after_fail)
    bursts = rows.groupBy("user_id", "start").agg(
        F.min(F.when(fail, F.col("event_time"))).alias("first_time"), F.max(F.when(fail, F.col("event_time"))).alias("last_time"),
        F.count_if(fail).alias("failures"), F.array_sort(F.collect_set(F.when(fail, F.col("ip")))).alias("ips"),
        F.max(F.col("event_type") == "success").alias("then_success"))
    return bursts.where(F.col("failures") >= n).drop("start")


# DuckDB statements of the results; used by the tests.
LOGIN_FAILURE_BURSTS_SQL = """
with l as (select distinct * from login_log),
o as (select *, lag(event_type) over w pt, lag(event_time) over w ptime, lead(event_type) over w nt,
             row_number() over w rn from l
      window w as (partition by user_id order by event_time, case when event_type = 'fail' then 0 else 1 end, event_type, ip)),
g as (select *, sum(case when pt = 'fail' and event_time - ptime < 2 then 0 else 1 end)
                over (partition by user_id order by rn) burst from o where event_type = 'fail')
select user_id, min(event_time) first_time, max(event_time) last_time, count(*) failures, list_sort(list(distinct ip)) ips,
       coalesce(arg_max(coalesce(nt, ''), rn) = 'success', false) then_success
from g group by user_id, burst having count(*) >= 2
"""

LOGIN_FAILURES_SQL = """
with l as (select distinct * from login_log),
o as (select *, lead(event_type) over w nt, lead(event_time) over w ntime, lead(ip) over w nip from l
      window w as (partition by user_id order by event_time, case when event_type = 'fail' then 0 else 1 end,
                   event_type, ip))
select user_id, event_time first_time, ntime second_time, ip first_ip, nip second_ip from o
where event_type = 'fail' and nt = 'fail' and ntime - event_time < 2
"""
