"""Order lifecycle and payment reconciliation over the flat order and receipt logs.

Times in these logs are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.session import scratch_path
from clickwell.sources import keyed
from clickwell.sources.tables import read_table
from clickwell.streaming import jobs, timers

PAY_TIMEOUT_S = 900
LATEST = "7 days"  # how far out of order the log may be


def pays(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "order_log")
    return log.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipt_log")


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the k-th pay of a transaction id with its k-th receipt, in either arrival order.

    Each side is numbered per ``tx_id`` by event time (identical rows take
    consecutive numbers); a full outer join on ``(tx_id, occurrence)`` then gives
    matches and the leftovers of either side. Groups are per transaction, so the
    numbering windows are small.
    """
    p = pays(spark, data_dir)
    r = receipts(spark, data_dir)
    pw = Window.partitionBy("tx_id").orderBy("event_time", "order_id")
    rw = Window.partitionBy("tx_id").orderBy("event_time", "pay_channel")
    pn = p.select("tx_id", F.row_number().over(pw).cast("int").alias("occurrence"), "order_id",
                  F.col("event_time").alias("pay_time"))
    rn = r.select("tx_id", F.row_number().over(rw).cast("int").alias("occurrence"), "pay_channel",
                  F.col("event_time").alias("receipt_time"))
    j = pn.join(rn, ["tx_id", "occurrence"], "full")
    status = (F.when(F.col("pay_time").isNotNull() & F.col("receipt_time").isNotNull(), F.lit("matched"))
              .when(F.col("pay_time").isNotNull(), F.lit("pay_only")).otherwise(F.lit("receipt_only")))
    return j.select("tx_id", "occurrence", status.alias("status"), "order_id", "pay_time", "pay_channel",
                    "receipt_time")


def order_times(log: DataFrame) -> DataFrame:
    """Per order its earliest create and the times of its pays."""
    time = lambda kind: F.when(F.col("event_type") == kind, F.col("event_time"))
    return log.groupBy("order_id").agg(F.min(time("create")).alias("create_time"), F.collect_set(time("pay")).alias("pays"))


def merge_order_times(records: DataFrame) -> DataFrame:
    return records.groupBy("order_id").agg(F.min("create_time").alias("create_time"), F.array_distinct(F.flatten(F.collect_list("pays"))).alias("pays"))


def order_timeouts(spark: SparkSession, data_dir: str, timeout_s: int = PAY_TIMEOUT_S, root: str | None = None) -> DataFrame:
    """Each created order as paid within ``timeout_s`` seconds or timed out.

    Two streams read the log. One keeps a stored record of each order, from which the result is taken. The
    other sends a create to the output ``timeouts`` below ``root`` as soon as its time is over without a pay.
    The end of the table counts as the end of the log, when all open orders time out.
    """
    root = root or scratch_path(spark, "order_timeouts", fresh=True)
    log = jobs.stream_table(spark, data_dir, "order_log")
    keep = jobs.start_upserts(log, order_times, f"{root}/orders", f"{root}/_checkpoint/orders", ["order_id"], merge_order_times)

    timed = log.withColumn("ts", F.timestamp_seconds("event_time"))
    kind = F.col("event_type")

    # The end comes in the same batch as the log, so nothing of it is too late.
    timers.end_log(timed, "order_id", "ts", f"{root}/end")
    waits = timers.unanswered(timers.with_end(timed, "ts", f"{root}/end"), "order_id", "ts", timeout_s, kind == "create", kind == "pay",
                              tie=(kind == "pay").cast("int"), delay=LATEST)
    send = jobs.append_files(waits.where("order_id >= 0").drop("ts"), f"{root}/timeouts", f"{root}/_checkpoint/timeouts")
    jobs.run_to_end([keep, send])

    orders = keyed.read_current(spark, f"{root}/orders").where("create_time is not null")
    paid = F.array_min(F.filter("pays", lambda p: p >= F.col("create_time")))
    status = F.when(F.col("pay_time") - F.col("create_time") < timeout_s, "paid").otherwise("timeout")
    return orders.select("order_id", "create_time", paid.alias("pay_time")).withColumn("status", status)


def stream_outer_join(spark: SparkSession, data_dir: str, bound_s: int = 10) -> DataFrame:
    """Full outer join of pays and receipts on transaction id within ``bound_s`` seconds.

    The batch form of the watermarked stream-stream join in
    ``clickwell.streaming.jobs``; unmatched rows of either side are null-padded.
    """
    p = pays(spark, data_dir).distinct().select(
        F.col("tx_id").alias("p_tx"), "order_id", F.col("event_time").alias("pay_time"))
    r = receipts(spark, data_dir).distinct().select(
        F.col("tx_id").alias("r_tx"), "pay_channel", F.col("event_time").alias("receipt_time"))
    cond = (F.col("p_tx") == F.col("r_tx")) & (F.abs(F.col("pay_time") - F.col("receipt_time")) <= bound_s)
    j = p.join(r, cond, "full")
    return j.select(F.coalesce("p_tx", "r_tx").alias("tx_id"), "order_id", "pay_time", "pay_channel",
                    "receipt_time")


RECONCILE_PAYMENTS_SQL = """
with p as (select tx_id, row_number() over (partition by tx_id order by event_time, order_id) occ, order_id,
                  event_time pay_time from order_log where event_type = 'pay' and tx_id <> ''),
r as (select tx_id, row_number() over (partition by tx_id order by event_time, pay_channel) occ, pay_channel,
             event_time receipt_time from receipt_log)
select coalesce(p.tx_id, r.tx_id) tx_id, cast(coalesce(p.occ, r.occ) as int) occurrence,
       case when p.tx_id is not null and r.tx_id is not null then 'matched'
            when p.tx_id is not null then 'pay_only' else 'receipt_only' end status,
       order_id, pay_time, pay_channel, receipt_time
from p full join r on p.tx_id = r.tx_id and p.occ = r.occ
"""

ORDER_TIMEOUTS_SQL = """
with l as (select distinct * from order_log),
c as (select order_id, min(event_time) create_time from l where event_type = 'create' group by order_id),
p as (select c.order_id, min(l.event_time) pay_time from c join l on l.order_id = c.order_id
      and l.event_type = 'pay' and l.event_time >= c.create_time group by c.order_id)
select c.order_id, create_time, pay_time,
       case when pay_time is not null and pay_time - create_time < 900 then 'paid' else 'timeout' end status
from c left join p using (order_id)
"""

STREAM_OUTER_JOIN_SQL = """
with p as (select distinct tx_id, order_id, event_time pay_time from order_log
           where event_type = 'pay' and tx_id <> ''),
r as (select distinct tx_id, pay_channel, event_time receipt_time from receipt_log)
select coalesce(p.tx_id, r.tx_id) tx_id, order_id, pay_time, pay_channel, receipt_time
from p full join r on p.tx_id = r.tx_id and abs(pay_time - receipt_time) <= 10
"""
