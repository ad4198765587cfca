"""Storage jobs: day-partition overwrite, small-file compaction, bucketed joins,
content routing to folders, an exactly-once streaming sink and appends to the
serving store.

Each job writes under the session's shared checkpoint folder and returns what
it stored, read back, so a caller can check the stored rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators.skew import hot_keys
from clickwell.plans import applog, cdc as cdcplans, warehouse
from clickwell.session import scratch_path
from clickwell.sources import applog as applog_src
from clickwell.sources import files
from clickwell.sources.tables import read_table, table_path
from clickwell.streaming import jobs

HOT_SHARE = 0.05


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.encode()).hexdigest()[:10]


def hot_devices(log_topic: DataFrame, share: float = HOT_SHARE) -> list[str]:
    """Devices holding at least ``share`` of the app-log messages.

    Reads only the message key (the device id) and topic columns: candidates
    come from a sample, their counts from one pruned pass. No more than
    ``1 / share`` devices can hold that much, so bringing them to the driver is safe.
    """
    keyed = log_topic.where((F.col("topic") == "app_log") & F.col("msg_key").isNotNull()).select("msg_key", "kafka_partition",
                                                                                                  "kafka_offset")
    total = keyed.count()
    cand = hot_keys(keyed, "msg_key", fraction=0.1, k=2 * int(1 / share)).collect()
    return [r["msg_key"] for r in cand if total and r["est_rows"] >= share * total]


def daily_partition_overwrite(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the operational events by day, replacing only the days present in the input.

    A day's partition is written by one task, or by up to five when it
    holds a hot device, so the file count per partition stays bounded.
    """
    ev = applog.events(spark, data_dir)
    path = table or scratch_path(spark, "ods_by_day", _tag(data_dir))
    hot = hot_devices(read_table(spark, data_dir, "log_topic"))
    is_hot = F.col("mid").isin(hot) if hot else F.lit(False)
    staged = ev.select(*applog_src.ODS_COLUMNS, "eid")
    files.overwrite_partitions(staged, path, ["day"], hot=is_hot, spread=5, salt_cols=["eid"], drop=["eid"])
    days = ev.select("day").distinct()
    stored = spark.read.parquet(path).join(days, "day", "left_semi")
    return stored.select(*applog_src.ODS_COLUMNS)


def small_file_compaction(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Copy the log topic into about ``size / target_bytes`` files in a new folder, then publish it."""
    src_path = table_path(data_dir, "log_topic")
    src = spark.read.parquet(src_path)
    dst = scratch_path(spark, "compacted_log_topic", fresh=True)
    files.compact_files(spark, src, src_path, dst, target_bytes)
    return spark.read.parquet(dst)


def bucketed_order_join(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Order lines and payments stored bucketed and sorted by order id, joined with no exchange.

    Both tables use the same bucket count, so the sort-merge join reads matching
    buckets side by side and neither side is shuffled.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ch = cdcplans.changes(spark, data_dir)
    lines = cdcplans.order_lines_of(ch).select("order_id", "detail_id", "sku_id", "split_total_amount")
    pays = cdcplans.payments_of(ch).select("order_id", "payment_id", F.col("total_amount").alias("payment_amount"),
                                           "payment_type")
    run = uuid.uuid4().hex[:10]
    root = scratch_path(spark, "bucketed", run)
    lt, pt = f"order_lines_{run}", f"payments_{run}"
    files.write_bucketed(lines, lt, f"{root}/lines", "order_id", n)
    files.write_bucketed(pays, pt, f"{root}/payments", "order_id", n)
    j = spark.table(lt).join(spark.table(pt), "order_id")
    return j.select("order_id", "detail_id", "payment_id", "sku_id", "split_total_amount", "payment_amount",
                    "payment_type")


def route_log_to_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message to the folder of its route and read the routes back."""
    routed = applog.route_log_by_content(spark, data_dir)
    path = scratch_path(spark, "routed_log", fresh=True)
    routed.write.mode("overwrite").partitionBy("route").parquet(path)
    return spark.read.parquet(path)


def exactly_once_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the app log into a day-partitioned file table and read back its committed rows."""
    out = scratch_path(spark, "ods_stream", fresh=True)
    raw = jobs.stream_table(spark, data_dir, "log_topic")
    jobs.run_to_end(jobs.start_ods_ingest(raw, f"{out}/events", f"{out}/_checkpoint",
                                          quarantine_out=f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/events").select(*applog_src.ODS_COLUMNS)


def write_to_store(df: DataFrame, store: str, table: str, helper_cols=(), batch_rows: int = 5000,
                   properties: dict | None = None) -> None:
    """Append rows to the serving store, leaving out helper columns.

    A ``jdbc:`` URL appends through JDBC in batches of ``batch_rows``; any other
    value is a folder where the table is appended as Parquet.
    """
    out = df.drop(*helper_cols)
    if store.startswith("jdbc:"):
        (out.write.mode("append").option("batchsize", batch_rows)
         .jdbc(store, table, properties=properties or {}))
    else:
        out.write.mode("append").parquet(f"{store.rstrip('/')}/{table}")


def serving_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ten-second visitor and province summaries to the store; return the stored visitor rows."""
    store = scratch_path(spark, "serving_store", fresh=True)
    vs = warehouse.visitor_stats(spark, data_dir).withColumn("_window_key", F.unix_seconds("stt"))
    write_to_store(vs, store, "visitor_stats", helper_cols=["_window_key"])
    write_to_store(warehouse.province_stats(spark, data_dir), store, "province_stats")
    return spark.read.parquet(f"{store}/visitor_stats")


def resumable_page_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page-count stream to the end of its input and read the published totals."""
    root = scratch_path(spark, "page_counts", fresh=True)
    raw = jobs.stream_table(spark, data_dir, "log_topic")
    agg = jobs.page_counts(jobs.stream_app_events(raw))
    jobs.run_to_end(jobs.start_versioned_aggregate(agg, f"{root}/table", f"{root}/_checkpoint", ["page_id"], []))
    return jobs.read_latest(spark, f"{root}/table").select("page_id", "pv", "last_ts")
