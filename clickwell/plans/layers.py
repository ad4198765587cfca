"""The whole warehouse as layers: raw topics to operational (ODS), detail (DWD),
wide (DWM) and summary (DWS) tables, then the dashboard tables.

In batch each layer is written under one run folder and the next layer reads
the written table, which cuts the lineage (a lost executor recomputes from the
last written layer, not from the raw topics) and lets every layer be inspected.
The streaming form chains checkpointed queries through the same folders.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickwell.plans import applog, cdc as cdcplans, dashboards, warehouse
from clickwell.session import scratch_path
from clickwell.sources import applog as applog_src, cdc
from clickwell.sources.tables import read_table
from clickwell.streaming import jobs

#: How long after its time a message may arrive and still count in a stream's windows.
LATEST = "7 days"


def _store(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _together(spark: SparkSession, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """Runs steps that don't need each other at the same time, so that the last tasks of one leave no cores idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def warehouse_daily_refresh(spark: SparkSession, data_dir: str, day: str = dashboards.DEFAULT_DAY,
                            root: str | None = None) -> DataFrame:
    """Run every layer for ``day`` and return a manifest ``(layer, table, rows)``.

    Detail and wide layers are built over the whole input (visits and bounces
    need neighbouring days); summaries and dashboards are cut to the day.
    """
    root = root or scratch_path(spark, "warehouse", fresh=True)
    ev, ch = _together(spark, lambda: _store(applog.events(spark, data_dir), f"{root}/ods/app_events", ["day"]),
                       lambda: _store(cdcplans.changes(spark, data_dir), f"{root}/ods/changes"))
    today = ev.where(F.col("day") == F.lit(day).cast("date"))  # reads that day's folder alone
    counted: list[tuple[str, str, Observation]] = []

    def keep(layer, name, df, partition_by=None):
        """A step that stores a table and returns it as stored."""
        rows = Observation()  # counts while the table is written
        counted.append((layer, name, rows))
        return lambda: _store(df.observe(rows, F.count(F.lit(1)).alias("n")), f"{root}/{layer}/{name}", partition_by)

    visits, bounces, wide, orders, starts, *_ = _together(
        spark,
        keep("dwm", "unique_visits", applog.visits_of(ev)),
        keep("dwm", "bounces", applog.bounces_of(ev)),
        keep("dwm", "order_wide", warehouse.order_wide_of(spark, data_dir, ch)),
        keep("dwd", "orders", cdcplans.orders_of(ch)),
        keep("dwd", "first_starts", applog.first_starts(applog.startups(spark, data_dir))),
        keep("dwd", "log_tables", applog.flatten_events(ev), ["kind"]),
        keep("dwd", "log_streams", applog.split_streams(applog.with_repaired_is_new(ev)), ["stream"]),
        keep("ods", "events", applog_src.ods_events(ev), ["day"]),
        keep("dwd", "routed_changes", cdcplans.route_by_rules(ch, spark.read.parquet(f"{data_dir}/table_rules.parquet"))),
        keep("dwd", "users", cdcplans.users_of(ch)))
    pay_wide, vs, prov, ks = _together(
        spark,
        keep("dwm", "payment_wide", warehouse.payment_wide_of(ch, wide)),
        keep("dws", "visitor_stats", warehouse.visitor_stats_of(ev, day=day, stage_events=False, visits=visits, bounces=bounces)),
        keep("dws", "province_stats", warehouse.province_stats_of(spark, data_dir, wide, day=day)),
        keep("dws", "keyword_stats", applog.keyword_counts(today)))
    ps = keep("dws", "product_stats", warehouse.product_stats_of(spark, data_dir, today, ch, day=day, wide=wide, pay_wide=pay_wide))()
    _together(
        spark,
        keep("ads", "revenue_total", dashboards.revenue_total_of(ps, day)),
        keep("ads", "revenue_by_brand", dashboards.revenue_by_brand_of(ps)),
        keep("ads", "revenue_by_category", dashboards.revenue_by_category_of(ps)),
        keep("ads", "revenue_by_spu", dashboards.revenue_by_spu_of(ps)),
        keep("ads", "revenue_by_province", dashboards.revenue_by_province_of(prov, day)),
        keep("ads", "daily_totals", dashboards.daily_totals_of(starts, orders, day)),
        keep("ads", "hourly_vs_yesterday", dashboards.hourly_starts_of(starts, day)),
        keep("ads", "visitor_summary", dashboards.visitor_summary_of(vs, day)),
        keep("ads", "visitors_by_hour", dashboards.visitors_by_hour_of(vs, day)),
        keep("ads", "top_keywords", dashboards.top_keywords_of(ks, day)))
    rows = [(layer, name, seen.get["n"]) for layer, name, seen in counted]
    return spark.createDataFrame(rows, "layer string, table string, rows bigint")


def stored_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream over a table that another streaming query writes."""
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)


def realtime_warehouse_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The layers as chained streaming queries; returns the number of rows of each table.

    The two topics become events and changes. Events feed device totals and keyword windows.
    Changes are routed by the rule table, kept as current users and orders, and joined to wide
    order lines, which feed the province summary. Every query has its own checkpoint: run again
    with the same ``root``, each goes on where it stopped. Windows stay open for ``LATEST``, so
    messages that arrive hours late still count.
    """
    root = root or scratch_path(spark, "stream_warehouse", fresh=True)
    jobs.run_to_end(jobs.start_ods_ingest(jobs.stream_table(spark, data_dir, "log_topic"), f"{root}/ods", f"{root}/_cp/ods",
                                          quarantine_out=f"{root}/quarantine"))
    jobs.run_to_end(jobs.append_files(cdc.normalize_changes(jobs.stream_table(spark, data_dir, "db_topic")), f"{root}/changes",
                                      f"{root}/_cp/changes"))

    def summary(rows: DataFrame, name: str, keys: list[str]):
        return jobs.start_versioned_aggregate(rows, f"{root}/{name}", f"{root}/_cp/{name}", keys, [])

    events, ch = stored_stream(spark, f"{root}/ods"), stored_stream(spark, f"{root}/changes")

    def route(batch: DataFrame) -> DataFrame:
        return cdcplans.route_by_rules(batch, read_table(batch.sparkSession, data_dir, "table_rules"))

    jobs.run_to_end([
        summary(jobs.device_totals(events), "device_totals", ["mid"]),
        summary(applog.keyword_counts(events.withWatermark("ts", LATEST)), "keyword_stats", ["stt", "keyword"]),
        jobs.start_routing(ch, route, f"{root}/routed", f"{root}/_cp/routed"),
        *(jobs.start_current_rows(ch, t, f"{root}/{t}", f"{root}/_cp/{t}") for t in ("user_info", "order_info"))])

    users = jobs.read_latest(spark, f"{root}/user_info").where("op != 'delete'").select(
        F.col("row_id").alias("user_id"), F.col("image").getItem("gender").alias("gender"), F.col("image").getItem("birthday").alias("birthday"))
    headers, lines = (of(ch).drop("kafka_offset", "kafka_partition") for of in (cdcplans.order_headers_of, cdcplans.order_lines_of))
    joined = jobs.header_line_join(headers, lines, bound="2 seconds", delay=LATEST)
    jobs.run_to_end(jobs.append_files(warehouse.widened(spark, data_dir, joined, users), f"{root}/order_wide", f"{root}/_cp/order_wide"))
    wide = stored_stream(spark, f"{root}/order_wide").withWatermark("create_time", LATEST)
    jobs.run_to_end(summary(warehouse.province_stats_of(spark, data_dir, wide), "province_stats", ["stt", "province_id"]))

    plain = [("ods", "ods"), ("ods", "quarantine"), ("dwd", "changes"), ("dwd", "routed/facts"), ("dwm", "order_wide")]
    latest = [("dwd", "routed/dimensions"), ("dwd", "user_info"), ("dwd", "order_info"), ("dws", "device_totals"),
              ("dws", "keyword_stats"), ("dws", "province_stats")]
    rows = [(layer, name, spark.read.parquet(f"{root}/{name}").count()) for layer, name in plain]
    rows += [(layer, name, jobs.read_latest(spark, f"{root}/{name}").count()) for layer, name in latest]
    return spark.createDataFrame(rows, "layer string, table string, rows bigint")


def visitor_stats_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ten-second visitor summary of a log that is read as a stream.

    The stream stores every event once and remembers how far it read. A late bounce, or an earlier
    visit of a device that arrives days later, changes windows long past; so the summary is taken
    from the stored events after each run instead of closing windows, and no message is ever too late.
    """
    root = root or scratch_path(spark, "visitor_stream", fresh=True)
    events = jobs.stream_app_events(jobs.stream_table(spark, data_dir, "log_topic"))
    jobs.run_to_end(jobs.append_files(events, f"{root}/events", f"{root}/_checkpoint"))
    return warehouse.visitor_stats_of(spark.read.schema(events.schema).parquet(f"{root}/events"), stage_events=False)
