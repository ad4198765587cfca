"""Structured Streaming jobs.

Sources are folders of Parquet files read with ``readStream`` (a topic dump lands
as files; a Kafka source has the same columns). Every job takes a checkpoint
location: restarting on the same checkpoint resumes from the committed read
position and state, so a stop, a failure or a change that keeps no state loses
and repeats nothing. File sinks commit through their metadata log, so only files
of committed batches are ever visible.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwell.session import materialize
from clickwell.sources import applog, cdc, keyed
from clickwell.sources.files import is_dir
from clickwell.sources.tables import table_path

# Copies of one message can arrive days apart, so exact de-duplication keeps every
# digest seen; a deployment that accepts a bound passes ``dedup_delay``.
DEDUP_DELAY = None
COMMIT_ORDER = ["kafka_offset", "kafka_partition", "topic"]  # of one row's changes, which share a partition


def stream_files(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder`` (optionally only those matching ``glob``)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the table ``name`` of a data folder, which is one Parquet file or a folder of them."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    if is_dir(spark, path):
        return stream_files(spark, path, schema, files_per_trigger=files_per_trigger)
    return stream_files(spark, data_dir, schema, glob=f"{name}.parquet", files_per_trigger=files_per_trigger)


def stream_app_events(raw: DataFrame, dedup_delay: str | None = DEDUP_DELAY) -> DataFrame:
    """Valid app events from a streaming topic dump, each distinct message text once.

    Copies are recognised by a SHA-256 digest of the text, so the de-duplication
    state holds 32-byte keys rather than whole messages. Without ``dedup_delay``
    the state keeps every digest (exact across any arrival gap); with it, copies
    arriving more than ``dedup_delay`` apart are no longer recognised.
    """
    msgs = raw.where((F.col("topic") == "app_log") & F.col("value").isNotNull()).withColumn(
        "_digest", F.unhex(F.sha2(F.col("value"), 256)))
    if dedup_delay:
        msgs = msgs.withWatermark("kafka_ts", dedup_delay).dropDuplicatesWithinWatermark(["_digest"])
    else:
        msgs = msgs.dropDuplicates(["_digest"])
    distinct_msgs = msgs.withColumn("arrival", F.struct("kafka_ts", "topic", "kafka_partition", "kafka_offset"))
    return applog.decode_events(distinct_msgs.select("value", "arrival"))


def start_ods_ingest(raw: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                     quarantine_out: str | None = None) -> list[StreamingQuery]:
    """Operational-layer ingest: typed events to ``out`` partitioned by day, exactly once.

    The file sink records each committed batch in its metadata log together with
    the checkpointed read position, so replays after a failure neither lose nor
    duplicate rows, and files of an uncommitted batch are never read back.
    Invalid messages go to ``quarantine_out`` with topic, partition and offset.
    """
    ev = applog.ods_events(stream_app_events(raw))
    w = ev.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/events").partitionBy("day")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    queries = [w.start(out)]
    if quarantine_out:
        bad = applog.parse_app_log(raw).where(~F.col("valid")).select(
            "topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")
        qw = bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
        qw = qw.trigger(availableNow=True) if available_now else qw.trigger(processingTime="5 seconds")
        queries.append(qw.start(quarantine_out))
    return queries


def append_files(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to the Parquet table ``out``, each exactly once."""
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start(out)


def start_upserts(stream: DataFrame, rows_of: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, keys: Sequence[str],
                  merge: keyed.Merge) -> StreamingQuery:
    """Keep a stored table with one row for each key up to date; ``rows_of`` makes its rows from each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(rows_of(batch), table, keys, merge)

    return per_batch(stream, publish, checkpoint)


def start_current_rows(changes: DataFrame, table: str, table_path: str, checkpoint: str,
                       changes_of: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Keep the last change of every row of ``table``, by its id, as a stored table.

    Deleted rows stay as such, so that an older change that arrives late doesn't bring them back.
    ``changes_of`` turns each batch into changes, if the stream holds raw messages.
    """

    def rows_of(batch: DataFrame) -> DataFrame:
        rows = cdc.row_image(changes_of(batch).where(F.col("table_name") == table)).where("row_id is not null")
        return rows.select("row_id", "op", "image", *COMMIT_ORDER)

    return start_upserts(changes, rows_of, table_path, checkpoint, ["row_id"], keyed.last_row(["row_id"], COMMIT_ORDER))


def start_routing(changes: DataFrame, route: Callable[[DataFrame], DataFrame], out: str, checkpoint: str) -> StreamingQuery:
    """Send routed changes on: facts to one folder per target, dimensions to current rows by primary key.

    ``route`` runs for every batch and may read its rules anew each time. A batch that runs again
    replaces its own facts. The changes of dimensions are also kept one by one, like facts.
    """
    keys = ["sink_table", "pk_value"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        routed = materialize(route(batch))
        for kind, folder in (("kafka", "facts"), ("hbase", "dimension_changes")):
            write_batch(routed.where(F.col("sink_type") == kind), f"{out}/{folder}", "sink_table", batch_id)
        keyed.upsert(routed.where(F.col("sink_type") == "hbase"), f"{out}/dimensions", keys, keyed.last_row(keys, COMMIT_ORDER))

    return per_batch(changes, publish, checkpoint)


def write_batch(rows: DataFrame, out: str, target: str, batch_id: int) -> None:
    """One folder for each ``target`` and batch, replaced if the batch runs again."""
    (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(target, "batch").parquet(out))


def start_versioned_aggregate(agg: DataFrame, table_path: str, checkpoint: str, keys, order,
                              available_now: bool = True) -> StreamingQuery:
    """Keep a running aggregate as a stored table.

    ``agg`` runs in update mode; each batch's changed keys replace their stored rows. Rows know their
    batch, so a batch that runs again changes nothing.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(batch.withColumn("_batch", F.lit(batch_id)), table_path, keys, keyed.last_row(keys, ["_batch", *order]))

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a table that a stream keeps up to date."""
    return keyed.read_current(spark, table_path).drop("_batch")


def page_counts(events: DataFrame) -> DataFrame:
    """Running page views and latest view time per page."""
    pg = events.where(F.col("kind") == "page")
    return pg.groupBy("page_id").agg(F.count(F.lit(1)).alias("pv"), F.max("ts").alias("last_ts"))


def device_totals(events: DataFrame) -> DataFrame:
    """Running page-view count, time on page, maximum and mean per device."""
    pg = events.where(F.col("kind") == "page")
    return pg.groupBy("mid").agg(F.count(F.lit(1)).alias("pv"), F.sum("during_time").alias("dur_sum"),
                                 F.max("during_time").alias("dur_max"), F.avg("during_time").alias("dur_avg"))


def windowed_ad_clicks(clicks: DataFrame, size: str = "1 hour", delay: str = "3 hours") -> DataFrame:
    """Watermarked tumbling windows of clicks and distinct users per ad (append mode: one row per closed window)."""
    c = clicks.withColumn("click_ts", F.timestamp_seconds("ts")).withWatermark("click_ts", delay)
    out = c.groupBy(F.window("click_ts", size).alias("w"), "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.size(F.collect_set("user_id")).cast("bigint").alias("users"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id", "clicks",
                      "users")


def late_page_windows(events: DataFrame, size: str = "5 seconds", delay: str = "3 seconds") -> DataFrame:
    """Five-second page-view counts; rows behind the watermark are dropped by the engine and
    reported in the query progress as ``numRowsDroppedByWatermark``."""
    pg = events.where(F.col("kind") == "page").withWatermark("ts", delay)
    out = pg.groupBy(F.window("ts", size).alias("w")).agg(F.count(F.lit(1)).alias("kept"))
    return out.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "kept")


def pay_receipt_join(pays: DataFrame, receipts: DataFrame, bound_s: int = 10, delay: str = "1 minute") -> DataFrame:
    """Watermarked full outer stream join of pays and receipts within ``bound_s`` seconds.

    The time bound lets the engine expire state and emit null-padded rows once
    the watermark passes it.
    """
    p = (pays.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
         .select(F.col("tx_id").alias("p_tx"), "order_id", F.col("event_time").alias("pay_time"))
         .withColumn("p_ts", F.timestamp_seconds("pay_time")).withWatermark("p_ts", delay))
    r = (receipts.select(F.col("tx_id").alias("r_tx"), "pay_channel", F.col("event_time").alias("receipt_time"))
         .withColumn("r_ts", F.timestamp_seconds("receipt_time")).withWatermark("r_ts", delay))
    cond = (F.col("p_tx") == F.col("r_tx")) & (F.col("r_ts") >= F.col("p_ts") - F.expr(f"INTERVAL {bound_s} SECONDS")) & (
        F.col("r_ts") <= F.col("p_ts") + F.expr(f"INTERVAL {bound_s} SECONDS"))
    j = p.join(r, cond, "fullOuter")
    return j.select(F.coalesce("p_tx", "r_tx").alias("tx_id"), "order_id", "pay_time", "pay_channel", "receipt_time")


def run_to_end(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def run_batches(spark: SparkSession, build: Callable[[], list[StreamingQuery]]) -> None:
    """Start the queries built by ``build`` and wait until each has consumed its input."""
    run_to_end(build())


def with_event_time(df: DataFrame, col: str, unit: str = "s", delay: str = "0 seconds", out: str = "event_ts"):
    """An event-time column from epoch seconds or milliseconds, with a watermark ``delay`` behind it."""
    ts = F.timestamp_seconds(col) if unit == "s" else F.timestamp_millis(col)
    return df.withColumn(out, ts).withWatermark(out, delay)


def per_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
    """Run a batch function on each micro-batch with no carried state (``fn(batch, batch_id)``)."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def header_line_join(headers: DataFrame, lines: DataFrame, bound: str = "24 hours", delay: str = "1 hour"):
    """Order lines matched to their header across micro-batches, in either arrival order.

    Both sides are watermarked streams with ``order_id`` and an event time
    (``create_time`` for headers, ``line_time`` for lines); the time bound lets the
    engine drop unmatched rows once the watermark passes ``bound``.
    """
    h = headers.withWatermark("create_time", delay).alias("h")
    ln = lines.withWatermark("line_time", delay).alias("l")
    cond = (F.col("h.order_id") == F.col("l.order_id")) & (
        F.col("l.line_time") >= F.col("h.create_time") - F.expr(f"INTERVAL {bound}")) & (
        F.col("l.line_time") <= F.col("h.create_time") + F.expr(f"INTERVAL {bound}"))
    return h.join(ln, cond, "inner").drop(F.col("l.order_id"))


def lookup_dimensions(batch: DataFrame, spark: SparkSession, dims: list[tuple[str, str, str]]) -> DataFrame:
    """Left-join a micro-batch to the current version of each dimension.

    ``dims`` lists ``(path, fact_key, dim_key)``; each path is re-read for every
    batch, so dimension changes apply without a restart, and a missing dimension
    row leaves nulls instead of failing the batch.
    """
    out = batch
    for path, fact_key, dim_key in dims:
        dim = spark.read.parquet(path)
        out = out.join(dim, out[fact_key] == dim[dim_key], "left").drop(dim[dim_key])
    return out
