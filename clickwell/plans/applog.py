"""App-log layers and reports: the operational event table, the detail layers
derived from it (repaired new-visitor flag, split and flattened streams, daily
visits, bounces, start-ups) and reports over them.

Per-device logic avoids windows partitioned by device: one crawler device sends
about a tenth of all messages, and a device-partitioned window would sort all of
it in one task. Instead, per-device facts (first claim of being new, first entry
of the day) are grouped aggregates with map-side partial results, and are
attached back to their event by an equi-join on the event's identity
``(mid, ts, eid)``, whose keys are nearly unique. Bounces use a join bucketed
on ``(mid, 10-second slot)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.functions.text import keyword_tokens
from clickwell.operators.intervals import interval_join
from clickwell.operators.ordering import join_positions, with_positions, with_prefix_max
from clickwell.operators.skew import hot_keys, salted_agg, salted_join
from clickwell.session import materialize, scratch_path
from clickwell.sources import applog, keyed
from clickwell.sources.tables import read_table
from clickwell.streaming import jobs, timers

EVENT_ID = ["mid", "ts", "eid"]


def log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_topic")


def events(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    return applog.app_events(log_topic(spark, data_dir), keep_value=keep_value)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return applog.page_events(events(spark, data_dir))


# ---------------------------------------------------------------- operational layer

def ods_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid app events, each distinct message once, as typed operational rows."""
    return applog.ods_events(events(spark, data_dir))


def write_ods(ods: DataFrame, quarantined: DataFrame, path: str) -> None:
    """Store events partitioned by day, and invalid messages beside them."""
    ods.write.mode("overwrite").partitionBy("day").parquet(f"{path}/events")
    quarantined.write.mode("overwrite").parquet(f"{path}/quarantine")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of page events."""
    return pages(spark, data_dir).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct devices among page events."""
    return pages(spark, data_dir).agg(F.count_distinct("mid").alias("uv"))


def unique_visitors_approx(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Distinct page-viewing devices per day from an HLL sketch.

    ``lg_k = 16`` gives about 0.4% relative standard error in fixed memory per
    day. The sketch is a compact binary value that partial aggregation merges on
    the map side; ``daily_visitor_sketches`` keeps the sketches themselves so that
    weeks or months can be estimated later by merging days.
    """
    sketches = daily_visitor_sketches(pages(spark, data_dir), lg_k)
    return sketches.select("day", F.hll_sketch_estimate("sketch").alias("uv_estimate"))


def daily_visitor_sketches(pg: DataFrame, lg_k: int = 16) -> DataFrame:
    """One mergeable HLL sketch of the page-viewing devices per day."""
    return pg.groupBy("day").agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))


def channel_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action elements of page events per (channel, action id)."""
    acts = pages(spark, data_dir).select("ch", F.explode("actions").alias("a"))
    return acts.groupBy("ch", F.col("a.action_id").alias("action_id")).agg(F.count(F.lit(1)).alias("actions"))


# ---------------------------------------------------------------- detail layers

def with_repaired_is_new(ev: DataFrame) -> DataFrame:
    """Adds ``is_new_fixed``: only a device's earliest ``'1'`` claim keeps ``'1'``.

    The earliest claim per device is a grouped minimum over ``(ts, eid)``; it is
    joined back on the event identity, so no task holds a whole device.
    """
    claims = (ev.where(F.col("is_new") == "1").groupBy("mid")
              .agg(F.min(F.struct("ts", "eid")).alias("c"))
              .select("mid", F.col("c.ts").alias("ts"), F.col("c.eid").alias("eid"), F.lit(True).alias("_first")))
    joined = ev.join(claims, EVENT_ID, "left")
    fixed = F.when(F.col("is_new") == "1", F.when(F.col("_first"), F.lit("1")).otherwise(F.lit("0"))).otherwise(
        F.col("is_new"))
    return joined.withColumn("is_new_fixed", fixed).drop("_first")


def new_visitor_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its raw and repaired new-visitor flag."""
    ev = with_repaired_is_new(events(spark, data_dir))
    return ev.select("mid", "ts", "kind", "page_id", F.col("is_new").alias("is_new_raw"),
                     F.col("is_new_fixed").alias("is_new"))


def split_streams(ev: DataFrame) -> DataFrame:
    """Start, page and display records with the repaired flag (``ev`` must carry ``is_new_fixed``)."""
    base = [F.col("mid"), F.col("ts"), F.col("is_new_fixed").alias("is_new")]
    nul = F.lit(None)
    starts = ev.where(F.col("kind") == "start").select(
        F.lit("start").alias("stream"), *base, nul.cast("string").alias("page_id"),
        nul.cast("string").alias("item"), nul.cast("string").alias("item_type"),
        nul.cast("string").alias("display_type"), nul.cast("bigint").alias("pos_id"),
        nul.cast("bigint").alias("display_order"))
    pg = ev.where(F.col("kind") == "page")
    page_rows = pg.select(
        F.lit("page").alias("stream"), *base, "page_id", "item", "item_type",
        nul.cast("string").alias("display_type"), nul.cast("bigint").alias("pos_id"),
        nul.cast("bigint").alias("display_order"))
    disp = pg.select(*base, "page_id", F.explode("displays").alias("d")).select(
        F.lit("display").alias("stream"), "mid", "ts", "is_new", "page_id", F.col("d.item").alias("item"),
        F.col("d.item_type").alias("item_type"), F.col("d.display_type").alias("display_type"),
        F.col("d.pos_id").alias("pos_id"), F.col("d.order").alias("display_order"))
    return starts.unionByName(page_rows).unionByName(disp)


def log_split_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, page and display streams; displays exploded with their page id and time."""
    return split_streams(with_repaired_is_new(events(spark, data_dir)))


def write_split(split: DataFrame, path: str) -> None:
    """One output folder per stream."""
    split.write.mode("overwrite").partitionBy("stream").parquet(path)


COMMON = ["mid", "uid", "ar", "ch", "is_new", "vc", "os", "md", "ba", "ts"]
FLAT_COLUMNS = ["kind", *COMMON, "page_id", "last_page_id", "during_time", "item", "item_type", "display_type",
                "pos_id", "action_id", "action_ts", "error_code", "loading_time"]


def flatten_events(ev: DataFrame) -> DataFrame:
    """Error rows for failed events; start, page, display and action rows for the rest."""
    typed = {"page_id": "string", "last_page_id": "string", "during_time": "bigint", "item": "string",
             "item_type": "string", "display_type": "string", "pos_id": "bigint", "action_id": "string",
             "action_ts": "timestamp", "error_code": "string", "loading_time": "bigint"}

    def shape(df: DataFrame, kind: str, **cols: Column) -> DataFrame:
        out = [F.lit(kind).alias("kind"), *[F.col(c) for c in COMMON]]
        for name, t in typed.items():
            out.append((cols[name] if name in cols else F.lit(None)).cast(t).alias(name))
        return df.select(*out)

    errs = shape(ev.where("has_err"), "err", error_code=F.col("err.error_code"))
    ok = ev.where(~F.col("has_err"))
    starts = shape(ok.where(F.col("start").isNotNull()), "start", loading_time=F.col("start.loading_time"))
    pg = ok.where(F.col("kind") == "page")
    page_cols = dict(page_id=F.col("page_id"), last_page_id=F.col("last_page_id"), during_time=F.col("during_time"))
    page_rows = shape(pg, "page", item=F.col("item"), item_type=F.col("item_type"), **page_cols)
    disp = shape(pg.withColumn("d", F.explode("displays")), "display", item=F.col("d.item"),
                 item_type=F.col("d.item_type"), display_type=F.col("d.display_type"), pos_id=F.col("d.pos_id"),
                 **page_cols)
    acts = shape(pg.withColumn("a", F.explode("actions")), "action", item=F.col("a.item"),
                 item_type=F.col("a.item_type"), action_id=F.col("a.action_id"),
                 action_ts=F.timestamp_millis(F.col("a.ts")), **page_cols)
    return errs.unionByName(starts).unionByName(page_rows).unionByName(disp).unionByName(acts)


def log_flatten_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat error, start, page, display and action rows carrying the common fields."""
    return flatten_events(events(spark, data_dir)).select(*FLAT_COLUMNS)


def write_flat(flat: DataFrame, path: str) -> None:
    """One table per kind."""
    flat.write.mode("overwrite").partitionBy("kind").parquet(path)


def entries(ev: DataFrame) -> DataFrame:
    return ev.where((F.col("kind") == "page") & F.col("last_page_id").isNull())


def visits_of(ev: DataFrame) -> DataFrame:
    """First entry page view per device and UTC day (a grouped minimum, no device window)."""
    carry = ["eid", "page_id", "uid", "ar", "ch", "vc", "is_new"]
    first = F.min(F.struct("ts", *carry)).alias("v")
    out = entries(ev).groupBy("mid", "day").agg(first)
    return out.select("mid", "day", F.col("v.ts").alias("ts"), *[F.col("v." + c).alias(c) for c in carry])


def daily_unique_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unique-visitor detail layer: one row per device and day."""
    return visits_of(events(spark, data_dir)).select("mid", "day", "ts", "page_id", "uid", "ar", "ch", "vc",
                                                     "is_new")


def bounces_of(ev: DataFrame, within_s: float = 10.0) -> DataFrame:
    """Entries whose device's next page event is not a non-entry less than ``within_s`` later.

    For each entry, the page events of the same device in ``[ts, ts + within)``
    are found with a join bucketed on ``(mid, time slot)``; the earliest of them
    decides. Events at the same time follow each other by their event id.
    """
    pg = ev.where(F.col("kind") == "page")
    ent = entries(ev).select("mid", "ts", "eid", "page_id", "ar", "ch", "vc", "is_new")
    nxt = pg.select("mid", F.col("ts").alias("n_ts"), F.col("eid").alias("n_eid"), F.col("last_page_id").isNull().alias("n_entry"))
    left = ent.select("mid", F.col("ts").alias("e_ts"), F.col("eid").alias("e_eid"))
    near = interval_join(left, nxt, ["mid"], "e_ts", "n_ts", 0.0, within_s, lower_inclusive=True,
                         upper_inclusive=False).where("n_ts > e_ts or n_eid > e_eid")
    first_next = near.groupBy("mid", "e_ts", "e_eid").agg(F.min(F.struct("n_ts", "n_eid", "n_entry")).alias("n"))
    stays = first_next.where(~F.col("n.n_entry")).select("mid", F.col("e_ts").alias("ts"), F.col("e_eid").alias("eid"))
    return ent.join(stays, EVENT_ID, "left_anti")


def bounce_detection(spark: SparkSession, data_dir: str, within_s: float = 10.0) -> DataFrame:
    """The bounce detail layer."""
    return bounces_of(events(spark, data_dir), within_s).select("mid", "ts", "page_id", "ar", "ch", "vc", "is_new")


def bounces_stream(spark: SparkSession, data_dir: str, root: str, within_s: int = 10, delay: str = "7 days") -> DataFrame:
    """The bounce detail layer from a stream, which sends each bounce out once its time is over.

    The end of the table counts as the end of the log.
    """
    jobs.run_to_end(jobs.append_files(jobs.stream_app_events(jobs.stream_table(spark, data_dir, "log_topic")), f"{root}/events", f"{root}/_checkpoint/events"))
    columns = ["mid", "ts", "page_id", "ar", "ch", "vc", "is_new", "last_page_id", "eid"]
    stored = spark.read.parquet(f"{root}/events")
    entry = F.col("last_page_id").isNull()

    def follow():
        pages = spark.readStream.schema(stored.schema).parquet(f"{root}/events").where("kind = 'page'").select(*columns)
        found = timers.unanswered(timers.with_end(pages, "ts", f"{root}/end"), "mid", "ts", within_s, entry, ~entry, entry, tie=F.col("eid"), delay=delay)
        return jobs.append_files(found, f"{root}/bounces", f"{root}/_checkpoint/bounces")

    jobs.run_to_end(follow())
    timers.end_log(stored.select(*columns), "mid", "ts", f"{root}/end")
    jobs.run_to_end(follow())
    return spark.read.parquet(f"{root}/bounces").where("ts < '2200-01-01'").select("mid", "ts", "page_id", "ar", "ch", "vc", "is_new")


def startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return startups_of(log_topic(spark, data_dir))


def startups_of(messages: DataFrame) -> DataFrame:
    fl = applog.flat_events(messages, "startup_log")
    return fl.where(F.col("type") == "startup").withColumn("day", F.to_date("event_ts"))


def first_starts(st: DataFrame) -> DataFrame:
    carry = ["eid", "uid", "area", "ch", "vs"]
    out = st.groupBy("mid", "day").agg(F.min(F.struct("event_ts", *carry)).alias("s"))
    return out.select("mid", "day", F.hour("s.event_ts").alias("hour"), F.col("s.event_ts").alias("ts"),
                      *[F.col("s." + c).alias(c) for c in carry if c != "eid"])


def daily_first_start(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Earliest start-up per device and day from the second app, with its date and hour.

    A stream keeps them in a stored table, where a start-up only counts if none earlier that day is
    known. Run again with the same ``root``, it takes in new messages.
    """
    root = root or scratch_path(spark, "first_starts", fresh=True)
    keys = ["mid", "day"]
    jobs.run_to_end(jobs.start_upserts(jobs.stream_table(spark, data_dir, "log_topic"), lambda batch: first_starts(startups_of(batch)),
                                       f"{root}/table", f"{root}/_checkpoint", keys, keyed.first_row(keys, ["ts", "uid", "area", "ch", "vs"])))
    return keyed.read_current(spark, f"{root}/table")


# ---------------------------------------------------------------- audits and skew

def ingest_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, valid, invalid, repeated and with-error counts per topic, in one pass.

    Each topic's rows are parsed once with its own schema; rows are then grouped
    by ``(topic, valid, value)`` where invalid rows share a null value, and rolled
    up per topic in the same job.
    """
    raw = log_topic(spark, data_dir)
    app = applog.parse_app_log(raw).select("topic", "valid", "value", F.col("j.err").isNotNull().alias("has_err"))
    flat = [applog.parse_flat_log(raw, t).select("topic", "valid", "value", F.lit(False).alias("has_err"))
            for t in ("startup_log", "event_log")]
    other = raw.where(~F.col("topic").isin("app_log", "startup_log", "event_log")).select(
        "topic", F.lit(False).alias("valid"), "value", F.lit(False).alias("has_err"))
    tagged = app.unionByName(flat[0]).unionByName(flat[1]).unionByName(other)
    key = F.when(F.col("valid"), F.col("value"))
    per_value = tagged.groupBy("topic", "valid", key.alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.max("has_err").alias("has_err"))
    out = per_value.groupBy("topic").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("valid"), F.col("n")).otherwise(0)).alias("valid"),
        F.sum(F.when(F.col("valid"), F.col("n") - 1).otherwise(0)).alias("repeated"),
        F.count(F.when(F.col("valid") & F.col("has_err") & (F.col("topic") == "app_log"), 1)).alias("with_err"))
    return out.select("topic", F.col("rows").cast("bigint"), F.col("valid").cast("bigint"),
                      (F.col("rows") - F.col("valid")).cast("bigint").alias("invalid"),
                      F.col("repeated").cast("bigint"), F.col("with_err").cast("bigint"))


def duplicate_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and later deliveries of each message text, numbered in arrival order.

    Only texts seen more than once reach the numbering window: a grouped count
    (partial aggregation) finds them first and a semi-join keeps their rows.
    """
    raw = log_topic(spark, data_dir).where(F.col("value").isNotNull() & (F.col("value") != ""))
    repeated = raw.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("value")
    rows = raw.join(repeated, "value", "left_semi")
    w = Window.partitionBy("value").orderBy("kafka_ts", "topic", "kafka_partition", "kafka_offset")
    numbered = rows.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value",
                           F.row_number().over(w).alias("copy_no"),
                           F.first("kafka_offset").over(w).alias("first_offset"))
    return numbered.where(F.col("copy_no") > 1).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", F.col("copy_no").cast("int"), "first_offset", "value")


def skewed_device_counts(spark: SparkSession, data_dir: str, salts: int = 8) -> DataFrame:
    """Page views and time on page per device and day, aggregated in two salted stages."""
    pg = pages(spark, data_dir).select("mid", "day", "during_time", "eid")
    out = salted_agg(pg, ["mid", "day"],
                     [F.count(F.lit(1)).alias("pv"), F.sum("during_time").alias("d")],
                     [F.sum("pv").alias("pv"), F.coalesce(F.sum("d"), F.lit(0)).alias("dur_sum")],
                     n=salts, salt_cols=["eid"])
    return out.select("mid", "day", F.col("pv").cast("bigint"), F.col("dur_sum").cast("bigint"))


def detail_views(ev: DataFrame) -> DataFrame:
    return ev.where((F.col("kind") == "page") & (F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"))


def skewed_sku_join(spark: SparkSession, data_dir: str, salts: int = 8) -> DataFrame:
    """Product attributes for every product-detail view; hot products meet replicated SKU rows."""
    views = detail_views(events(spark, data_dir)).select(
        "mid", "ts", "eid", F.col("item").try_cast("bigint").alias("sku_id")).where(F.col("sku_id").isNotNull())
    skus = read_table(spark, data_dir, "dim_sku").select(
        F.col("id").alias("sku_key"), "sku_name", "price", "category3_id", "tm_id")
    hot = hot_keys(views, "sku_id", fraction=0.1, k=10, exact_counts=False).select("sku_id")
    joined = salted_join(views, skus, "sku_id", "sku_key", hot, n=salts)
    return joined.select("mid", "ts", "sku_id", "sku_name", "price", "category3_id", "tm_id")


def hot_device_detection(spark: SparkSession, data_dir: str, fraction: float = 0.1, k: int = 10) -> DataFrame:
    """Devices (message keys) that dominate the log topics, found from a sample."""
    raw = log_topic(spark, data_dir).where(F.col("msg_key").isNotNull())
    return hot_keys(raw, "msg_key", fraction=fraction, k=k).select("msg_key", "est_rows", "rank")


def sample_app_events(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible sample: each event is kept when a seeded hash of it falls under ``fraction``."""
    ev = events(spark, data_dir)
    scale = 1 << 24
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("eid"), F.col("mid"), F.col("ts_ms")), F.lit(scale)) < int(
        fraction * scale)
    return applog.ods_events(ev.where(keep))


def route_log_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to ``error`` when its text contains ``"err":``, else ``normal``."""
    raw = log_topic(spark, data_dir).where(F.col("value").isNotNull()).dropDuplicates(
        ["topic", "kafka_partition", "kafka_offset"])
    route = F.when(F.col("value").contains('"err":'), F.lit("error")).otherwise(F.lit("normal"))
    return raw.select(route.alias("route"), "topic", "kafka_partition", "kafka_offset")


def topic_to_topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-detail page views as new messages keyed by device, original text unchanged."""
    ev = events(spark, data_dir, keep_value=True)
    det = ev.where((F.col("kind") == "page") & (F.col("page_id") == "good_detail"))
    return det.select(F.col("mid").alias("key"), "value", F.col("ts").alias("event_ts"))


# ---------------------------------------------------------------- time reports

def visit_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Device page views grouped into sessions closed by ``gap`` of silence (exactly ``gap`` apart still joins).

    Built from parallel scans rather than a per-device sort: every page event gets
    a global position in ``(mid, ts, eid)`` order (range partitioning spreads a hot
    device over many tasks), meets its predecessor by an equi-join on position,
    starts a session when the predecessor is another device or more than ``gap``
    earlier, and takes the position of the latest start at or before it from a
    parallel prefix maximum. Sessions are then one grouped aggregate.
    """
    gap_us = F.expr(f"INTERVAL {gap}")
    # Cutting ranges reads the rows twice; stored, their messages are parsed once.
    pg = materialize(pages(spark, data_dir).select("mid", "ts", "eid", "page_id", "during_time"))
    pos = with_positions(pg, [F.col("mid"), F.col("ts"), F.col("eid")])
    prev = pos.select((F.col("position") + 1).alias("position"), F.col("mid").alias("p_mid"), F.col("ts").alias("p_ts"))
    linked = join_positions(pos, prev, "position", "left")
    starts = (F.col("p_mid").isNull() | (F.col("p_mid") != F.col("mid")) | (F.col("ts") > F.col("p_ts") + gap_us))
    flagged = linked.withColumn("start_pos", F.when(starts, F.col("position").cast("bigint")))
    scanned = with_prefix_max(flagged, [F.col("position")], "start_pos", "_before")
    session = scanned.withColumn("session", F.coalesce(F.col("start_pos"), F.col("_before")))
    out = session.groupBy("mid", "session").agg(
        F.min("ts").alias("session_start"), (F.max("ts") + gap_us).alias("session_end"),
        F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("dur_sum"),
        F.min_by("page_id", F.struct("ts", "eid")).alias("entry_page"))
    return out.select("mid", "session_start", "session_end", "pages", "dur_sum", "entry_page")


def late_event_drop(spark: SparkSession, data_dir: str, size_s: int = 5, delay_s: int = 3) -> DataFrame:
    """Five-second page-view counts under a three-second watermark, with dropped late rows counted.

    Events are replayed in arrival order; the watermark before an event is the
    largest earlier event time minus ``delay_s``. The running maximum is a
    parallel prefix scan over the arrival order rather than one global window.
    """
    pg = pages(spark, data_dir).select("ts_ms", "kafka_ts", "arrival_topic", "arrival_partition", "arrival_offset")
    order = [F.col("kafka_ts"), F.col("arrival_topic"), F.col("arrival_partition"), F.col("arrival_offset")]
    scanned = with_prefix_max(pg, order, "ts_ms", "max_before")
    stt = F.floor(F.col("ts_ms") / (size_s * 1000)) * (size_s * 1000)
    dropped = F.coalesce((stt + size_s * 1000) <= (F.col("max_before") - delay_s * 1000), F.lit(False))
    out = scanned.withColumn("stt_ms", stt).withColumn("dropped", dropped).groupBy("stt_ms").agg(
        F.count(F.when(~F.col("dropped"), 1)).alias("kept"), F.count(F.when(F.col("dropped"), 1)).alias("dropped"))
    return out.select(F.timestamp_millis(F.col("stt_ms").cast("bigint")).alias("stt"),
                      F.timestamp_millis((F.col("stt_ms") + size_s * 1000).cast("bigint")).alias("edt"),
                      "kept", "dropped")


def running_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final page-view count, time on page, maximum and mean per device."""
    return pages(spark, data_dir).groupBy("mid").agg(
        F.count(F.lit(1)).alias("pv"), F.sum("during_time").alias("dur_sum"), F.max("during_time").alias("dur_max"),
        F.avg("during_time").alias("dur_avg"))


def resumable_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and latest view time per page (batch form of the resumable stream)."""
    return pages(spark, data_dir).groupBy("page_id").agg(F.count(F.lit(1)).alias("pv"), F.max("ts").alias("last_ts"))


def keyword_counts(ev: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Search keywords per window: tokens of search-result pages' search text."""
    kw = ev.where((F.col("kind") == "page") & (F.col("item_type") == "keyword") & F.col("item").isNotNull())
    words = kw.select("ts", F.explode(keyword_tokens(F.col("item"))).alias("keyword"))
    out = words.groupBy(F.window("ts", size).alias("w"), "keyword").agg(F.count(F.lit(1)).alias("ct"))
    return out.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "keyword", "ct",
                      F.lit("SEARCH").alias("source"))


def keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second counts of search keywords."""
    return keyword_counts(events(spark, data_dir))


def coupon_alerts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Alerts for devices where many accounts take coupons, as stored by device and minute.

    An alert replaces the one that ``table`` already holds for its device and minute, so that a run over the same or more messages
    leaves each once.
    """
    table = table or scratch_path(spark, "coupon_alerts", fresh=True)
    keys = ["mid", "alert_minute"]
    keyed.upsert(coupon_alerts_of(log_topic(spark, data_dir)), table, keys, keyed.first_row(keys, ["window_start", "uids", "item_ids", "events"]))
    return keyed.read_current(spark, table)


def coupon_alerts_of(messages: DataFrame, size_s: int = 300, slide_s: int = 5, min_users: int = 3) -> DataFrame:
    """Devices where ``min_users`` accounts took coupons in a five-minute window without an item click.

    Events are first reduced to one row per device and five-second slot (sets of
    coupon users, coupon items and event kinds); each slot then feeds the
    ``size / slide`` windows that contain it, so the sliding expansion runs on
    slot summaries rather than raw events. One alert per device and minute of the
    window end, keeping the earliest window.
    """
    ev = applog.flat_events(messages, "event_log")
    slot = F.floor(F.col("ts") / (slide_s * 1000))
    coupon = F.col("evid") == "coupon"
    slots = ev.groupBy("mid", slot.alias("slot")).agg(
        F.collect_set(F.when(coupon, F.col("uid"))).alias("u"), F.collect_set(F.when(coupon, F.col("itemid"))).alias("i"),
        F.collect_set("evid").alias("e"), F.max(F.coalesce(F.col("evid") == "clickItem", F.lit(False))).alias("click"))
    per = size_s // slide_s
    wins = slots.withColumn("ws", F.explode(F.sequence(F.col("slot") - (per - 1), F.col("slot"))))
    agg = wins.groupBy("mid", "ws").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("u")))).alias("uids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("i")))).alias("item_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("e")))).alias("events"),
        F.max("click").alias("click"))
    alerts = agg.where((F.size("uids") >= min_users) & ~F.col("click"))
    ws_ms = F.col("ws") * (slide_s * 1000)
    shaped = alerts.select("mid", F.timestamp_millis(ws_ms.cast("bigint")).alias("window_start"),
                           F.date_trunc("minute", F.timestamp_millis((ws_ms + size_s * 1000).cast("bigint"))).alias(
                               "alert_minute"), "uids", "item_ids", "events")
    first = shaped.groupBy("mid", "alert_minute").agg(
        F.min(F.struct("window_start", "uids", "item_ids", "events")).alias("a"))
    return first.select("mid", "alert_minute", "a.window_start", "a.uids", "a.item_ids", "a.events")
