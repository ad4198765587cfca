"""Decoding the application-log topic.

``log_topic`` is a dump of three message topics. ``app_log`` carries one JSON
event per message: a ``common`` block describing the device, an epoch-millisecond
``ts``, and either a ``start`` block or a ``page`` block with optional
``displays``, ``actions`` and ``err``. ``startup_log`` and ``event_log`` come
from a second app and are flat JSON objects.

Validity of an app event: the value is a JSON object whose ``common.mid`` is a
non-empty string and whose ``ts`` is an integer, with a ``start`` or a ``page``
object. ``from_json`` yields an all-null struct for truncated or non-object text,
so one parse decides validity. Producer retries repeat a message at a later
offset, so valid events are de-duplicated on their exact value text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.sources.jsonparse import parse_once

APP_LOG_SCHEMA = (
    "common struct<ar string, uid string, os string, ch string, is_new string, md string, mid variant, "
    "vc string, ba string>, "
    "page struct<page_id string, last_page_id string, item string, item_type string, source_type string, "
    "during_time bigint>, "
    "displays array<struct<display_type string, item string, item_type string, order bigint, pos_id bigint>>, "
    "actions array<struct<action_id string, item string, item_type string, ts bigint>>, "
    "start struct<entry string, open_ad_id string, loading_time bigint, open_ad_ms bigint, "
    "open_ad_skip_ms bigint>, "
    "err string, "
    "ts bigint"
)

FLAT_LOG_SCHEMA = (
    "mid string, uid string, appid string, area string, os string, ch string, type string, vs string, "
    "evid string, pgid string, npgid string, itemid string, ts bigint"
)

ERROR_SCHEMA = "error_code string, msg string"  # ``err`` itself is kept as JSON text, since not every app sends an object

# Columns of the operational (ODS) event table, in order.
ODS_COLUMNS = ["mid", "uid", "ts", "kind", "page_id", "last_page_id", "item", "item_type", "during_time",
               "is_new", "ar", "ch", "vc", "has_err", "day"]


def _is_json_object_text(value: Column) -> Column:
    return value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$")


def _app_valid(j: Column, value: Column) -> Column:
    return (value.isNotNull() & _is_json_object_text(value)
            & (F.schema_of_variant(j.common.mid) == "STRING") & (F.length(j.common.mid.cast("string")) > 0) & j.ts.isNotNull()
            & (j.start.isNotNull() | j.page.isNotNull()))


def parse_app_log(log_topic: DataFrame) -> DataFrame:
    """All ``app_log`` rows with the parsed event ``j`` and a ``valid`` flag."""
    parsed = parse_once(log_topic.where(F.col("topic") == "app_log"), "value", APP_LOG_SCHEMA, "j")
    return parsed.withColumn("valid", F.coalesce(_app_valid(F.col("j"), F.col("value")), F.lit(False)))


def quarantine(log_topic: DataFrame) -> DataFrame:
    """Invalid app-log messages with where they came from."""
    return (parse_app_log(log_topic).where(~F.col("valid"))
            .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"))


def app_events(log_topic: DataFrame, keep_value: bool = False) -> DataFrame:
    """Valid app events, one row per distinct message text.

    Copies are removed on the raw text before parsing, so the shuffle carries the
    text and its first arrival only; map-side partial aggregation already drops
    copies that share a partition. Columns: ``eid`` (a 64-bit hash of the message,
    used as a tie-breaker and as a near-unique join key), the flattened event
    fields, the nested ``displays`` and ``actions`` arrays, the first arrival
    (``kafka_ts``, ``arrival_*``) and, with ``keep_value``, the original text.
    """
    raw = log_topic.where((F.col("topic") == "app_log") & F.col("value").isNotNull())
    first_arrival = F.min(F.struct("kafka_ts", "topic", "kafka_partition", "kafka_offset")).alias("arrival")
    # Messages begin alike, so they sort much faster by a hash that is compared first.
    distinct_msgs = raw.groupBy(F.xxhash64("value").alias("_hash"), "value").agg(first_arrival).drop("_hash")
    return decode_events(distinct_msgs, keep_value=keep_value)


def decode_events(distinct_msgs: DataFrame, keep_value: bool = False) -> DataFrame:
    """Parse distinct app-log messages (``value`` plus an ``arrival`` struct) into events.

    Shared by the batch path (copies removed by grouping on the text) and the
    streaming path (copies removed within a watermark).
    """
    parsed = parse_once(distinct_msgs, "value", APP_LOG_SCHEMA, "j").where(_app_valid(F.col("j"), F.col("value")))
    out = parsed.select(
        F.xxhash64("value").alias("eid"),
        F.col("j.common.mid").cast("string").alias("mid"), F.col("j.common.uid").alias("uid"),
        F.col("j.common.ar").alias("ar"), F.col("j.common.ch").alias("ch"),
        F.col("j.common.is_new").alias("is_new"), F.col("j.common.vc").alias("vc"),
        F.col("j.common.os").alias("os"), F.col("j.common.md").alias("md"), F.col("j.common.ba").alias("ba"),
        F.timestamp_millis(F.col("j.ts")).alias("ts"), F.col("j.ts").alias("ts_ms"),
        F.when(F.col("j.page").isNotNull(), F.lit("page")).otherwise(F.lit("start")).alias("kind"),
        F.col("j.page.page_id").alias("page_id"), F.col("j.page.last_page_id").alias("last_page_id"),
        F.col("j.page.item").alias("item"), F.col("j.page.item_type").alias("item_type"),
        F.col("j.page.during_time").alias("during_time"),
        F.col("j.err").isNotNull().alias("has_err"), F.from_json("j.err", ERROR_SCHEMA).alias("err"),
        F.col("j.start").alias("start"), F.col("j.displays").alias("displays"),
        F.col("j.actions").alias("actions"),
        F.col("arrival.kafka_ts").alias("kafka_ts"), F.col("arrival.topic").alias("arrival_topic"),
        F.col("arrival.kafka_partition").alias("arrival_partition"),
        F.col("arrival.kafka_offset").alias("arrival_offset"),
        *([F.col("value")] if keep_value else []),
    ).withColumn("day", F.to_date("ts"))
    return out


def ods_events(events: DataFrame) -> DataFrame:
    """The operational event table: the columns an analyst queries, nothing nested."""
    return events.select(*ODS_COLUMNS)


def page_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == "page")


def _flat_valid(j: Column, value: Column) -> Column:
    return (value.isNotNull() & _is_json_object_text(value) & j.mid.isNotNull() & (F.length(j.mid) > 0)
            & j.ts.isNotNull())


def parse_flat_log(log_topic: DataFrame, topic: str) -> DataFrame:
    """Rows of ``startup_log`` or ``event_log`` with the parsed object and a ``valid`` flag."""
    rows = parse_once(log_topic.where(F.col("topic") == topic), "value", FLAT_LOG_SCHEMA, "j")
    return rows.withColumn("valid", F.coalesce(_flat_valid(F.col("j"), F.col("value")), F.lit(False)))


def flat_events(log_topic: DataFrame, topic: str) -> DataFrame:
    """Valid second-app messages, one per distinct text, flattened."""
    raw = log_topic.where((F.col("topic") == topic) & F.col("value").isNotNull())
    distinct_msgs = raw.groupBy("value").agg(F.min("kafka_ts").alias("kafka_ts"))
    parsed = parse_once(distinct_msgs, "value", FLAT_LOG_SCHEMA, "j").where(_flat_valid(F.col("j"), F.col("value")))
    return parsed.select(F.xxhash64("value").alias("eid"), "j.*", "kafka_ts").withColumn(
        "event_ts", F.timestamp_millis("ts"))
