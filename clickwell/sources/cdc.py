"""Normalising database change events.

``db_topic`` carries two envelopes. Maxwell-style messages (topic ``db_maxwell``)
have ``database, table, type, ts, data, old``; CDC-style messages (topic
``db_cdc``) have ``database, tableName, type, before, after``. Both become one
change record ``(database, table_name, op, before, after, commit_ts)`` whose
images map column names to value text.

Operation mapping: ``insert``, ``bootstrap-insert`` and ``create`` are inserts;
``update`` and ``delete`` stay; bootstrap markers and unknown types are dropped.
A Maxwell update's before-image is ``data`` overlaid with ``old``.
All changes of one source row sit in one topic partition in commit order, so
``kafka_offset`` orders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.sources.jsonparse import parse_once

IMAGE = "map<string,string>"
MAXWELL_SCHEMA = f"database string, table string, type string, ts string, data {IMAGE}, old {IMAGE}"
CDC_SCHEMA = f"database string, tableName string, type string, before {IMAGE}, after {IMAGE}"


# Text up to the next number outside quotes, and the number. Each match starts where the last one ended.
NEXT_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


MARK = "\x01"  # tells a quoted number from a text


def _numbers_as_text(value):
    """Quotes all numbers of a JSON text, so that parsing keeps their digits as written (12.50 stays 12.50)."""
    return F.regexp_replace(value, NEXT_NUMBER, r'$1"\\u0001$2"')


def _as_written(value):
    """The text of a parsed value: a number without its mark, also inside a nested object or list."""
    nested = F.regexp_replace(value, r'"\\u0001([^"]*)"', "$1")
    return F.when(F.startswith(value, F.lit(MARK)), F.substring(value, 2, 1 << 30)).when(F.contains(value, F.lit(r'"\u0001')), nested).otherwise(value)


def _image(parsed):
    return F.coalesce(F.transform_values(parsed, lambda k, v: _as_written(v)), _empty_image())


def _empty_image():
    return F.create_map().cast(IMAGE)

CHANGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "database", "table_name", "op",
                  "before", "after", "commit_ts"]


def _overlay(base, patch):
    """``base`` with the keys of ``patch`` replaced by the patch's values (nulls included)."""
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(patch), k))
    return F.map_concat(kept, patch)


def normalize_changes(db_topic: DataFrame) -> DataFrame:
    """One change record per distinct ``(topic, kafka_partition, kafka_offset)``.

    Exact re-read copies share topic, partition and offset, so they collapse on
    that key; the de-duplication runs before parsing to keep the shuffle narrow.
    """
    msgs = db_topic.where(F.col("value").isNotNull() & F.col("value").rlike(r"^\s*\{")).dropDuplicates(
        ["kafka_offset", "kafka_partition", "topic"]).withColumn("value", _numbers_as_text(F.col("value")))
    data, old = _image(F.col("m.data")), _image(F.col("m.old"))
    mtype = F.col("m.type")
    maxwell = (
        parse_once(msgs.where(F.col("topic") == "db_maxwell"), "value", MAXWELL_SCHEMA, "m")
        .withColumn("op", F.when(mtype.isin("insert", "bootstrap-insert"), F.lit("insert"))
                    .when(mtype.isin("update", "delete"), mtype))
        .where(F.col("op").isNotNull())
        .select("topic", "kafka_partition", "kafka_offset", "kafka_ts",
                F.col("m.database").alias("database"), F.col("m.table").alias("table_name"), "op",
                F.when(F.col("op") == "insert", _empty_image())
                 .when(F.col("op") == "update", _overlay(data, old))
                 .otherwise(data).alias("before"),
                F.when(F.col("op") == "delete", _empty_image()).otherwise(data).alias("after"),
                F.timestamp_seconds(_as_written(F.col("m.ts")).try_cast("bigint")).alias("commit_ts"))
    )
    ctype = F.col("c.type")
    cdc = (
        parse_once(msgs.where(F.col("topic") == "db_cdc"), "value", CDC_SCHEMA, "c")
        .withColumn("op", F.when(ctype.isin("insert", "create"), F.lit("insert"))
                    .when(ctype.isin("update", "delete"), ctype))
        .where(F.col("op").isNotNull())
        .select("topic", "kafka_partition", "kafka_offset", "kafka_ts",
                F.col("c.database").alias("database"), F.col("c.tableName").alias("table_name"), "op",
                _image(F.col("c.before")).alias("before"), _image(F.col("c.after")).alias("after"),
                F.lit(None).cast("timestamp").alias("commit_ts"))
    )
    return maxwell.unionByName(cdc)


def row_image(changes: DataFrame) -> DataFrame:
    """Adds ``image`` (after, or before for a delete) and ``row_id`` (the image's id as a number)."""
    image = F.when(F.col("op") == "delete", F.col("before")).otherwise(F.col("after"))
    return changes.withColumn("image", image).withColumn(
        "row_id", F.col("image").getItem("id").try_cast("bigint"))


def inserts_of(changes: DataFrame, table: str) -> DataFrame:
    """Insert changes of one table."""
    return changes.where((F.col("table_name") == table) & (F.col("op") == "insert"))


def latest_per_key(changes: DataFrame, key: str = "row_id") -> DataFrame:
    """The last change of each key in commit order (partition, then offset).

    A grouped ``max_by`` keeps this an aggregate with map-side partial results,
    so a key with many changes does not pile up in one task.
    """
    order = F.struct("kafka_offset", "kafka_partition", "topic")
    return (changes.groupBy(key)
            .agg(F.max_by(F.struct(*[c for c in changes.columns if c != key]), order).alias("last"))
            .select(key, "last.*"))


def image_field(name: str, cast: str | None = None, image: str = "image"):
    col = F.col(image).getItem(name)
    return col.try_cast(cast) if cast else col


def text_time(col) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; bad text gives null."""
    return F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))
