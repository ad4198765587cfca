"""Topic records, key/value files and SQL-table sources.

A topic dump has Kafka's columns ``(topic, kafka_partition, kafka_offset,
kafka_ts, msg_key, value)``; decoding picks a topic, optional per-partition start
offsets, and a message format.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_read(records: DataFrame, topic: str, fmt: str = "json", schema: str | None = None,
               offsets: dict[int, int] | None = None, sep: str = ",") -> DataFrame:
    """Messages of ``topic`` from the given per-partition start offsets, decoded as string, CSV or JSON."""
    rows = records.where(F.col("topic") == topic)
    if offsets:
        cond = None
        for part, off in offsets.items():
            c = (F.col("kafka_partition") == part) & (F.col("kafka_offset") >= off)
            cond = c if cond is None else cond | c
        rows = rows.where(cond)
    if fmt == "string":
        return rows.select("kafka_partition", "kafka_offset", "msg_key", "value")
    if schema is None:
        raise ValueError("csv and json decoding need a schema")
    parsed = F.from_json("value", schema) if fmt == "json" else F.from_csv("value", schema, {"sep": sep})
    return rows.select("kafka_partition", "kafka_offset", "msg_key", parsed.alias("m")).select(
        "kafka_partition", "kafka_offset", "msg_key", "m.*")


def topic_filter(records: DataFrame, topic: str, predicate, new_topic: str) -> DataFrame:
    """Copy the messages of ``topic`` meeting ``predicate`` into ``new_topic``, keys and values unchanged."""
    return records.where((F.col("topic") == topic) & predicate).withColumn("topic", F.lit(new_topic))


def register_tables(spark: SparkSession, data_dir: str, names) -> None:
    """Temporary views named after the tables of a data folder, for SQL use."""
    for name in names:
        spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").createOrReplaceTempView(name)


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Key/value SequenceFile output (the one place an RDD is needed: the format is RDD-only)."""
    df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.sparkContext.sequenceFile(path).toDF(["key", "value"])


def _camel(name: str) -> str:
    return re.sub(r"_([a-z0-9])", lambda m: m.group(1).upper(), name)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None, camel_case: bool = False,
              partition_column: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """Scan a SQL table (in parallel ranges of ``partition_column`` when given), optionally renaming
    snake_case columns to camelCase."""
    props = properties or {}
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if camel_case:
        df = df.withColumnsRenamed({c: _camel(c) for c in df.columns})
    return df
