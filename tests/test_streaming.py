"""Streaming jobs: stream equals batch, and a restart on the same checkpoint with new
input neither loses nor repeats anything."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from clickwell.plans import applog
from clickwell.sources import applog as src
from clickwell.streaming import jobs
from tests.helpers import rows_of


def _split_topic(spark, data_dir, parts=4):
    """The log topic cut into ``parts`` files by offset range, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-topic-")
    raw = spark.read.parquet(f"{data_dir}/log_topic.parquet").withColumn(
        "_part", F.pmod(F.col("kafka_offset"), F.lit(parts)))
    for p in range(parts):
        raw.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/p{p}")
    return folder


def _stage(spark, src_folder, part, dst):
    spark.read.parquet(f"{src_folder}/p{part}").coalesce(1).write.mode("append").parquet(dst)


def test_ods_stream_exactly_once_across_restart(spark, sf_small):
    parts = _split_topic(spark, sf_small)
    inbox = tempfile.mkdtemp(prefix="run-inbox-") + "/in"
    out = tempfile.mkdtemp(prefix="run-out-")
    schema = spark.read.parquet(f"{sf_small}/log_topic.parquet").schema
    _stage(spark, parts, 0, inbox)
    _stage(spark, parts, 1, inbox)

    def run():
        raw = jobs.stream_files(spark, inbox, schema, files_per_trigger=1)
        jobs.run_to_end(jobs.start_ods_ingest(raw, f"{out}/events", f"{out}/cp", quarantine_out=f"{out}/q"))

    run()
    first = spark.read.parquet(f"{out}/events").count()
    assert first > 0
    run()  # a restart with nothing new changes nothing
    assert spark.read.parquet(f"{out}/events").count() == first
    _stage(spark, parts, 2, inbox)
    _stage(spark, parts, 3, inbox)
    run()
    got = spark.read.parquet(f"{out}/events").select(*src.ODS_COLUMNS)
    assert rows_of(got) == rows_of(applog.ods_log_ingest(spark, sf_small))
    bad = spark.read.parquet(f"{out}/q").count()
    assert bad == src.quarantine(spark.read.parquet(f"{sf_small}/log_topic.parquet")).count()


def test_resumable_page_counts_across_restart(spark, sf_small):
    parts = _split_topic(spark, sf_small, parts=3)
    inbox = tempfile.mkdtemp(prefix="run-inbox-") + "/in"
    root = tempfile.mkdtemp(prefix="run-counts-")
    schema = spark.read.parquet(f"{sf_small}/log_topic.parquet").schema

    def run(extra_filter=False):
        raw = jobs.stream_files(spark, inbox, schema, files_per_trigger=1)
        if extra_filter:
            raw = raw.where(F.col("topic").isNotNull())  # a stateless change to the job
        agg = jobs.page_counts(jobs.stream_app_events(raw))
        jobs.run_to_end(jobs.start_versioned_aggregate(agg, f"{root}/t", f"{root}/cp", ["page_id"], []))

    _stage(spark, parts, 0, inbox)
    run()
    _stage(spark, parts, 1, inbox)
    _stage(spark, parts, 2, inbox)
    run(extra_filter=True)
    got = jobs.read_latest(spark, f"{root}/t").select("page_id", "pv", "last_ts")
    assert rows_of(got) == rows_of(applog.resumable_page_counts(spark, sf_small))


def test_stream_outer_join_matches_batch_on_closed_state(spark, sf_small):
    from clickwell.plans import payments
    pays = jobs.stream_table(spark, sf_small, "order_log")
    recs = jobs.stream_table(spark, sf_small, "receipt_log")
    joined = jobs.pay_receipt_join(pays.dropDuplicates(), recs.dropDuplicates())
    q = joined.writeStream.format("memory").queryName("pay_join_test").outputMode("append").trigger(
        availableNow=True).start()
    q.awaitTermination()
    got = spark.table("pay_join_test").where(F.col("order_id").isNotNull() & F.col("receipt_time").isNotNull())
    batch = payments.stream_outer_join(spark, sf_small).where(
        F.col("order_id").isNotNull() & F.col("receipt_time").isNotNull())
    assert rows_of(got) == rows_of(batch)
