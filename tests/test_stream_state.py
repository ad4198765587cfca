"""Keyed-state streams equal their batch folds when input arrives in order over several batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from clickwell.plans import applog, events as event_plans
from clickwell.streaming import stateful
from tests.helpers import rows_of


def _run_memory(df, name, checkpoint):
    q = (df.writeStream.format("memory").queryName(name).outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return df.sparkSession.table(name)


def test_new_visitor_repair_stream(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-nv-")
    ev = applog.events(spark, sf_small).select("mid", "ts", "eid", "kind", "page_id", "is_new")
    ev.write.parquet(f"{folder}/ev_all")
    src = spark.read.parquet(f"{folder}/ev_all")
    from pyspark.sql import Window
    ranked = src.withColumn("_b", F.ntile(3).over(Window.orderBy("ts", "eid")))
    for p in (1, 2, 3):
        ranked.where(F.col("_b") == p).drop("_b").coalesce(1).write.parquet(f"{folder}/in/p{p}")
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(f"{folder}/in")
    got = _run_memory(stateful.repair_new_flag_stream(stream), "nv_stream_test", f"{folder}/cp")
    want = applog.new_visitor_repair(spark, sf_small)
    cols = ["mid", "ts", "kind", "page_id", "is_new_raw", "is_new"]
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))


def test_jump_and_top_three_streams(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-ev-")
    ev = event_plans.clean_events(spark, sf_small)
    from pyspark.sql import Window
    ranked = ev.withColumn("_b", F.ntile(3).over(Window.orderBy("ts", "event_id")))
    for p in (1, 2, 3):
        ranked.where(F.col("_b") == p).drop("_b").coalesce(1).write.parquet(f"{folder}/in/p{p}")
    stream = spark.readStream.schema(ev.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(f"{folder}/in")
    jumps = _run_memory(stateful.jump_alerts_stream(stream, "user_id", ["ts", "event_id"], "value", 10.0,
                                                    ["event_id", "user_id", "ts"]), "jump_stream_test", f"{folder}/cp1")
    assert rows_of(jumps) == rows_of(event_plans.value_jump_alert(spark, sf_small).select(*jumps.columns))
    tops = _run_memory(stateful.running_top_n_stream(stream, "user_id", ["ts", "event_id"], "value", 3,
                                                     ["event_id", "user_id", "ts"], out="top3"),
                       "top_stream_test", f"{folder}/cp2")
    assert rows_of(tops) == rows_of(event_plans.running_top_three(spark, sf_small))
