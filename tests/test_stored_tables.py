"""Stored tables with one row for each key: any cut into batches, and any replay, gives what one pass gives."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwell.plans import applog, cdc
from clickwell.sources import keyed
from clickwell.sources.files import list_dirs
from tests.helpers import duck, rows_of, sql_rows

SCHEMA = "id bigint, at bigint, text string"


def test_batches_and_replays_equal_one_pass(spark):
    table, r = tempfile.mkdtemp(prefix="run-keyed-") + "/t", random.Random(1)
    rows = [(r.choice([None, *range(40)]), i, f"v{i}") for i in range(300)]
    merge = keyed.last_row(["id"], ["at"])
    batches = [rows[:100], rows[100:101], rows[101:], rows[100:101], rows[:100], []]
    for batch in batches:
        keyed.upsert(spark.createDataFrame(batch, SCHEMA), table, ["id"], merge, parts=8)
        read = keyed.read_current(spark, table)
    assert rows_of(read) == sorted({k: (k, at, v) for k, at, v in rows}.values(), key=repr)


def test_a_batch_rewrites_only_its_parts(spark):
    """The parts of other keys keep their folders, and folders replaced two batches ago are gone."""
    table = tempfile.mkdtemp(prefix="run-parts-") + "/t"
    merge = keyed.last_row(["id"], ["at"])
    keyed.upsert(spark.range(200).selectExpr("id", "0L at", "'a' text"), table, ["id"], merge, parts=8)
    first = keyed._manifest(spark, table)["parts"]
    older = keyed.read_current(spark, table)
    keyed.upsert(spark.createDataFrame([(7, 1, "b")], SCHEMA), table, ["id"], merge)
    second = keyed._manifest(spark, table)["parts"]
    assert len(first) == 8 and len({*first.items()} - {*second.items()}) == 1
    assert older.where("text = 'b'").isEmpty() and older.count() == 200  # a reader of the last version is not disturbed
    keyed.upsert(spark.createDataFrame([(7, 2, "c")], SCHEMA).withColumn("more", F.lit(1)), table, ["id"], merge)
    gone = ({*first.items()} - {*second.items()}).pop()[1]
    assert os.path.basename(gone) not in list_dirs(spark, os.path.dirname(gone))
    now = keyed.read_current(spark, table)
    assert now.where("id = 7").first() == (7, 2, "c", 1) and now.where("more is null").count() == 199


def test_parts_by_day(spark):
    table = tempfile.mkdtemp(prefix="run-days-") + "/t"
    rows = [(i, dt.date(2025, 6, 1 + i % 3) if i else None, i) for i in range(9)]
    keyed.upsert(spark.createDataFrame(rows, "id int, day date, at int"), table, ["id", "day"], keyed.first_row(["id", "day"], ["at"]), part=F.col("day"))
    assert sorted(keyed._manifest(spark, table)["parts"]) == ["2025-06-01", "2025-06-02", "2025-06-03", "none"]
    assert rows_of(keyed.read_current(spark, table)) == sorted(rows, key=repr)


@pytest.fixture(scope="module")
def cut_topics(spark, odd_dir):
    """The odd tables with the change and log topics cut into three batches of later and later offsets; the first comes twice."""
    stages = []
    for stage in range(4):
        folder = tempfile.mkdtemp(prefix="run-cut-")
        for name in os.listdir(odd_dir):
            if name not in ("db_topic.parquet", "log_topic.parquet"):
                os.symlink(f"{odd_dir}/{name}", f"{folder}/{name}")
        for name in ("db_topic", "log_topic"):
            rows = spark.read.parquet(f"{odd_dir}/{name}.parquet")
            cuts = rows.stat.approxQuantile("kafka_offset", [0.4, 0.7], 0.01)
            low, high = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None), (None, cuts[0])][stage]
            part = rows.where((F.col("kafka_offset") >= low) if low else F.lit(True)).where((F.col("kafka_offset") < high) if high else F.lit(True))
            part.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        stages.append(folder)
    return stages


def test_starts_in_batches_equal_one_pass(spark, odd_dir, cut_topics):
    keys, stored = ["mid", "day"], tempfile.mkdtemp(prefix="run-starts-") + "/t"
    for folder in cut_topics:
        keyed.upsert(applog.first_starts(applog.startups(spark, folder)), stored, keys, keyed.first_row(keys, ["ts", "uid", "area", "ch", "vs"]))
    whole = applog.first_starts(applog.startups(spark, odd_dir)).select("mid", "day", "hour", "ts")
    assert rows_of(keyed.read_current(spark, stored).select("mid", "day", "hour", "ts")) == rows_of(whole)


def test_routes_are_outputs_of_their_own(spark, odd_dir):
    for job, target in ((cdc.cdc_route_by_rules, "sink_table"), (cdc.cdc_route_by_lists, "target")):
        root = tempfile.mkdtemp(prefix="run-routes-")
        found = job(spark, odd_dir, root=root)
        first = rows_of(found)
        facts = found.where("sink_type = 'kafka'" if target == "sink_table" else "kind = 'fact'")
        assert {d.partition("=")[2] for d in list_dirs(spark, f"{root}/facts") if "=" in d} == {r[0] for r in facts.select(target).distinct().collect()}
        assert first and rows_of(job(spark, odd_dir, root=root)) == first


def test_list_routes_against_sql(spark, odd_dir):
    """Facts by operation and current dimension records, by their places in the topics."""
    found = cdc.cdc_route_by_lists(spark, odd_dir)
    rows = sorted(tuple(r) for r in found.select("kind", "target", "topic", "kafka_partition", "kafka_offset").collect())
    assert rows == sorted(sql_rows(duck(odd_dir), cdc.ROUTE_BY_LISTS_SQL, ["kind", "target", "topic", "kafka_partition", "kafka_offset"]))
