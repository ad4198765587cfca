"""Waits that end in event time: any cut of the stream into batches gives what a search through all events gives."""

from __future__ import annotations

import collections
import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwell.plans import applog, payments
from clickwell.streaming import jobs, timers
from tests.helpers import rows_of

SCHEMA = "device string, ts timestamp, n bigint, kind string"
START = dt.datetime(2025, 6, 2, 23, 59)


def unanswered(rows: list[tuple], within: float) -> list[tuple]:
    """Opening rows whose next deciding row is no answer, or comes too late, or not at all."""
    out = []
    for row in set(rows):
        later = sorted((r[1], r[2], r[3]) for r in set(rows) if r[0] == row[0] and (r[1], r[2]) > (row[1], row[2]) and r[3] in ("open", "answer"))
        answered = later and later[0][2] == "answer" and (later[0][0] - row[1]).total_seconds() < within
        if row[3] == "open" and not answered:
            out.append(row)
    return sorted(out, key=repr)


def test_keys_of_one_group_are_decided_apart():
    """The answer of one key doesn't end the wait of another that shares its group."""
    rows = [("a", 0, 0, timers.OPENS, "a0"), ("b", 0, 0, timers.OPENS, "b0"), ("b", 5, 0, timers.ANSWERS, "b5"), ("c", 95, 0, timers.OPENS, "c95")]
    assert timers.undecided(rows, 10, 100) == (["a0"], [rows[3]])


@pytest.mark.parametrize("cuts", [1, 4])
def test_waits_over_batches(spark, cuts):
    """Half of all events belong to one device, events come up to a minute late, and some twice."""
    r = random.Random(cuts)
    rows = [(r.choice(["d1", "d1", "d2", "d3"]), START + dt.timedelta(seconds=i * r.random() * 3), i, r.choice(["open", "answer", "other"])) for i in range(400)]
    rows.sort(key=lambda x: x[1] + dt.timedelta(seconds=r.random() * 60))
    rows += [rows[-1], (None, START, 1, "open"), ("d9", None, 1, "open")]
    inbox, out = tempfile.mkdtemp(prefix="run-waits-") + "/in", tempfile.mkdtemp(prefix="run-waits-")
    size = -(-len(rows) // cuts)
    seen = 0

    def run():
        events = timers.with_end(jobs.stream_files(spark, inbox, spark.createDataFrame([], SCHEMA).schema, files_per_trigger=1), "ts", f"{out}/end")
        kind = F.col("kind")
        waits = timers.unanswered(events, "device", "ts", 10, kind == "open", kind == "answer", kind == "open", tie=F.col("n"), delay="2 minutes", span_s=60)
        jobs.run_to_end(jobs.append_files(waits, f"{out}/sent", f"{out}/checkpoint"))
        return spark.read.schema(SCHEMA).parquet(f"{out}/sent")

    known = [x for x in rows if x[0] and x[1]]
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at:at + size], SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        sent = run()
        assert sent.count() >= seen
        seen = sent.count()
    last = max(x[1] for x in known)
    assert seen > 0 and sent.where(F.col("ts") > F.lit(last - dt.timedelta(minutes=2))).isEmpty()  # their time is not over yet
    timers.end_log(spark.createDataFrame([], SCHEMA), "device", "ts", f"{out}/end")
    assert sorted((tuple(x) for x in run().where("device != '-1'").collect()), key=repr) == unanswered(known, 10)


def test_timed_out_orders_have_their_own_output(spark, odd_dir):
    """Each create without a pay in its fifteen minutes is there once, also a second one of the same order."""
    root = tempfile.mkdtemp(prefix="run-orders-")
    late = {(r.order_id, r.create_time) for r in payments.order_timeouts(spark, odd_dir, root=root).where("status = 'timeout'").collect()}
    log = {tuple(r) for r in spark.read.parquet(f"{odd_dir}/order_log.parquet").select("order_id", "event_type", "event_time").collect()}
    pays = collections.defaultdict(list)
    for order, kind, at in log:
        pays[order] += [at] if kind == "pay" else []
    expected = sorted((order, at) for order, kind, at in log if kind == "create" and not any(0 <= p - at < 900 for p in pays[order]))
    assert late and late <= set(expected)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{root}/timeouts").select("order_id", "event_time").collect()) == expected


def test_bounces_as_a_stream(spark, sf_small):
    """Entries are sent on as bounces unless the device's next page view comes within ten seconds and is no entry."""
    root = tempfile.mkdtemp(prefix="run-bounces-")
    found = applog.bounces_stream(spark, sf_small, root)
    assert rows_of(found) == rows_of(applog.bounce_detection(spark, sf_small))
