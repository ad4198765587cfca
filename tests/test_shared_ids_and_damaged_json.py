"""Events that share an id, and messages that hold more than one JSON object or nested numbers; all rows are made up."""

from __future__ import annotations

import datetime
import tempfile

from clickwell.plans import events
from clickwell.sources import applog, cdc
from tests.helpers import write_table

TOPIC = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
TIME = datetime.datetime(2025, 6, 2)


def topic(spark, name: str, values: list[str]):
    return spark.createDataFrame([(name, 0, i, TIME, None, v) for i, v in enumerate(values)], TOPIC)


def test_runs_of_events_with_one_id(spark):
    """Three clicks under one id, then a purchase: each run is one match."""
    kinds = ["click", "click", "click", "purchase", "view", "view"]
    rows = [(7 if k == "click" else i, TIME + datetime.timedelta(seconds=i), 1, k, 95.0 if i == 5 else 1.0, "{}") for i, k in enumerate(kinds)]
    folder = tempfile.mkdtemp(prefix="run-shared-")
    write_table(spark, rows, "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string", folder, "events")
    found = sorted(r.event_ids for r in events.sequence_optional(spark, folder).collect())
    assert found == [[3], [7, 7, 3], [7, 7, 7, 3]]
    greedy = events.sequence_greedy(spark, folder, a="click", b_min_value=0.5).collect()
    assert sorted(r.event_ids for r in greedy) == [[7, 7, 3], [7, 7, 7, 3]]


def test_only_a_single_object_is_an_app_event(spark):
    good = '{"common":{"mid":"m1"},"ts":5,"start":{"entry":"icon"}}'
    values = [good, f" {good}\n", good + good, f"{good},{good}", f"{good}]", f"{good}] [{good}", good + " x", good[:-1], f"[{good}]", "", None]
    parsed = applog.parse_app_log(topic(spark, "app_log", values)).collect()
    assert [r.kafka_offset for r in parsed if r.valid] == [0, 1]


def test_changes_keep_numbers_and_need_a_single_object(spark):
    data = r'{"id":12.50,"n":{"x":1.50,"y":[2.0,"7"],"z":"a 1"},"t":"5","big":12345678901234567890.10,"e":-1e3,"q":"\"8\"","none":null}'
    change = '{"database":"d","table":"t","type":"insert","ts":60,"data":%s}' % data
    rows = cdc.normalize_changes(topic(spark, "db_maxwell", [change, change + change, change + "]", change + " 1"])).collect()
    assert [r.kafka_offset for r in rows] == [0] and rows[0].commit_ts == datetime.datetime(1970, 1, 1, 0, 1)
    assert rows[0].after == {"id": "12.50", "n": '{"x":1.50,"y":[2.0,"7"],"z":"a 1"}', "t": "5", "big": "12345678901234567890.10", "e": "-1e3",
                             "q": '"8"', "none": None}
