"""Which app-log messages count as events. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt

from clickwell.sources import applog

GOOD = '{"common": {"mid": "m1"}, "start": {"entry": "icon"}, "ts": 1}'
BAD = [
    GOOD + " and more", GOOD[:-1], GOOD.replace('"', "'"), GOOD.replace('"m1"', "12"), GOOD.replace('"m1"', '""'),
    GOOD.replace("1}", '"1"}'), GOOD.replace("1}", "1.5}"), f"[{GOOD}]", '{"ts": 1}', "", None,
]


def topic(spark, texts):
    rows = [("app_log", 0, i, dt.datetime(2025, 6, 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")


def test_only_well_formed_messages_are_events(spark):
    log = topic(spark, [GOOD, *BAD, GOOD + " "])
    assert [r.mid for r in applog.app_events(log).collect()] == ["m1", "m1"]
    assert sorted(r.kafka_offset for r in applog.quarantine(log).collect()) == list(range(1, len(BAD) + 1))


def test_any_error_marks_the_event(spark):
    errors = {'{"error_code": 7, "msg": "x"}': True, '"text"': True, "null": False}
    log = topic(spark, [GOOD[:-1] + f', "err": {e}}}' for e in errors])
    seen = {r.arrival_offset: (r.has_err, r.err and r.err.error_code) for r in applog.app_events(log).collect()}
    assert [seen[i][0] for i in range(3)] == list(errors.values()) and seen[0][1] == "7"
