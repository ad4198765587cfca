"""Small hand-worked cases: sequence shapes, count and session windows, login pairs,
and app-log decoding of dirty messages."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwell.plans import events, logins
from clickwell.sources import applog as src
from tests.helpers import write_table

EV_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
T0 = dt.datetime(2024, 1, 1)


def _events(spark, seq, user=1, start_id=1):
    rows = []
    for i, (etype, value) in enumerate(seq):
        rows.append((start_id + i, T0 + dt.timedelta(seconds=i + 1), user, etype, float(value), '{"k": 1}'))
    return rows


@pytest.fixture(scope="module")
def abab(spark):
    """One user's sequence A A B A B A at seconds 1-6 with values 10-60 (A = view, B = purchase)."""
    folder = tempfile.mkdtemp(prefix="run-abab-")
    seq = [("view", 10), ("view", 20), ("purchase", 30), ("view", 40), ("purchase", 50), ("view", 60)]
    write_table(spark, _events(spark, seq), EV_SCHEMA, folder, "events")
    return folder


def ids(rows, col="event_ids"):
    return sorted("".join(str(x) for x in r[col]) for r in rows)


def test_followed_by(spark, abab):
    got = sorted(f"{r.view_event_id}{r.purchase_event_id}" for r in events.sequence_followed_by(spark, abab).collect())
    assert got == ["13", "23", "45"]


def test_followed_by_any(spark, abab):
    got = sorted(f"{r.view_event_id}{r.purchase_event_id}"
                 for r in events.sequence_followed_by_any(spark, abab).collect())
    assert got == ["13", "15", "23", "25", "45"]


def test_repeat_twice(spark, abab):
    assert ids(events.sequence_repeat(spark, abab, n=2, a="view").collect()) == ["12", "24", "46"]


def test_consecutive(spark, abab):
    got = [f"{r.first_event_id}{r.second_event_id}" for r in events.sequence_consecutive(spark, abab, a="view").collect()]
    assert got == ["12"]


def test_combinations(spark, abab):
    got = sorted(f"{r.first_event_id}{r.second_event_id}"
                 for r in events.sequence_combinations(spark, abab, a="view").collect())
    assert got == ["12", "14", "16", "24", "26", "46"]


def test_optional(spark, abab):
    got = ids(events.sequence_optional(spark, abab, a="view", b="purchase").collect())
    assert got == sorted(["3", "5", "123", "245", "1245"])


def test_group(spark, abab):
    assert ids(events.sequence_group(spark, abab, a="view", b="purchase").collect()) == ["2345"]


def test_next_and_not_next(spark):
    folder = tempfile.mkdtemp(prefix="run-next-")
    seq = [("click", 10), ("click", 20), ("purchase", 30), ("click", 40), ("purchase", 50), ("click", 60)]
    write_table(spark, _events(spark, seq), EV_SCHEMA, folder, "events")
    rows = {r.click_event_id: r.next_is_purchase for r in events.sequence_next(spark, folder).collect()}
    assert rows == {1: False, 2: True, 4: True}


def test_greedy(spark):
    folder = tempfile.mkdtemp(prefix="run-greedy-")
    seq = [("view", 10), ("view", 20), ("view", 95), ("purchase", 95)]
    write_table(spark, _events(spark, seq), EV_SCHEMA, folder, "events")
    assert ids(events.sequence_greedy(spark, folder, b_min_value=90).collect()) == ["1234", "234"]


def test_until_cuts_at_stop(spark):
    folder = tempfile.mkdtemp(prefix="run-until-")
    seq = [("error", 1), ("error", 2), ("view", 3), ("error", 4), ("purchase", 5), ("error", 6), ("error", 7)]
    write_table(spark, _events(spark, seq), EV_SCHEMA, folder, "events")
    got = sorted((r.first_event_id, r.last_event_id, r.n_events) for r in events.sequence_until(spark, folder).collect())
    assert got == [(1, 2, 2), (1, 4, 3), (2, 4, 2), (6, 7, 2)]


def test_count_windows_and_sessions(spark):
    folder = tempfile.mkdtemp(prefix="run-windows-")
    rows = [(1, T0 + dt.timedelta(seconds=1), 1, "view", 10.0, None), (2, T0 + dt.timedelta(seconds=2), 1, "view", 20.0, None),
            (3, T0 + dt.timedelta(seconds=4), 1, "view", 40.0, None), (4, T0 + dt.timedelta(seconds=5), 1, "view", 50.0, None),
            (5, T0 + dt.timedelta(seconds=3), 2, "view", 30.0, None), (6, T0 + dt.timedelta(seconds=6), 2, "view", 60.0, None)]
    write_table(spark, rows, EV_SCHEMA, folder, "events")
    cw = sorted((r.user_id, r.window_no, r.sum_value) for r in events.count_window_sums(spark, folder, n=2).collect())
    assert cw == [(1, 0, 30.0), (1, 1, 90.0), (2, 0, 90.0)]
    ev = events.clean_events(spark, folder).withColumn("gap", F.lit("2 seconds"))
    sess = sorted((r.user_id, r.session_start.second, r.session_end.second, r.sum_value)
                  for r in events.dynamic_sessions(ev, "gap").collect())
    assert sess == [(1, 1, 7, 120.0), (2, 3, 5, 30.0), (2, 6, 8, 60.0)]


def test_login_pairs_overlap(spark):
    folder = tempfile.mkdtemp(prefix="run-login-")
    rows = [(7, "1.1.1.1", "fail", 100), (7, "1.1.1.2", "fail", 101), (7, "1.1.1.3", "fail", 102),
            (7, "1.1.1.3", "fail", 102), (7, "1.1.1.4", "success", 103), (8, "2.2.2.2", "fail", 100),
            (8, "2.2.2.2", "fail", 102)]
    write_table(spark, rows, "user_id bigint, ip string, event_type string, event_time bigint", folder, "login_log")
    got = sorted((r.user_id, r.first_time, r.second_time) for r in logins.login_failures(spark, folder).collect())
    assert got == [(7, 100, 101), (7, 101, 102)]


LOG_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, "
              "value string")


def test_app_log_decoding_of_dirty_messages(spark):
    # Made-up messages for the test: valid, truncated, non-object, empty device and mistyped times.
    ok_page = json.dumps({"common": {"mid": "m1", "is_new": "1"}, "page": {"page_id": "home", "during_time": 5},
                          "ts": 1749000000000, "err": {"error_code": 404, "msg": "x"}})
    ok_start = json.dumps({"common": {"mid": "m2"}, "start": {"entry": "icon", "loading_time": 9}, "ts": 1749000001000})
    values = [ok_page, ok_page, ok_start, ok_page[:40], "[1, 2]", "", None,
              json.dumps({"common": {"mid": ""}, "start": {}, "ts": 1}),
              json.dumps({"common": {"mid": "m3"}, "start": {}, "ts": 1.5}),
              json.dumps({"common": {"mid": "m3"}, "start": {}, "ts": "17"}),
              json.dumps({"common": {"mid": "m4"}, "ts": 5}),
              "  " + json.dumps({"common": {"mid": "m5"}, "page": {"page_id": "p"}, "ts": 7})]
    ts = dt.datetime(2025, 6, 2)
    rows = [("app_log", 0, i, ts, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    ev = src.app_events(df).collect()
    assert sorted(r.mid for r in ev) == ["m1", "m2", "m5"]
    m1 = [r for r in ev if r.mid == "m1"][0]
    assert m1.has_err and m1.kind == "page" and m1.during_time == 5 and m1.err.error_code == "404"
    bad = src.quarantine(df).count()
    assert bad == 8  # 12 rows, of which four are valid (two copies of one message)
