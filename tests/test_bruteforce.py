"""Queries without a SQL statement, checked against plain-Python versions and their laws."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import duckdb
import pytest

from clickwell.plans import ads, applog, events
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def evs(data):
    return bf.app_events(data)


def test_daily_unique_visits(spark, data, evs):
    got = sorted((r.mid, r.day, r.ts) for r in applog.daily_unique_visits(spark, data).collect())
    assert got == bf.visits(evs)


def test_bounce_detection(spark, data, evs):
    got = sorted((r.mid, r.ts) for r in applog.bounce_detection(spark, data).collect())
    assert got == bf.bounces(evs)


def test_new_visitor_repair_law(spark, data, evs):
    rows = applog.new_visitor_repair(spark, data).collect()
    assert len(rows) == len(evs)
    ones = collections.defaultdict(list)
    first_raw = {}
    for r in rows:
        if r.is_new_raw == "1":
            first_raw[r.mid] = min(first_raw.get(r.mid, r.ts), r.ts)
        if r.is_new == "1":
            ones[r.mid].append(r.ts)
        if r.is_new_raw != "1":
            assert r.is_new == r.is_new_raw
    for mid, ts in ones.items():
        assert len(ts) == 1 and ts[0] == first_raw[mid]
    assert set(ones) == set(first_raw)


def test_daily_first_start(spark, data):
    starts = [e for e in bf.flat_events(data, "startup_log") if e.get("type") == "startup"]
    want = {}
    for e in starts:
        t = bf.EPOCH + dt.timedelta(milliseconds=e["ts"])
        k = (e["mid"], t.date())
        want[k] = min(want.get(k, t), t)
    got = {(r.mid, r.day): r.ts for r in applog.daily_first_start(spark, data).collect()}
    assert got == want


def test_visit_sessions(spark, data, evs):
    got = sorted((r.mid, r.session_start, r.session_end, r.pages) for r in applog.visit_sessions(spark, data).collect())
    assert got == bf.sessions(evs)


def test_late_event_drop(spark, data, evs):
    got = sorted((int((r.stt - bf.EPOCH).total_seconds() * 1000), r.kept, r.dropped)
                 for r in applog.late_event_drop(spark, data).collect())
    assert got == bf.late_drop(evs)


def test_coupon_alerts(spark, data):
    want = bf.coupon_alerts(bf.flat_events(data, "event_log"))
    got = sorted((r.mid, r.alert_minute, r.window_start, tuple(r.uids)) for r in applog.coupon_alerts(spark, data).collect())
    assert got == want


def test_ingest_quality_metrics(spark, data):
    rows = duckdb.execute(f"select topic, value from '{data}/log_topic.parquet'").fetchall()
    app_valid = {e["value"] for e in bf.app_events(data)}
    got = {r.topic: r for r in applog.ingest_quality_metrics(spark, data).collect()}
    for topic in ("app_log", "startup_log", "event_log"):
        trs = [v for t, v in rows if t == topic]
        if topic == "app_log":
            valid = [v for v in trs if v in app_valid]
        else:
            flat = bf.flat_events(data, topic)
            vals = set()
            for v in set(x for x in trs if x is not None):
                try:
                    j = json.loads(v)
                except ValueError:
                    continue
                if isinstance(j, dict) and isinstance(j.get("mid"), str) and j["mid"] and isinstance(j.get("ts"), int):
                    vals.add(v)
            valid = [v for v in trs if v in vals]
            assert len(vals) == len(flat)
        r = got[topic]
        assert r.rows == len(trs) and r.valid == len(valid) and r.invalid == len(trs) - len(valid)
        assert r.repeated == len(valid) - len(set(valid))


def test_running_top_three(spark, data):
    rows = duckdb.execute(f"select distinct event_id, ts, user_id, event_type, value, props from '{data}/events.parquet' "
                          "where user_id is not null and ts is not null").fetchall()
    by = collections.defaultdict(list)
    for r in rows:
        by[r[2]].append(r)
    want = {}
    for u, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        vals = []
        for r in rs:
            if r[4] is not None and not math.isnan(r[4]):
                vals.append(r[4])
            want[(r[0], u, r[1])] = tuple(sorted(vals, reverse=True)[:3])
    got = {(r.event_id, r.user_id, r.ts): tuple(r.top3) for r in events.running_top_three(spark, data).collect()}
    assert got == want


def test_rising_value_alert(spark, data):
    rows = duckdb.execute(f"select distinct event_id, ts, user_id, value from '{data}/events.parquet' "
                          "where user_id is not null and ts is not null and value is not null").fetchall()
    by = collections.defaultdict(list)
    for r in rows:
        by[r[2]].append(r)
    hold = dt.timedelta(seconds=5)
    want = []
    for u, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        armed, prev = None, None
        for _, t, _, v in rs:
            if armed is not None and t >= armed + hold:
                want.append((u, armed, armed + hold))
                armed = None
            if prev is None or v > prev:
                armed = armed or t
            else:
                armed = None
            prev = v
        if armed is not None:
            want.append((u, armed, armed + hold))
    got = sorted((r.user_id, r.armed_ts, r.fire_ts) for r in events.rising_value_alert(spark, data).collect())
    assert got == sorted(want)


def test_hot_device_detection_accuracy(spark, data):
    rows = duckdb.execute(f"select msg_key, count(*) from '{data}/log_topic.parquet' where msg_key is not null "
                          "group by 1").fetchall()
    total = sum(n for _, n in rows)
    got = {r.msg_key: r.est_rows for r in applog.hot_device_detection(spark, data).collect()}
    for key, n in rows:
        if n >= 0.05 * total:
            assert key in got and abs(got[key] - n) <= 0.1 * n


def test_unique_visitors_approx_error(spark, data, evs):
    exact = collections.defaultdict(set)
    for e in evs:
        if e["kind"] == "page":
            exact[e["ts"].date()].add(e["mid"])
    got = {r.day: r.uv_estimate for r in applog.unique_visitors_approx(spark, data).collect()}
    assert set(got) == set(exact)
    for d, mids in exact.items():
        assert abs(got[d] - len(mids)) <= 0.02 * len(mids)


def test_sample_app_events_bounds(spark, data, evs):
    n = len(evs)
    a = applog.sample_app_events(spark, data, fraction=0.1, seed=3).collect()
    b = applog.sample_app_events(spark, data, fraction=0.1, seed=3).collect()
    assert collections.Counter(map(tuple, a)) == collections.Counter(map(tuple, b))
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    ods = collections.Counter(map(tuple, applog.ods_log_ingest(spark, data).collect()))
    assert not collections.Counter(map(tuple, a)) - ods


def test_changelog_law(spark, data):
    counts = dict(duckdb.execute(f"select ad_id, count(*) from '{data}/ad_click_log.parquet' group by 1").fetchall())
    live = collections.Counter()
    seen = collections.defaultdict(list)
    for r in ads.changelog_with_retractions(spark, data).collect():
        seen[r.ad_id].append((r.change_no, r.is_add, r.clicks))
    for ad, rows in seen.items():
        rows.sort()
        assert [c for c, _, _ in rows] == list(range(1, 2 * counts[ad]))
        state = collections.Counter()
        for _, add, clicks in rows:
            state[clicks] += 1 if add else -1
        assert +state == collections.Counter({counts[ad]: 1})
    assert set(seen) == set(counts) and not live


def test_word_count(spark, data):
    import re
    from clickwell.functions.text import OTHER_WHITESPACE
    from clickwell.plans import texts
    splitter = re.compile("[" + re.escape(OTHER_WHITESPACE + " ") + "]+")
    want = collections.Counter()
    for (text,) in duckdb.execute(f"select text from '{data}/documents.parquet'").fetchall():
        if text is not None:
            want.update(w for w in splitter.split(text) if w)
    got = {r.word: r["count"] for r in texts.word_count(spark, data).collect()}
    assert got == dict(want)
