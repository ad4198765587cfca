"""Plain-Python statements of query results, for small tables."""

from __future__ import annotations

import collections
import datetime as dt
import json

import duckdb

EPOCH = dt.datetime(1970, 1, 1)


def _rows(path, cols):
    return duckdb.execute(f"select {cols} from '{path}'").fetchall()


def app_events(data_dir):
    """Distinct valid app messages decoded with the json module."""
    rows = _rows(f"{data_dir}/log_topic.parquet", "topic, value, kafka_ts, kafka_partition, kafka_offset")
    first = {}
    for topic, value, kts, part, off in rows:
        if topic != "app_log" or value is None:
            continue
        key = (kts.replace(tzinfo=None), topic, part, off)
        if value not in first or key < first[value]:
            first[value] = key
    out = []
    for value, arrival in first.items():
        try:
            j = json.loads(value)
        except ValueError:
            continue
        if not isinstance(j, dict) or not value.lstrip().startswith("{"):
            continue
        com = j.get("common") if isinstance(j.get("common"), dict) else {}
        mid = com.get("mid")
        ts = j.get("ts")
        page = j.get("page") if isinstance(j.get("page"), dict) else None
        start = j.get("start") if isinstance(j.get("start"), dict) else None
        if not (isinstance(mid, str) and mid and isinstance(ts, int) and not isinstance(ts, bool) and (page or start is not None)):
            continue
        if page is None and start is None:
            continue
        out.append(dict(value=value, mid=mid, ts_ms=ts, ts=EPOCH + dt.timedelta(milliseconds=ts),
                        kind="page" if page is not None else "start", page=page or {}, start=start,
                        is_new=com.get("is_new"), uid=com.get("uid"), ar=com.get("ar"), ch=com.get("ch"),
                        vc=com.get("vc"), arrival=arrival, displays=j.get("displays")))
    return out


def visits(evs):
    best = {}
    for e in evs:
        if e["kind"] == "page" and e["page"].get("last_page_id") is None:
            k = (e["mid"], e["ts"].date())
            if k not in best or e["ts"] < best[k]:
                best[k] = e["ts"]
    return sorted((m, d, t) for (m, d), t in best.items())


def bounces(evs, within=dt.timedelta(seconds=10)):
    by = collections.defaultdict(list)
    for e in evs:
        if e["kind"] == "page":
            by[e["mid"]].append(e)
    out = []
    for mid, es in by.items():
        es.sort(key=lambda e: e["ts"])
        for e, after in zip(es, [*es[1:], None]):
            if e["page"].get("last_page_id") is not None:
                continue
            if after and after["ts"] - e["ts"] < within and after["page"].get("last_page_id") is not None:
                continue
            out.append((mid, e["ts"]))
    return sorted(out)


def sessions(evs, gap=dt.timedelta(minutes=30)):
    by = collections.defaultdict(list)
    for e in evs:
        if e["kind"] == "page":
            by[e["mid"]].append(e)
    out = []
    for mid, es in by.items():
        es.sort(key=lambda e: e["ts"])
        cur = [es[0]]
        for e in es[1:]:
            if e["ts"] - cur[-1]["ts"] <= gap:
                cur.append(e)
            else:
                out.append((mid, cur[0]["ts"], cur[-1]["ts"] + gap, len(cur)))
                cur = [e]
        out.append((mid, cur[0]["ts"], cur[-1]["ts"] + gap, len(cur)))
    return sorted(out)


def late_drop(evs, size_ms=5000, delay_ms=3000):
    pages = sorted((e for e in evs if e["kind"] == "page"), key=lambda e: e["arrival"])
    wm = None
    kept = collections.Counter()
    dropped = collections.Counter()
    for e in pages:
        stt = (e["ts_ms"] // size_ms) * size_ms
        if wm is not None and stt + size_ms <= wm - delay_ms:
            dropped[stt] += 1
        else:
            kept[stt] += 1
        wm = e["ts_ms"] if wm is None else max(wm, e["ts_ms"])
    keys = set(kept) | set(dropped)
    return sorted((k, kept[k], dropped[k]) for k in keys)


def flat_events(data_dir, topic):
    rows = _rows(f"{data_dir}/log_topic.parquet", "topic, value")
    seen = set()
    out = []
    for t, v in rows:
        if t != topic or v is None or v in seen:
            continue
        seen.add(v)
        try:
            j = json.loads(v)
        except ValueError:
            continue
        if isinstance(j, dict) and isinstance(j.get("mid"), str) and j["mid"] and isinstance(j.get("ts"), int):
            out.append(j)
    return out


def coupon_alerts(evs, size=300_000, slide=5000, min_users=3):
    by = collections.defaultdict(list)
    for e in evs:
        by[e["mid"]].append(e)
    out = {}
    for mid, es in by.items():
        starts = set()
        for e in es:
            s = (e["ts"] // slide) * slide
            for k in range(size // slide):
                starts.add(s - k * slide)
        for ws in sorted(starts):
            inw = [e for e in es if ws <= e["ts"] < ws + size]
            uids = {e.get("uid") for e in inw if e.get("evid") == "coupon" and e.get("uid") is not None}
            if len(uids) >= min_users and not any(e.get("evid") == "clickItem" for e in inw):
                end = EPOCH + dt.timedelta(milliseconds=ws + size)
                minute = end.replace(second=0, microsecond=0)
                if (mid, minute) not in out:
                    out[(mid, minute)] = (EPOCH + dt.timedelta(milliseconds=ws), sorted(uids))
    return sorted((m, mi, w, tuple(u)) for (m, mi), (w, u) in out.items())
