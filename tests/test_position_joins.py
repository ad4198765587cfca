"""Joins of rows by their position never broadcast a side: both are as long as the data."""

from __future__ import annotations

import json
import tempfile

from clickwell.operators import ordering
from clickwell.plans import applog
from tests.helpers import rows_of, write_table

MS = 1748952000000


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_and_neighbours_keep_rows_off_the_driver(spark, monkeypatch):
    """Made-up page views: two sessions of one device, one of another."""
    views = [("a", 0, 5), ("a", 1_800_000, 6), ("a", 3_600_001, 7), ("b", 3_700_000, None)]
    value = lambda mid, ms, spent: json.dumps({"common": {"mid": mid}, "page": {"page_id": f"p{spent}", "during_time": spent}, "ts": MS + ms})
    folder = tempfile.mkdtemp(prefix="run-views-")
    write_table(spark, [("app_log", 0, i, None, v[0], value(*v)) for i, v in enumerate(views)],
                "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string", folder, "log_topic")
    plans, store = [], ordering.materialize
    monkeypatch.setattr(ordering, "materialize", lambda df: plans.append(plan_of(df)) or store(df))
    found = applog.visit_sessions(spark, folder).select("mid", "pages", "dur_sum", "entry_page")
    assert rows_of(found) == [("a", 1, 7, "p7"), ("a", 2, 11, "p5"), ("b", 1, 0, "pNone")]
    joins = [plan for plan in plans if "SortMergeJoin [position" in plan]
    assert len(joins) == 1 and "BroadcastHashJoin [position" not in "".join(plans)

    near = ordering.with_neighbors(spark.range(5).selectExpr("id % 2 k", "id"), "k", ["id"], ["id"])
    assert rows_of(near) == [(0, 0, 2), (0, 2, 4), (0, 4, None), (1, 1, 3), (1, 3, None)]
    assert "SortMergeJoin [_pos" in plan_of(near)
