"""Trailing and running sums whose keys are spread over tasks, on rows made up for the tests: one key holds half of them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickwell.operators.ordering import with_positions, with_running_sums
from clickwell.operators.windows import with_trailing_rows, with_trailing_span

START = dt.datetime(2025, 6, 2)


@pytest.fixture(scope="module")
def rows():
    """(id, key, time, value) with ties in time, missing values and times before 1970."""
    draw = random.Random(5)
    return [(i, "busy" if i % 2 else f"k{i % 14}", (START if i % 5 else dt.datetime(1969, 12, 31, 23, 59)) + dt.timedelta(seconds=draw.randrange(300)),
             None if draw.random() < 0.2 else draw.randrange(100)) for i in range(400)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "id long, key string, time timestamp, value long").repartition(5)


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


@pytest.mark.parametrize("length, piece", [(1, 1), (3, 4), (3, 3), (7, 2), (3, 100_000)])
def test_trailing_rows(table, rows, length, piece):
    numbered = with_positions(table, [F.col("time"), F.col("id")], group="key", position_col="k", partitions=6)
    got = {r.id: r.s for r in with_trailing_rows(numbered, "key", "k", length, "value", "s", piece=piece).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        want |= {r[0]: total(x[3] for x in own[max(0, n - length + 1):n + 1]) for n, r in enumerate(own)}
    assert got == want


@pytest.mark.parametrize("span", [1, 30, 3600])
def test_trailing_span(table, rows, span):
    out = with_trailing_span(table, "key", "time", span, "value", "s").collect()
    back = dt.timedelta(seconds=span)
    assert len(out) == len(rows)
    assert {r.id: r.s for r in out} == {i: total(v for _, k, t, v in rows if k == key and time - back <= t <= time) for i, key, time, _ in rows}


def test_running_sums(spark, table, rows):
    named = table.withColumn("key", F.when(F.col("key") != "k0", F.col("key")))
    out = with_running_sums(named, "key", "time", {"s": F.col("value"), "n": F.lit(1)}, partitions=7).collect()
    assert {(r.id, r.s, r.n) for r in out} == {
        (i, total(v for _, k, t, v in rows if k == key and t <= time), sum(k == key and t <= time for _, k, t, _ in rows)) for i, key, time, _ in rows}
    assert with_running_sums(table.limit(0), "key", "time", {"s": F.col("value")}).count() == 0
