"""Operators against plain versions: salted aggregation and joins, two-stage top-k,
range-partitioned positions, the parallel prefix scan and the bucketed interval join."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickwell.operators.intervals import interval_join
from clickwell.operators.ordering import top_k_per_group, with_positions, with_prefix_max
from clickwell.operators.skew import hot_keys, salted_agg, salted_join
from tests.helpers import rows_of


def _skewed(spark, n=2000, seed=1):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows.
    rows = [("hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 40)}", rnd.randint(0, 9), rnd.randint(-50, 50), i)
            for i in range(n)]
    rows.append((None, 1, 5, n))
    return spark.createDataFrame(rows, "k string, g int, v int, id int")


def test_salted_agg_equals_plain(spark):
    df = _skewed(spark)
    salted = salted_agg(df, ["k", "g"], [F.sum("v").alias("s"), F.count(F.lit(1)).alias("c"), F.max("v").alias("m")],
                        [F.sum("s").alias("s"), F.sum("c").alias("c"), F.max("m").alias("m")], n=7)
    plain = df.groupBy("k", "g").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("c"), F.max("v").alias("m"))
    assert rows_of(salted) == rows_of(plain.select(*salted.columns))


def test_salted_join_equals_plain(spark):
    df = _skewed(spark)
    dim = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k2", "two"), ("zz", "none")], "dk string, name string")
    hot = hot_keys(df, "k", fraction=0.5, k=2)
    j = salted_join(df, dim, "k", "dk", hot, n=5)
    plain = df.join(dim, df["k"] == dim["dk"])
    assert rows_of(j.select("id", "k", "name")) == rows_of(plain.select("id", "k", "name"))


def test_hot_keys_finds_the_hot_key(spark):
    top = hot_keys(_skewed(spark), "k", fraction=0.2, k=3).collect()
    assert top[0]["k"] == "hot" and top[0]["rank"] == 1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20)), min_size=1, max_size=60), st.integers(1, 4))
def test_top_k_per_group_equals_window(spark, rows, k):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g int, v int, id int")
    for ties in ("row_number", "rank"):
        got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")] if ties == "row_number" else [F.desc("v")], k,
                              ties=ties, spread=3)
        fn = F.row_number if ties == "row_number" else F.rank
        order = [F.desc("v"), F.asc("id")] if ties == "row_number" else [F.desc("v")]
        want = df.withColumn("rank", fn().over(Window.partitionBy("g").orderBy(*order)).cast("int")).where(
            F.col("rank") <= k)
        assert rows_of(got.select("g", "v", "id", "rank")) == rows_of(want.select("g", "v", "id", "rank"))


def test_positions_equal_row_number(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 4), rnd.randint(0, 100), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "b int, v int, id int")
    order = [F.desc("v"), F.asc("id")]
    got = with_positions(df, order, group="b", partitions=6)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("b").orderBy(*order)).cast("int"))
    assert rows_of(got.select("b", "id", "position")) == rows_of(want.select("b", "id", "position"))


def test_prefix_max_equals_brute_force(spark):
    rnd = random.Random(9)
    # Nulls, including long runs of them, must not hide the running maximum.
    rows = [(i, None if (rnd.random() < 0.3 or 1000 <= i < 1400) else rnd.randint(0, 10_000)) for i in range(2500)]
    df = spark.createDataFrame(rows, "o int, v bigint")
    got = {r.o: r.m for r in with_prefix_max(df, [F.col("o")], "v", "m", partitions=5).collect()}
    best = None
    for o, v in rows:
        assert got[o] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_interval_join_equals_nested_loop(spark):
    rnd = random.Random(2)
    t0 = dt.datetime(2025, 1, 1)
    left = [(rnd.randint(0, 3), t0 + dt.timedelta(seconds=rnd.randint(0, 300)), i) for i in range(150)]
    right = [(rnd.randint(0, 3), t0 + dt.timedelta(seconds=rnd.randint(0, 300)), j) for j in range(150)]
    ldf = spark.createDataFrame(left, "k int, lt timestamp, li int")
    rdf = spark.createDataFrame(right, "k int, rt timestamp, rj int")
    got = sorted((r.li, r.rj) for r in interval_join(ldf, rdf, ["k"], "lt", "rt", -5, 20).collect())
    want = sorted((li, rj) for k1, a, li in left for k2, b, rj in right
                  if k1 == k2 and -5 <= (b - a).total_seconds() <= 20)
    assert got == want
    outer = interval_join(ldf, rdf, ["k"], "lt", "rt", -5, 20, how="left").collect()
    matched = {li for li, _ in want}
    assert sorted(r.li for r in outer if r.rj is None) == sorted(li for _, _, li in left if li not in matched)
