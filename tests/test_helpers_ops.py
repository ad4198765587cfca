"""Relational, collection, UDF, file and window helpers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwell.functions import collections as C
from clickwell.functions import udfs
from clickwell.operators import relational as R
from clickwell.operators.windows import match_within, window_apply
from clickwell.sources import files, keyed, topics


def test_cogroup(spark):
    a = spark.createDataFrame([(1, "x"), (1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(1, 10), (3, 30)], "k int, w int")
    got = {r.k: (r.left_values, r.right_values) for r in R.cogroup(a, b, "k", "v", "w").collect()}
    assert got == {1: (["a", "x"], [10]), 2: (["b"], []), 3: ([], [30])}


def test_subtract_rows_keeps_duplicates_and_matches_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y"), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "z")], "k int, v string")
    assert sorted(tuple(r) for r in R.subtract_rows(a, b).collect()) == [(2, "x"), (3, "y"), (3, "y")]


def test_zip_rows(spark):
    a = spark.createDataFrame([(i, f"a{i}") for i in range(20)], "i int, s string")
    b = spark.createDataFrame([(i, f"b{i}") for i in range(20)], "j int, t string")
    got = sorted((r.position, r.left.s, r.right.t) for r in R.zip_rows(a, b, [F.col("i")], [F.desc("j")]).collect())
    assert got[0] == (1, "a0", "b19") and got[-1] == (20, "a19", "b0")
    with pytest.raises(ValueError):
        R.zip_rows(a, b.limit(3), [F.col("i")], [F.col("j")])


def test_two_level_and_max_row(spark):
    df = spark.createDataFrame([("k", 0, 3, 1), ("k", 0, 5, 2), ("k", 1, 4, 3), ("j", 0, 7, 4), ("j", 0, 7, 5)],
                               "k string, b int, v int, o int")
    got = {r.k: r.value for r in R.two_level_agg(df, ["k"], F.col("b"), F.max("v"), F.sum).collect()}
    assert got == {"k": 9, "j": 7}
    first = {r.k: r.o for r in R.max_row(df, ["k"], "v", ["o"]).collect()}
    last = {r.k: r.o for r in R.max_row(df, ["k"], "v", ["o"], keep="last").collect()}
    assert first == {"k": 2, "j": 4} and last == {"k": 2, "j": 5}


def test_filters_and_sample(spark):
    df = spark.createDataFrame([("a b c",), ("error here",), ("x " * 13,)], "line string")
    assert R.contains_any(df, "line", ["err", "zz"]).count() == 1
    assert R.filter_field_count(df, "line", 11).count() == 1
    nums = spark.range(2000).withColumnRenamed("id", "n")
    s1 = R.hash_sample(nums, 0.25, 7).collect()
    assert s1 == R.hash_sample(nums, 0.25, 7).collect() and 350 < len(s1) < 650
    assert R.key_range(nums, "n", 10, 20).count() == 10 and R.key_range(nums, "n", 5).count() == 1


def test_collection_functions(spark):
    df = spark.createDataFrame([([1, 2, 2, 3, 4], [2, 4, 4, 9], {"a": 1, "b": 2}, {"b": 5, "c": 1})],
                               "a array<int>, b array<int>, m map<string,int>, n map<string,int>")
    r = df.select(C.head("a").alias("h"), C.last("a").alias("l"), C.tail("a").alias("t"), C.init("a").alias("i"),
                  C.take(F.col("a"), 2).alias("tk"), C.drop(F.col("a"), 3).alias("dr"),
                  C.sliding(F.col("a"), 3, 2).alias("sl"), C.multiset_intersect(F.col("a"), F.col("b")).alias("mi"),
                  C.multiset_diff(F.col("a"), F.col("b")).alias("md"), C.array_sum(F.col("a")).alias("s"),
                  C.array_product(F.col("a")).alias("p"),
                  C.fold_right(F.col("a"), F.lit(0), lambda x, acc: x - acc).alias("fr"),
                  C.merge_count_maps(F.col("m"), F.col("n")).alias("mm"),
                  C.zip_shortest(F.col("a"), F.col("b")).alias("z")).first()
    assert (r.h, r.l, r.t, r.i, r.tk, r.dr) == (1, 4, [2, 2, 3, 4], [1, 2, 2, 3], [1, 2], [3, 4])
    assert r.sl == [[1, 2, 2], [2, 3, 4]] and r.mi == [2, 4] and r.md == [1, 2, 3]
    assert (r.s, r.p, r.fr) == (12.0, 48.0, 1 - (2 - (2 - (3 - (4 - 0))))) and r.mm == {"a": 1, "b": 7, "c": 1}
    assert len(r.z) == 4


def test_udf_surfaces(spark):
    import pandas as pd
    plus = udfs.scalar_udf(spark, "plus_one_test", lambda s: s + 1, "long")
    assert spark.sql("select plus_one_test(41) v").first().v == 42
    mean = udfs.aggregate_udf(spark, "mean_test", lambda s: float(s.mean()), "double")
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5)], "k string, v long")
    assert {r.k: r.m for r in df.groupBy("k").agg(mean("v").alias("m")).collect()} == {"a": 2.0, "b": 5.0}
    assert df.select(plus("v").alias("w")).agg(F.sum("w")).first()[0] == 12

    class Split:
        def eval(self, text: str):
            for w in text.split():
                yield (w,)

    udfs.table_udf(spark, "split_words_test", Split, "word string")
    assert spark.sql("select * from split_words_test('a b c')").count() == 3
    parts = udfs.map_partitions(df, lambda pid, b: pd.DataFrame({"pid": [pid] * len(b), "v": b["v"]}),
                                "pid int, v long")
    assert parts.count() == 3
    arr = spark.createDataFrame([('["x", {"k": 1}, 3]',)], "j string")
    assert [r.element for r in udfs.explode_json_array(arr, "j").orderBy("pos").collect()] == ["x", '{"k":1}', "3"]


def test_file_round_trips(spark):
    root = tempfile.mkdtemp(prefix="run-files-")
    df = spark.createDataFrame([(1, "a|b"), (2, None)], "id int, s string")
    files.write_delimited(df, f"{root}/csv", sep="|", compression="bzip2")
    back = files.read_delimited(spark, f"{root}/csv", "id int, s string", sep="|")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    files.write_json_lines(df, f"{root}/json")
    assert files.read_json_lines(spark, f"{root}/json", "id int, s string").count() == 2
    files.write_text(df, "s", f"{root}/txt")
    assert files.text_lines(spark, f"{root}/txt").count() == 2
    topics.write_sequence_file(df.where("s is not null"), "id", "s", f"{root}/seq")
    assert topics.read_sequence_file(spark, f"{root}/seq").collect()[0].value == "a|b"


def test_upserts_replay_safe(spark):
    root = tempfile.mkdtemp(prefix="run-upsert-") + "/t"
    b1 = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id int, v string, seq int")
    b2 = spark.createDataFrame([(1, "z", 2), (3, "c", 2)], "id int, v string, seq int")
    for batch in (b1, b2, b2):
        keyed.upsert(batch, root, ["id"], keyed.last_row(["id"], ["seq"]))
    got = sorted((r.id, r.v) for r in keyed.read_current(spark, root).collect())
    assert got == [(1, "z"), (2, "b"), (3, "c")]
    base = spark.createDataFrame([(1, "a", 10)], "id int, v string, n int")
    patch = spark.createDataFrame([(1, None, 11), (2, "b", None)], "id int, v string, n int")
    assert sorted(map(tuple, files.patch_upsert(base, patch, ["id"]).collect())) == [(1, "a", 11), (2, "b", None)]


def test_topic_read_from_offsets(spark):
    ts = dt.datetime(2025, 6, 2)
    rows = [("t", 0, i, ts, "k", f'{{"a": {i}}}') for i in range(5)] + [("t", 1, 0, ts, "k", "x,1")]
    recs = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                                       "msg_key string, value string")
    got = topics.topic_read(recs, "t", "json", "a int", offsets={0: 3}).collect()
    assert sorted(r.a for r in got) == [3, 4]
    csv = topics.topic_read(recs.where("kafka_partition = 1"), "t", "csv", "s string, n int").first()
    assert (csv.s, csv.n) == ("x", 1)


def test_window_apply_and_match_within(spark):
    t0 = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(1, t0 + dt.timedelta(seconds=s), v, e) for s, v, e in
                                [(1, 10, "A"), (2, 20, "A"), (4, 40, "B"), (5, 50, "A")]],
                               "k int, ts timestamp, v int, e string")
    got = sorted((r.window_start.second, r.result) for r in
                 window_apply(df, ["k"], "ts", "3 seconds", "v", lambda a: F.size(a)).collect())
    assert got == [(0, 2), (3, 2)]
    m = sorted((r.v, r.status) for r in match_within(df, ["k"], ["ts"], "ts", F.col("e") == "A", F.col("e") == "B",
                                                     3).collect())
    assert m == [(10, "timeout"), (20, "matched"), (50, "timeout")]
