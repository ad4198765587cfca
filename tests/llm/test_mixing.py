"""The mix of sources against its laws and a plain-Python draw, on made-up documents."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

from clickwell.llm import mixing

SCHEMA = "doc_id long, source string, size long, quality double, words string"


def targets(sizes: dict, weights: tuple, share: float, repeats: int) -> dict:
    """Shares out the words again and again until no source is above its limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_, rest = dict.fromkeys(sizes, 0.0), set(sizes), share * sum(sizes.values())
    while rest > 1e-6 and open_:
        whole = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += rest * weight[s] / whole
        rest = sum(max(0.0, target[s] - repeats * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= repeats * sizes[s]:
                target[s] = float(repeats * sizes[s])
                open_.remove(s)
    return target


@pytest.fixture(scope="module")
def rows():
    out = [(i, f"s{i % 7}" if i % 11 else None, i * 37 % 90, [None, 1.0, 4.0, 0.0][i % 4], "kept") for i in range(600)]
    return out + [(1000, "big", 5000, 1.0, "kept"), (1001, "none", None, 1.0, None), (5, "s5", 95, 1.0, "again"), *[(7, "s0", 3, 1.0, "same")] * 50]


def test_targets_and_taken_words(spark, rows):
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for r in found:
        sizes[r.source] += r.size or 0
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * (r.size or 0)
    expected = targets(sizes, (3, 1, 2), 1.5, 2)
    assert len(found) == len(rows) and any(t == 2 * sizes[s] for s, t in expected.items() if s != "none")
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.5 + 1e-6
        # Whole passes come first, and at most one document gives a part of its words.
        passes = int(target // sizes[source]) if sizes[source] else 0
        extra = [r.taken - passes * (r.size or 0) for r in found if r.source == source]
        assert sum(0 < e < (r.size or 0) for e, r in zip(extra, (r for r in found if r.source == source))) <= 1


def test_same_mix_however_the_rows_lie(spark, rows):
    """One partition or many, in any order: the same words of the same documents."""
    docs = spark.createDataFrame(rows, SCHEMA)
    mixes = [sorted(map(repr, mixing.mix_sources(d).collect())) for d in (docs.coalesce(1), docs.orderBy(F.rand(3)).repartition(7))]
    assert mixes[0] == mixes[1]
    assert mixes[0] != sorted(map(repr, mixing.mix_sources(docs, seed=1).collect()))


def test_better_documents_win_more_often(spark):
    """Of twice as many documents as fit, those that weigh three times as much fill most of the room."""
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).alias("size"),
                                      F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("quality"))
    won = {r.quality: r.n for r in mixing.mix_sources(docs, share=0.5).groupBy("quality").agg(F.sum("taken").alias("n")).collect()}
    # With x as the share of light ones left out, x**3 of the heavy ones are, and x + x**3 = 1.
    assert won[1.0] == pytest.approx(3177, rel=0.05) and won[3.0] == pytest.approx(6823, rel=0.05)


def test_no_documents_and_no_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [r.taken for r in mixing.mix_sources(spark.createDataFrame([(1, None, 0, None, "")], SCHEMA)).collect()] == [0]


def test_words_are_runs_without_white_space(spark):
    texts = [None, "", " \t\n", "a b", "  two\x0b\x0cwords\r\n", "a b c\x1cd", "x" * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn("n", mixing.word_count(F.col("text")))
    assert {r.i: r.n for r in docs.collect()} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
