"""Aligned tokens of two tokenizers against a walk over both token lists, on made-up texts."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from clickwell.llm import alignment
from clickwell.llm.pretokens import default_vocabulary
from clickwell.llm.workers import only_model

TEXTS = [None, "", " ", "the nation rivers", "the nation rivers", "  two  spaces\t\ttabs\n\n", "<|endoftext|> </s><s>", "größe édre ñon 中文 𐍈",
         "zero\x00byte", "x" * 3000, "12345 67 8 !!!??", "é ﬁ ▁ block", "Stones, under a cloud; letters from the river."]


def walk(own: alignment.TokenPair, text: str | None):
    """Groups and overlapping pairs by stepping through both lists at once."""
    (a,), (b,) = own.encode([text or ""])
    groups, links, i, j, at_a, at_b = [], [], 0, 0, 0, 0
    while i < len(a):
        group, end_a, end_b = ([int(a[i])], [int(b[j])]), at_a + len(own.bytes_a[a[i]]), at_b + len(own.bytes_b[b[j]])
        links.append((int(a[i]), int(b[j])))
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                group[0].append(int(a[i]))
                end_a += len(own.bytes_a[a[i]])
            else:
                j += 1
                group[1].append(int(b[j]))
                end_b += len(own.bytes_b[b[j]])
            links.append((int(a[i]), int(b[j])))
        groups.append(group)
        i, j, at_a, at_b = i + 1, j + 1, end_a, end_b
    return len(a), len(b), groups, links


@pytest.fixture(scope="module")
def own():
    with open(default_vocabulary(), encoding="utf-8") as a, open(alignment.default_pieces(), "rb") as b:
        return alignment.TokenPair(a.read(), b.read())


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 5])
def test_groups_links_and_counts(spark, own, frequent):
    """The counts are the same whether all pairs of ids are broadcast or nearly all are joined."""
    docs = spark.createDataFrame([(i if i != 4 else None, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    docs = docs.withColumnRenamed("links", "row").withColumn("place", F.lit(7)).withColumn("n_best", F.lit("replaced"))
    found = alignment.weigh_links(alignment.align_tokens(docs), frequent=frequent).collect()
    expected = {i if i != 4 else None: walk(own, t) for i, t in enumerate(TEXTS)}
    count = collections.Counter(link for *_, links in expected.values() for link in links)
    most = collections.defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    assert len(found) == len(TEXTS) and expected[0][0] == expected[1][0] == 0 and expected[3][0] > 0
    for r in found:
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.row, r.place) == (n_a, n_b, len(groups), len(links), "kept", 7)
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align_tokens(docs).drop("groups")).collect() == []


def test_a_worker_holds_one_model():
    """A second model takes the place of the first one, and a known one is not built again."""
    built = []

    def build(name: str) -> str:
        built.append(name)
        return hashlib.sha256(name.encode()).hexdigest()

    assert only_model(build, "a") == only_model(build, "a") != only_model(build, "b")
    only_model(build, "a")
    assert built == ["a", "b", "a"]
