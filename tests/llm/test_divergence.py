"""Divergences between sources against plain Python with whole numbers, on made-up documents."""

from __future__ import annotations

import collections
import random
import re

import pytest

from clickwell.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(docs: list[tuple], least: int, top: int) -> set[tuple]:
    docs = [tuple(x or "" for x in d) for d in docs]
    used, in_docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in docs:
        terms = [t.translate(SMALL) for t in TERM.findall(text)]
        used[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    rows = set()
    for lang in {d[0] for d in docs}:
        known = [t for t, n in in_docs[lang].items() if n >= least]
        counts = {s: [used[lang, s][t] for t in known] for s in {d[1] for d in docs if d[0] == lang}}
        whole = [sum(c) for c in zip(*counts.values())]
        shares = lambda c: [1 + 10**9 * (n + 1) // (sum(c) + len(known)) for n in c]
        differ = lambda p, q: (p - q) ** 2 // q
        for source, own in counts.items():
            p, q = shares(own), shares(whole)
            pairs = [(-sum(map(differ, p, shares(c))), s.encode()) for s, c in counts.items() if s != source]
            marks = [(-differ(a, b), t.encode()) for a, b, t, n in zip(p, q, known, own) if n and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                rows |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return rows


@pytest.mark.parametrize("entries", [divergence.ENTRIES_A_CHUNK, 10])
def test_equals_plain_python(spark, monkeypatch, entries):
    """The vocabulary in one piece and in many."""
    monkeypatch.setattr(divergence, "ENTRIES_A_CHUNK", entries)
    r = random.Random(5)
    words = [a + b for a in ("Stein", "été", "cloud", "ÉTÉ", "zz", "中") for b in ("", "s", "e", "ing", "-x")]
    docs = [(r.choice(["en", "fr"]), f"s{int(r.random() ** 2 * 5)}", " ".join(r.choices(words, k=r.randrange(40)))) for _ in range(60)]
    docs += [(None, None, None), ("en", "empty", ""), ("en", None, "Cloud cloud"), ("xx", "a", "once"), ("xx", "b", "twice"), ("en", "s0", "cloud " * 2000)]
    rows = spark.createDataFrame([(*d, "kept out") for d in docs], "lang string, source string, text string, term string")
    found = divergence.source_divergence(rows, top=7).collect()
    assert len(found) == len(set(found)) and {tuple(f) for f in found} == expected(docs, 3, 7)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
