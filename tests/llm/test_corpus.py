"""The corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwell.llm import (bpe_codec, chat_format, decontamination, language_id, line_dedup, near_dedup, quality_rules,
                           sharding, token_counts, token_files)
from clickwell.llm.pretokens import Vocabulary, default_vocabulary

SCHEMA = "doc_id long, text string"
WORDS = "the of and nation theren ing thation erhe onti édre ñon größe that with from letter under stone river cloud".split()
ODD = [None, "", " ", "\n\n", "a", "it's we'll", "  two  spaces\t\ttabs ", "中文 text ՘ 𐍈", "<|endoftext|> and <|endof", "x" * 3000,
       "ab" * 2000 + " " * 50, "!!! ???", "1234567 8 9", "the the\r\nthe \n the\x1c\x85"]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", ",", str(r.randrange(50))]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return ODD + [prose(i, 20 + 7 * i) for i in range(30)] + [prose(1, 27)]


@pytest.fixture(scope="module")
def library():
    with open(default_vocabulary(), encoding="utf-8") as f:
        return Vocabulary(f.read()).library


def ids_of(library, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_and_counts_equal_the_library(spark, texts, library):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("ids", F.lit("replaced"))
    for row in bpe_codec.encode_and_decode(docs).collect():
        expected = ids_of(library, texts[row.doc_id])
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False) == (texts[row.doc_id] or "")
    for row in token_counts.count_tokens(docs, limit=50).collect():
        n = len(ids_of(library, texts[row.doc_id]))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((texts[row.doc_id] or "").encode()), n > 50)


def test_random_letters_encode_like_the_library(library):
    with open(default_vocabulary(), encoding="utf-8") as f:
        codec = bpe_codec.codec(f.read())
    r = random.Random(3)
    for _ in range(2000):
        text = "".join(r.choices("aenthio sr'\né<|>", k=r.randint(0, 60)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids_of(library, text)


def test_token_files_round_trip(spark, texts, library, tmp_path):
    rows = [(i if i != 3 else None, t) for i, t in enumerate(texts)]
    files = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), f"file://{tmp_path}/tokens", length=64)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.array([*ids_of(library, text), 2], "<u4")
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids, mask = token_files.sequence(token_files.open_token_file(files.first().file), 0)
    assert len(ids) == len(mask) == 64 and mask.all()
    assert token_files.write_token_files(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/none").count() == 0


def test_shared_lines_stay_in_one_document(spark):
    shared = "  Terms of use apply to EVERY page of this web site.\t"
    rare = "This line of more than forty characters is in four."
    rows = [(i, "\n".join([f"Own line number {i} with enough characters to count.", shared if i % 2 else shared.lower().strip(), "short",
                           *([rare] if i < 4 else [])])) for i in range(8)]
    rows += [(8, None), (9, ""), (None, shared), (7, rows[7][1])]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA).withColumn("n_lines", F.lit("replaced")), bits=1 << 16).collect()
    assert len(got) == len(rows)
    for row in got:
        before = next(t for d, t in rows if d == row.doc_id) or ""
        gone = row.doc_id is not None and row.doc_id < 7
        lines = [x for x in before.split("\n") if not (gone and x.strip().lower() == shared.strip().lower())]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(lines), before.count("\n") + 1, int(gone))
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], SCHEMA), bits=1 << 16).count() == 0


def test_near_copies_share_a_class(spark):
    base, other = prose(100, 400).split(), prose(200, 300)
    edited = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(10, 390, 19)]
    rows = [(5, " ".join(base)), *((10 + i, t) for i, t in enumerate(edited)), (3, " ".join(base).title() + "!"), (40, other), (41, None),
            (42, ""), (43, "..."), (44, "two words"), (45, "Two, words"), (46, " ".join(base[:150]) + " " + prose(300, 250)), (40, other)]
    got = near_dedup.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in got) == sorted(d for d, _ in rows)
    assert {r.doc_id: r.class_id for r in got} == {d: 3 if d < 40 else 44 if d == 45 else d for d, _ in rows}


def test_copies_that_repeat_a_sentence_share_a_class(spark):
    rows = []
    for i in range(12):
        words = prose(500 + i, 220).split()
        again = words[100:110] * 30
        # The second text differs from the first by weights only, the last two also in a word.
        rows += [(10 * i, " ".join(words)), (10 * i + 1, " ".join([*words[:110], *again, *words[110:]])),
                 (10 * i + 2, " ".join([*words[:50], "changed", *words[51:110], *again, *again, *words[110:]])),
                 (10 * i + 3, " ".join([*words[:180], "changed", *words[181:]]))]
    got = near_dedup.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in got} == {d: d - d % 10 for d, _ in rows}


def test_unique_texts_stay_whatever_their_id(spark):
    import corpus_pipeline

    a, b, c, d, e = (prose(700 + i, 80) for i in range(5))
    rows = [(None, a), (None, b), (1, c), (1, d), (1, d), (2, c + "!"), (None, e), (3, e), (None, None)]
    got = corpus_pipeline.one_of_each_class(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter([(None, a), (None, b), (1, c), (1, d), (3, e), (None, None)])


def test_probability_jaccard_and_its_estimate():
    r = random.Random(5)
    a, b = ({k: r.randint(1, 6) for k in r.sample(range(400), 250)} for _ in range(2))
    b |= {k: a[k] for k in list(a)[:200]}
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in {*a, *b}) for i in {*a} & {*b})
    bags = [(np.array(sorted(x), "u8"), np.array([x[k] for k in sorted(x)])) for x in (a, b)]
    assert near_dedup.probability_jaccard(*bags) == pytest.approx(exact)
    doc = np.repeat([0, 1], [len(a), len(b)])
    winner = near_dedup.signatures(doc, np.concatenate([x for x, _ in bags]), np.concatenate([w for _, w in bags]), 2, 4096)
    assert (winner[0] == winner[1]).mean() == pytest.approx(exact, abs=0.04)


def test_connected_components_of_a_chain(spark):
    links = [(bytes([i]), bytes([i + 1])) for i in range(1, 30) if i != 15]
    got = {r.node[0]: r.root[0] for r in near_dedup.components(spark.createDataFrame(links, "a binary, b binary")).collect()}
    assert {k: v for k, v in got.items() if k != v} == {i: 1 if i <= 15 else 16 for i in range(2, 31) if i != 16}


def test_leaks_survive_changed_words(spark):
    items = [(i, prose(1000 + i, 30)) for i in range(5)] + [(9, None), (10, "too short")]
    changed = items[1][1].split()
    changed[6] = changed[17] = "other"
    rows = [(0, prose(1, 200)), (1, f"{prose(2, 50)} {items[0][1].upper()} {prose(3, 50)}"), (2, " ".join([prose(4, 20), *changed])),
            (3, None), (4, ""), (5, items[2][1] + " " + items[3][1])]
    docs = spark.createDataFrame(rows, SCHEMA)
    for block in (10, 1_000_000):  # several blocks find what one finds
        found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block)
        assert {r.doc_id: sorted(x.item_id for x in r.leaks) for r in found.collect()} == {0: [], 1: [0], 2: [1], 3: [], 4: [], 5: [2, 3]}
    assert not any(r.leaks for r in decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).collect())


def test_short_items_are_found_word_by_word(spark):
    """Items of one to four words, in documents with columns that the operator names itself."""
    items = spark.createDataFrame([(1, "zebra"), (2, "Cold stone"), (3, "a cold river, slow"), (4, "..."), (5, None)], "item_id long, text string")
    rows = [(0, "the cold stone"), (1, "a cold river slow"), (2, "a cold slow river"), (3, "Zebra! cold, stone"), (4, None), (5, "cold the stone")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "words long, text string"), items).collect()
    assert {r.words: sorted(x.item_id for x in r.leaks) for r in found} == {0: [2], 1: [3], 2: [], 3: [1, 2], 4: [], 5: []}


def test_verdicts_with_clashing_columns(spark):
    rows = [(i, prose(i, 40), 7, "kept", "x") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word_chars int, poor string, symbol_share string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    found = quality_rules.judge(docs, labels).collect()
    assert len(found) == 12 and {(r.poor, r.symbol_share) for r in found} == {("kept", "x")} and min(r.word_chars for r in found) > 7


def test_leaks_are_found_wherever_words_are_changed():
    for size in range(5, 13):
        item = np.arange(1, size + 1, dtype="u8")
        placements = list(itertools.combinations(range(size), size // 4))
        texts = np.tile(item, (len(placements), 1))
        for text, changed in zip(texts, placements):
            text[list(changed)] += np.uint64(1000)
        block = decontamination.BenchmarkBlock.of([7], [item])
        found = block.leaks(texts.ravel(), np.arange(len(texts) + 1) * size, 12, 0.75)
        assert sorted(found) == list(range(len(texts))), size


def test_held_out_languages_are_recognised(spark):
    sound = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "cht"], "cc": ["éa", "ñi", "lo"]}
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(sound[lang], k=3)) for k in range(12)), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train_languages(docs.where("doc_id < 90"))
    got = language_id.identify(docs.where("doc_id >= 90"), trees).collect()
    assert len(got) == 30 and all(r.lang == r.lang_pred and 0.9 < r.score <= 1 for r in got)
    odd = language_id.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "x" * 3_000_000)], SCHEMA), trees).collect()
    assert [(r.lang_pred == "und", r.score == 0) for r in odd] == [(True, True)] * 3 + [(False, False)]
    assert language_id.train_languages(docs.where("false")) is None
    assert language_id.identify(docs.limit(1), None).first().lang_pred == "und"


def test_code_lengths_follow_the_context_trees():
    grams = collections.Counter(zip(*(b"\n\n\nabracadabra"[k:] for k in range(4))))
    coded = np.array([int.from_bytes(bytes(g), "big") for g in grams])
    trees = language_id.build_trees({"x": (coded, np.array(list(grams.values())))})

    def cost(context: bytes, symbol: int) -> float:
        after = collections.Counter()
        for g, n in grams.items():
            if bytes(g[3 - len(context):3]) == context:
                after[g[3]] += n
        kinds, total = len(after), sum(after.values())
        if symbol in after:
            return np.log2((total + kinds) / after[symbol])
        escape = np.log2((total + kinds) / kinds) if kinds else 0
        return escape + (cost(context[1:], symbol) if context else 8)

    texts = [b"abra", b"", b"dab cab", b"z"]
    expected = [sum(cost((b"\n\n\n" + t)[i:i + 3], t[i]) for i in range(len(t))) for t in texts]
    assert trees.code_lengths(texts)[:, 0] == pytest.approx(expected, rel=1e-5)


def test_quality_measures_and_learnt_rules(spark):
    rows, labels = [], []
    for i in range(240):
        poor = i % 4 == 0
        rows.append((i, " ".join(w + "%%%" * poor for w in prose(i, 60).split())))
        labels.append((i, int(not poor)))
    rows += list(enumerate([*ODD, "one two three four five six " * 4, "a line\na line\n\n\na line"], 1000))
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(*(words[k:] for k in range(5))))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert tuple(got[doc][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert all(got[i].kept == (i % 4 > 0 and not got[i].base_failed) for i in range(240))


def test_shards_fit_their_limit(spark):
    rows = [(i, i % 70) for i in range(500)] + [(7, 60)] * 40 + [(None, 5), (900, 5000), (901, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, size long"), "doc_id", "size", 1000).collect()
    assert collections.Counter((r.doc_id, r.size) for r in got) == collections.Counter(rows)
    shards = collections.defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for own in shards.values():
        total = sum(r["size"] or 0 for r in own)
        assert {(r.shard_bytes, r.shard_rows) for r in own} == {(total, len(own))} and (total <= 1000 or len(own) == 1)
    # Only what does not fit is split: the shard that two siblings came from was over the limit.
    for name in names:
        if 0 < len(name) <= sharding.BITS:
            assert sum(r["size"] or 0 for other in names if other.startswith(name[:-1]) for r in shards[other]) > 1000
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, size long"), "doc_id", "size", 10).count() == 0


def test_shards_of_clashing_columns(spark):
    """Columns named like those the operator uses itself, and one of a type that has no hash."""
    docs = spark.createDataFrame([(i, 50, "s", {"a": i}) for i in range(90)], "_bits long, s long, _cell string, _s map<string, int>")
    got = sharding.assign_shards(docs, "_bits", "s", 1000).collect()
    assert sorted(r["_bits"] for r in got) == list(range(90)) and max(r.shard_bytes for r in got) <= 1000
    assert {(r["s"], r["_cell"], r["_s"]["a"] - r["_bits"]) for r in got} == {(50, "s", 0)}


def test_stored_shards_hold_whole_rows(spark, tmp_path):
    rows = [(i, prose(i, 5 + i % 9)) for i in range(200)] + [(None, None), (3, "")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.octet_length("text"))
    for limit in (2000, 1 << 20):
        got = sharding.write_shards(docs, f"file://{tmp_path}/{limit}", "doc_id", "size", limit).collect()
        assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter(rows)
        stored = collections.Counter()
        for r in got:
            stored[r.shard] += len((r.text or "").encode())
        assert max(stored.values()) <= limit and {(r.shard, r.shard_bytes) for r in got} == set(stored.items())
        assert (set(stored) == {""}) == (limit == 1 << 20)
    assert sharding.write_shards(docs.limit(0), f"file://{tmp_path}/none", "doc_id", "size", 10).count() == 0


def test_chat_round_trip_and_turn_order(spark):
    # Made-up turns, some of them full of control strings.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "<|end|></s>[INST] \\<|turn|>"), (1, 2, "assistant", "<\\|end|> <s>"), (2, 0, "assistant", None),
            (2, 1, None, "x"), (3, 5, "user", "hi"), (3, 5, "user", "hi"), (3, 6, "assistant", "<"), (None, 0, "user", "")]
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    for conv, row in got.items():
        own = [(who or "", said or "") for c, _, who, said in rows if c == conv]
        loss = "".join(said for who, said in own if who == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert {c: r.valid for c, r in got.items()} == {1: True, 2: False, 3: False, None: False}


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    docs = before
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns
    assert 0.7 * before.count() < docs.count() < before.count()
