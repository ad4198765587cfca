"""How far the word use of a language's sources lies apart.

Each source's counts over the language's vocabulary form a long column of numbers. The
vocabulary is put in an order that brings equal counts together, and every column is kept as
runs of equal counts. Two sources are compared run by run: where neither column changes, all terms
add the same amount, so it is worked out once and multiplied by their number.

Shares are whole numbers out of a billion, so results are exact and equal on every machine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwell.operators.ordering import top_k_per_group
from clickwell.session import materialize

BILLION = 1_000_000_000
#: Bytes that end a term become a space, capital letters small ones; bytes of other scripts stay.
FOLDED = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)).lower()
HELD_TERMS = 400_000
ENTRIES_A_CHUNK = 2_000_000
BROADCAST_ROWS = 100_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: ``n`` occurrences in ``docs`` documents.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z in lower case.
    """
    texts = docs.select("lang", "source", F.col("text").cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (of_lang, of_source), (n, in_docs) in found.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.repeat(of_lang, len(n)), "source": pa.repeat(of_source, len(n)), "term": pa.array(n, pa.binary()),
                    "n": pa.array(n.values(), pa.int64()), "docs": pa.array(map(in_docs.__getitem__, n), pa.int64())})
            found.clear()

        held = 0
        for batch in batches:
            for of_lang, of_source, t in zip(*(c.to_pylist() for c in batch.columns)):
                n, in_docs = found.setdefault((of_lang, of_source), (Counter(), Counter()))
                terms, before = t.translate(FOLDED).split(), len(n)
                n.update(terms)
                in_docs.update(set(terms))
                held += len(n) - before
                if held > HELD_TERMS:
                    yield from rows()
                    held = 0
        yield from rows()

    counted = texts.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """1 plus the whole billionths that a count has of all counts, each raised by one."""
    raised = (F.col(count) + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return F.call_function("div", raised, (F.col(total) + F.col("terms")).cast("decimal(20,0)")) + 1


def _runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its value."""
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]]) if len(column) else np.zeros(0, "int64")
    return starts, column[starts]


def compare_columns(vectors: pa.Table, sources: pa.Table) -> Iterator[tuple[int, int, int]]:
    """The divergence of every ordered pair of sources over a part of the vocabulary.

    ``vectors`` has one row for all terms with the same ``counts`` (a list of source and n; absent ones are
    0) and their number ``alike``. ``sources`` gives each ``source`` with its ``total`` and the
    ``terms`` of the whole vocabulary. Yields positions in ``sources`` and the sum.
    """
    counts = vectors["counts"].combine_chunks()
    row = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy(zero_copy_only=False))
    entries = counts.flatten()
    of = pc.index_in(entries.field("source"), sources["source"].combine_chunks()).to_numpy(zero_copy_only=False)
    n = entries.field("n").to_numpy(zero_copy_only=False)
    by_source = np.argsort(of, kind="stable")
    cuts = np.searchsorted(of[by_source], np.arange(len(sources) + 1))
    parts = [by_source[a:b] for a, b in zip(cuts, cuts[1:])]

    def column(part: np.ndarray) -> np.ndarray:
        full = np.zeros(len(counts), "int64")
        full[row[part]] = n[part]
        return full

    # Sorted by the sources with the most terms: their columns get the longest runs, and the others follow suit.
    fullest = sorted(parts, key=len)[-16:]
    order = np.lexsort([column(p) for p in fullest]) if len(counts) else np.zeros(0, "int64")
    ends = np.r_[0, np.cumsum(vectors["alike"].to_numpy()[order])]
    runs = []
    for part, total, terms in zip(parts, sources["total"].to_pylist(), sources["terms"].to_pylist()):
        starts, values = _runs(column(part)[order])
        runs.append((starts, np.array([1 + BILLION * (v + 1) // (total + terms) for v in values.tolist()], "int64")))
    for a, (starts_a, share_a) in enumerate(runs):
        for b, (starts_b, share_b) in enumerate(runs[:a]):
            starts = np.union1d(starts_a, starts_b)
            alike = np.diff(ends[np.r_[starts, len(order)]])
            p = share_a[np.searchsorted(starts_a, starts, "right") - 1]
            q = share_b[np.searchsorted(starts_b, starts, "right") - 1]
            square = (p - q) ** 2
            yield a, b, int((square // q * alike).sum())
            yield b, a, int((square // p * alike).sum())


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Divergences between the sources of each language, and the terms that mark a source.

    The vocabulary of a language are the terms in at least ``least_docs`` of its documents. With the
    shares p and q of a term, it adds (p - q)² / q, rounded down. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank`` (largest value first, then by item):

    - part ``pair``: ``item`` is another source of the language (q), ``value`` the sum over the vocabulary;
    - part ``term``: ``item`` is a term that the source uses more than its language as a whole (q); the
      ``top`` ones of each source.

    Null languages, sources and texts count as empty. A source without any term is compared like the
    others; a language without a vocabulary has divergences of 0. An empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    words = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    words = materialize(words.where(F.col("docs") >= least_docs).drop("docs"))
    # Terms with the same counts everywhere are alike in every comparison; most rare terms are.
    vectors = materialize(words.groupBy("lang", "counts").agg(F.count("*").alias("alike"), F.sum("lang_n").alias("lang_n")))

    langs = vectors.groupBy("lang").agg(F.sum("alike").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = vectors.select("lang", "alike", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum(F.col("c.n") * F.col("alike")).alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.na.fill(0))

    entries = vectors.agg(F.sum(F.size("counts"))).first()[0] or 0
    chunks = 1 + entries // ENTRIES_A_CHUNK
    left = vectors.select("lang", F.pmod(F.xxhash64("counts"), F.lit(chunks).cast("long")).alias("chunk"), "counts", "alike")
    right = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"), "source", "total", "terms")

    def compare(vectors: pa.Table, sources: pa.Table) -> pa.Table:
        found = np.array(list(compare_columns(vectors, sources)), "int64").reshape(-1, 3)
        name = lambda at: sources["source"].take(pa.array(found[:, at]))
        return pa.table({"lang": pa.repeat(sources["lang"][0], len(found)), "source": name(0), "item": name(1), "value": found[:, 2]})

    compared = left.groupBy("lang", "chunk").cogroup(right.groupBy("lang", "chunk")).applyInArrow(
        compare, "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    first = [F.col("value").desc(), F.col("item")]
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*first)))

    few = groups.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    used = words.select("lang", F.col("term").alias("item"), "lang_n", F.explode("counts").alias("c")).select("lang", "item", "lang_n", "c.*")
    used = used.join(F.broadcast(groups) if few else groups, ["lang", "source"]).select(
        "lang", "source", "item", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
    more = F.col("p") - F.col("q")
    marks = used.where("p > q").select("lang", "source", "item", F.call_function("div", more * more, F.col("q")).alias("value"))
    marks = top_k_per_group(marks, ["lang", "source"], first, top)
    part = lambda rows, name: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").unionByName(part(marks, "term"))
