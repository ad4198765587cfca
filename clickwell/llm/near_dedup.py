"""Near-duplicate documents by ProbMinHash.

A document is a bag of five-word shingles, each weighted by how often it occurs. Each shingle
sends arrivals of a Poisson process whose rate is its weight to the registers of a signature;
a register keeps the shingle of its earliest arrival. Later arrivals stop mattering once all
registers are filled earlier, so most shingles end after one. Two documents agree in a register
with the probability Jaccard similarity of their bags. Signatures that agree in a whole band
make a candidate pair, and candidates are verified on the shingles themselves.

Copies that repeat a passage more often are alike as sets, not by weight. A document that repeats
a shingle therefore has a second signature with all weights 1, and a pair may meet by either one.

Texts with the same words are one node from the start. In every band bucket, first only the
pairs with two pivots are compared; what they join needs no further comparison. A second look at
the buckets that still hold several groups takes the remaining pairs between different groups,
so that no similar pair that shares a band is lost.
"""

from __future__ import annotations

import functools
import hashlib
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.llm.words import word_hashes
from clickwell.session import materialize

WORDS = 5
BANDS, ROWS = 16, 6  # a pair of similarity 0.8 shares a band in 99.2 of 100 cases
REGISTERS = 192  # the first ones make the bands, all of them the sketch that sorts candidates out
ID_BITS = 52
FINE = 1024  # registers for documents that share a band with another one


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, shingle id and weight of the distinct shingles of up to 4,096 documents.

    ``words`` holds the word hashes of all documents, one after the other. A document of fewer
    than five words is a single shingle.
    """
    padded = np.maximum(sizes, WORDS)
    start = np.concatenate([[0], np.cumsum(padded)[:-1]])
    doc = np.repeat(np.arange(len(sizes)), padded)
    place = np.arange(len(doc)) - start[doc]
    flat = np.zeros(len(doc), "u8")
    flat[place < sizes[doc]] = words
    count = max(0, len(flat) - WORDS + 1)
    runs = np.zeros(count, "u8")
    for k in range(WORDS):
        runs = _mix(runs + flat[k:k + count] + np.uint64(1))
    whole = (place <= padded[doc] - WORDS)[:count]
    keys = doc[:count][whole].astype("u8") << np.uint64(ID_BITS) | runs[whole] >> np.uint64(64 - ID_BITS)
    keys, weights = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(ID_BITS)).astype("i8"), keys & np.uint64((1 << ID_BITS) - 1), weights


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, documents: int, registers: int) -> np.ndarray:
    """The winning shingle of each register (column) of each document (row)."""
    earliest = np.full(documents * registers, np.inf)
    winner = np.zeros(documents * registers, "u8")
    time, arrival = np.zeros(len(doc)), 0
    while len(doc):
        arrival += 1
        draw = _mix(shingle * np.uint64(2 * arrival + 1) + np.uint64(arrival))
        time = time - np.log(((draw >> np.uint64(11)).astype("f8") + 1) / (1 << 53)) / weight
        at = doc * registers + (_mix(draw) % np.uint64(registers)).astype("i8")
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        winner[at[won]] = shingle[won]
        stays = time < earliest.reshape(documents, registers).max(axis=1)[doc]
        doc, shingle, weight, time = doc[stays], shingle[stays], weight[stays], time[stays]
    return winner.reshape(documents, registers)


def both_signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, documents: int, registers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures by weight, signatures as plain sets, and which documents repeat a shingle; for all others the two are equal."""
    winner = signatures(doc, shingle, weight, documents, registers)
    repeats = np.zeros(documents, bool)
    repeats[doc[weight > 1]] = True
    own = repeats[doc]
    plain = winner.copy()
    plain[repeats] = signatures((np.cumsum(repeats) - 1)[doc[own]], shingle[own], np.ones(own.sum()), repeats.sum(), registers)
    return winner, plain, repeats


def band_hashes(winner: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    band = np.broadcast_to(np.arange(BANDS, dtype="u8"), (len(winner), BANDS))
    for k in range(ROWS):
        band = _mix(band + winner[:, k:BANDS * ROWS:ROWS] + np.uint64(1))
    return band


def sketches(winner: np.ndarray) -> np.ndarray:
    """Four bits of each register, sixteen registers to a 64-bit number."""
    nibbles = (_mix(winner) & np.uint64(15)).reshape(len(winner), -1, 16)
    return np.bitwise_or.reduce(nibbles << np.arange(0, 64, 4, dtype="u8"), axis=2)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted shingle sets (ids in ascending order, weights).

    The sum over common shingles i of 1 / sum over j of max(a_j / a_i, b_j / b_i); equal to the
    plain Jaccard similarity if all weights of each set are equal.
    """
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    v, w = a[1][i].astype("f8"), b[1][j].astype("f8")
    order = np.argsort(w / v, kind="stable")
    v, w = v[order], w[order]
    ratio = w / v
    upto = np.searchsorted(ratio, ratio, side="right")  # shingles whose weight ratio is no larger
    below = np.concatenate([[0], np.cumsum(v)])[upto]
    above = w.sum() - np.concatenate([[0], np.cumsum(w)])[upto]
    return float((v / (a[1].sum() - v.sum() + below + (b[1].sum() - w.sum() + above) / ratio)).sum())


def similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], similarity: float) -> bool:
    """Whether two bags reach the similarity by their weights or as plain sets."""
    common = len(np.intersect1d(a[0], b[0], assume_unique=True))
    return common >= similarity * (len(a[0]) + len(b[0]) - common) or probability_jaccard(a, b) >= similarity


def _lists(values: np.ndarray, more: np.ndarray, wanted: np.ndarray) -> pa.ListArray:
    """A list for each row: all of its ``values``, then those of ``more`` that are wanted."""
    kept = np.hstack([np.ones(values.shape, bool), np.broadcast_to(wanted, more.shape)])
    ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.hstack([values, more])[kept].view("i8")))


def _sketch_lists(winner: np.ndarray, plain: np.ndarray, repeats: np.ndarray) -> pa.ListArray:
    """The sketch by weight, followed by the one as a plain set if the document repeats a shingle."""
    return _lists(sketches(winner), sketches(plain), repeats[:, None])


def _word_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of a column of arrays, and the length of each array."""
    return column.flatten().to_numpy().view("u8"), column.value_lengths().to_numpy()


def sketch_documents(docs: DataFrame) -> DataFrame:
    """From ``doc_id``, ``tie`` and ``words`` to a node id (equal for equal words), band hashes and a sketch.

    A document without words has no node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                words, sizes = _word_lists(part.column(2))
                ends = np.cumsum(sizes)
                nodes = [hashlib.blake2b(words[e - n:e].tobytes(), digest_size=16).digest() if n else None for e, n in zip(ends, sizes)]
                signed = both_signatures(*shingle_bags(words, sizes), len(sizes), REGISTERS)
                bands, plain = band_hashes(signed[0]), band_hashes(signed[1])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(nodes, pa.binary()),
                                                  _lists(bands, plain, bands != plain), _sketch_lists(*signed)],
                                                 names=["doc_id", "tie", "node", "bands", "sketch"])

    return docs.mapInArrow(run, "doc_id long, tie long, node binary, bands array<bigint>, sketch array<bigint>")


def refine(words: DataFrame) -> DataFrame:
    """Adds a sketch of more registers (``fine``) to nodes and their word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                signed = both_signatures(*shingle_bags(*_word_lists(part.column(1))), part.num_rows, FINE)
                yield pa.RecordBatch.from_arrays([*part.columns, _sketch_lists(*signed)], names=["node", "words", "fine"])

    return words.select("node", "words").mapInArrow(run, "node binary, words array<bigint>, fine array<bigint>")


def _may_match(a: Column, b: Column, similarity: float, registers: int) -> Column:
    """Whether two sketches, by weight or as plain sets, leave the similarity possible: three standard deviations below it or more."""
    size = registers // 16
    least = similarity - 3 * (similarity * (1 - similarity) / registers) ** 0.5
    ones = F.lit(0x1111111111111111)

    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        return F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 2)).bitwiseAND(ones))

    def close(x: Column | int, y: Column | int) -> Column:
        """Compares the sketches that begin at place x of a and place y of b."""
        if registers == REGISTERS:  # few enough to spell out, which compiles to plain arithmetic
            count = functools.reduce(operator.add, (differing(F.get(a, F.lit(k) + x), F.get(b, F.lit(k) + y)) for k in range(size)))
        else:
            count = F.aggregate(F.zip_with(F.slice(a, F.lit(1) + x, size), F.slice(b, F.lit(1) + y, size), differing), F.lit(0), operator.add)
        return count <= int((1 - least) * registers)

    # A document that repeats no shingle has one sketch for both.
    return close(0, 0) | ((F.size(a) + F.size(b) > 2 * size) & close(F.size(a) - size, F.size(b) - size))


def _perhaps_in(source: DataFrame, wanted: DataFrame, bits: int = 1 << 22) -> DataFrame:
    """Leaves out most rows whose ``tie`` is not wanted, before any of them is shuffled.

    The wanted ties set bits in a table of at most ``bits / 64`` rows, small enough to send
    to every executor whatever the input. An exact join has to follow.
    """
    slot = F.pmod(F.col("tie"), F.lit(bits // 64))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright("tie", 40), F.lit(64)).cast("int"))
    table = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    return source.join(F.broadcast(table), slot == F.col("_slot")).where(F.col("_bits").bitwiseAND(bit) != 0).drop("_slot", "_bits")


def verify(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose bags of shingles are similar enough; ``words`` has the word hashes by node."""
    joined = (pairs.join(words.select(F.col("node").alias("a"), F.col("words").alias("x")), "a")
              .join(words.select(F.col("node").alias("b"), F.col("words").alias("y")), "b").select("a", "b", "x", "y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, bags = batch.slice(at, 512), []
                for c in (2, 3):
                    doc, shingle, weight = shingle_bags(*_word_lists(part.column(c)))
                    cut = np.searchsorted(doc, np.arange(part.num_rows + 1))
                    bags.append([(shingle[i:j], weight[i:j]) for i, j in zip(cut, cut[1:])])
                alike = [similar(x, y, similarity) for x, y in zip(*bags)]
                yield part.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    return joined.mapInArrow(run, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) of the connected component of every node in links (a, b).

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Chains shorten by half or more each time.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        both = edges.unionByName(turned) if larger else edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        out = both.join(least, "u").where("v > u" if larger else "v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        if not larger:
            out = out.unionByName(least.select("u", F.col("m").alias("v")))
        return out.where("u != v").distinct()

    state, before = materialize(links.where("a != b").select(F.col("a").alias("u"), F.col("b").alias("v"))), None
    while True:
        state = materialize(star(star(state, True), False))
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def _groups(docs: DataFrame, similarity: float, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``tie`` (a hash of the text) of all documents: those with words and the ``root`` of their class, and those without."""
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("tie"), word_hashes(F.col(text)).alias("words"))
    sketched = materialize(sketch_documents(source))
    nodes = sketched.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "tie")).alias("at"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    nodes = materialize(nodes)  # one row for each different text
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    pivots = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    members = materialize(placed.join(pivots, "bucket"))  # a row for each bucket of a node, so only ids; bands and sketches stay in nodes

    nodes = materialize(nodes.join(members.select("node").distinct(), "node", "left_semi"))
    involved = nodes.select("node", "at.*")
    words = materialize(refine(_perhaps_in(source, involved).join(
        involved, source.doc_id.eqNullSafe(involved.doc_id) & (source.tie == involved.tie)).select("node", "words").dropDuplicates(["node"])))
    with_pivots = (members.select("node", F.explode(F.array("low", "high")).alias("a")).where("a != node").distinct()
                   .join(nodes.select("node", "sketch"), "node")
                   .join(nodes.select(F.col("node").alias("a"), F.col("sketch").alias("other")), "a")
                   .where(_may_match(F.col("sketch"), F.col("other"), similarity, REGISTERS)))
    roots = components(verify(with_pivots.select("a", F.col("node").alias("b")), words, similarity))

    # What the pivots left apart: pairs of different groups, at least one of them not the first pivot's.
    grouped = (members.join(roots, "node", "left").join(roots.select(F.col("node").alias("low"), F.col("root").alias("main")), "low", "left")
               .select("bucket", "node", F.coalesce("root", "node").alias("root"), F.coalesce("main", "low").alias("main")))
    grouped = materialize(grouped)
    mixed = grouped.where("root != main").select("bucket").distinct()
    apart = grouped.join(mixed, "bucket").join(nodes.select("node", "sketch", "bands").join(words.select("node", "fine"), "node"), "node")
    outside = apart.where("root != main").select("bucket", F.col("node").alias("a"), F.col("root").alias("ra"),
                                                 *(F.col(c).alias(f"a_{c}") for c in ("sketch", "bands", "fine")))
    rest = outside.join(apart, "bucket").where(
        (F.col("ra") != F.col("root")) & ((F.col("root") == F.col("main")) | (F.col("a") < F.col("node")))
        & _may_match(F.col("a_sketch"), F.col("sketch"), similarity, REGISTERS)
        & (F.array_min(F.array_intersect("a_bands", "bands")) == F.col("bucket"))  # once, though they may share several bands
        & _may_match(F.col("a_fine"), F.col("fine"), similarity, FINE))
    more = verify(rest.select("a", F.col("node").alias("b")).distinct(), words, similarity)
    # Links between groups join whole groups, so only the groups go into the second search.
    group = grouped.select("node", "root").distinct()
    between = (more.join(group.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
               .join(group.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
               .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
    joined = components(between).select(F.col("node").alias("root"), F.col("root").alias("joined"))

    known = (sketched.select("doc_id", "tie", "node").where("node is not null").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")).join(joined, "root", "left")
             .select("doc_id", "tie", F.coalesce("joined", "root").alias("root")))
    return known, sketched.where("node is null").select("doc_id", "tie")


def duplicate_classes(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest doc_id of its class.

    A class is a connected component of documents whose bags of five-word shingles have a
    probability Jaccard similarity of ``similarity`` or more, or whose sets of shingles do. A document without words (null, empty
    or punctuation only) is a class of its own. Repeated rows come out as often as they came in.
    """
    known, wordless = _groups(docs, similarity, key, text)
    classes = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return known.join(classes, "root").select("doc_id", "class_id").unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id")))


def one_of_each_class(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest doc_id of every class of near copies, with all its columns.

    Documents are told apart by doc_id and text together. So different texts under one doc_id are
    judged each for itself, and a text without a doc_id stays unless its class has a document with
    one. Rows equal in both are one document.
    """
    known, wordless = _groups(docs, similarity, key, text)
    first = known.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tie")).alias("at")).select("at.doc_id", "at.tie")
    keep = first.unionByName(wordless).select(F.struct("doc_id", "tie").alias("_at"))  # as a struct, a null doc_id equals another
    at = F.struct(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("tie"))
    return docs.withColumn("_at", at).join(keep, "_at", "left_semi").dropDuplicates(["_at"]).select(*docs.columns)
