"""Alignment of the tokens that two tokenizers make of the same texts.

Both sides' tokens tile the same bytes. An as-of join, keyed by document, finds for each token's start the token of
the other side that covers it; both directions together give all pairs of tokens that overlap.
Where tokens of both sides end at the same byte, the text is cut into groups that stand for
each other as a whole.

How often two token ids overlap in the whole corpus tells good matches from chance ones. These counts
have no bound, so only the most frequent ones are broadcast, a fixed number at most. The others are
joined by a shuffle in which no pair of ids can have a large share of the rows, since it is rare.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.pretokens import default_vocabulary
from clickwell.llm.token_files import library_table
from clickwell.llm.workers import only_model
from clickwell.session import materialize, scratch_path

SLICE_BYTES = 1 << 20
FREQUENT = 1 << 19
HELD_PAIRS = 1 << 21


def default_pieces() -> str:
    """Path of the piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class TokenPair:
    """A byte-level vocabulary (A) and a piece model (B) with the bytes of all their tokens."""

    def __init__(self, vocabulary: str, pieces: bytes):
        self.table = library_table(vocabulary, 200_000)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        found = self.table.vocab.token_bytes
        self.bytes_a = [found.get(i, b"") for i in range(max(found) + 1)]
        self.bytes_b = []
        for i in range(self.pieces.vocab_size()):
            piece = self.pieces.id_to_piece(i)
            self.bytes_b.append(bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode())
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side], "int64") for side in (self.bytes_a, self.bytes_b))
        # Each id as text with what follows it: within a group, and at the end of the group's side.
        self.names_a, self.names_b = (np.array([f"{i}{c}" for c in ends for i in range(len(side))], object)
                                      for side, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")))
        # An overlapping pair of ids as one number, in 32 bits if the vocabularies allow.
        self.code = np.dtype("<u4" if len(self.bytes_a) * len(self.bytes_b) < 1 << 32 else "<u8")

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none for an empty text and where the tokens of a side don't spell the text."""
        a = [np.frombuffer(self.table(" " + t), "<u4") if t else np.zeros(0, "<u4") for t in texts]
        b = [np.array(ids, "<u4") for ids in self.pieces.encode(texts, num_threads=1)]
        for i, t in enumerate(texts):
            spelled = (" " + t).encode() if t else None
            if any(b"".join(map(names.__getitem__, ids.tolist())) != spelled for names, ids in ((self.bytes_a, a[i]), (self.bytes_b, b[i]))):
                a[i] = b[i] = np.zeros(0, "<u4")
        return a, b


def _covering(starts: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the position of the other side's token that covers its first byte."""
    return pd.merge_asof(starts, others.assign(at=np.arange(len(others))), on="start", by="doc")["at"].to_numpy()


def _lists(items: pa.Array, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(items)), pa.int32()), items)


def align_slice(own: TokenPair, texts: list[str]) -> list[pa.Array]:
    """The columns that ``align_tokens`` adds, for a few texts."""
    sides = own.encode(texts)
    counts = [np.array([len(ids) for ids in side]) for side in sides]
    ids_a, ids_b = (np.concatenate(side).astype("int64") for side in sides)
    tokens = []
    for ids, sizes, n in zip((ids_a, ids_b), (own.sizes_a, own.sizes_b), counts):
        size = sizes[ids]
        tokens.append(pd.DataFrame({"doc": np.repeat(np.arange(len(texts)), n), "start": np.cumsum(size) - size}))
    over_a, over_b = _covering(tokens[0], tokens[1]), _covering(tokens[1], tokens[0])
    start_a, start_b = (t["start"].to_numpy() for t in tokens)
    # Both sides begin a token where both ended one: a group starts here.
    first_a, first_b = start_b[over_a] == start_a, start_a[over_b] == start_b
    n_groups = np.bincount(tokens[0]["doc"].to_numpy()[first_a], minlength=len(texts))
    # A's tokens of a group follow B's of all earlier groups, and B's follow A's of the same group.
    text = np.empty(len(ids_a) + len(ids_b), object)
    last_a, last_b = np.append(first_a[1:], True)[:len(ids_a)], np.append(first_b[1:], True)[:len(ids_b)]
    text[np.arange(len(ids_a)) + np.flatnonzero(first_b)[np.cumsum(first_a) - 1]] = own.names_a[ids_a + last_a * len(own.bytes_a)]
    text[np.arange(len(ids_b)) + np.append(np.flatnonzero(first_a), len(ids_a))[np.cumsum(first_b)]] = own.names_b[ids_b + last_b * len(own.bytes_b)]
    cuts = np.cumsum([0, *(counts[0] + counts[1])]).tolist()
    groups = ["".join(text[a:b].tolist())[:-1] for a, b in zip(cuts, cuts[1:])]

    # Overlaps found from A's starts, and from those of B's starts that are not A's as well.
    inside = ~first_b
    doc = np.concatenate([tokens[0]["doc"].to_numpy(), tokens[1]["doc"].to_numpy()[inside]])
    code = np.concatenate([ids_a * len(own.bytes_b) + ids_b[over_a], (ids_a[over_b] * len(own.bytes_b) + ids_b)[inside]])
    links = np.bincount(doc, minlength=len(texts))
    code = code[np.argsort(doc, kind="stable")].astype(own.code)
    ends = np.append(0, np.cumsum(links)) * own.code.itemsize
    binary = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype("int32")), pa.py_buffer(code)])
    return [*(pa.array(n, pa.int64()) for n in (*counts, n_groups, links)), pa.array(groups, pa.string()), binary]


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices with about ``SLICE_BYTES`` in the column, one row at least, and the column's values."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        place = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype("int64")) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)] if len(place) else []
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a), values.slice(a, b - a).to_pylist()


def align_tokens(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None, text: str = "text") -> DataFrame:
    """Adds the aligned tokens of every text, with a space before it, under two tokenizers.

    ``vocabulary`` is a byte-level BPE file (A), ``pieces`` a SentencePiece model (B); strings of special
    tokens are plain text to both. New columns, which replace existing ones of these names:

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: numbers of tokens, groups and overlapping pairs of tokens;
    - ``groups``: the ids of all groups, such as ``1,2|3;4|5,6`` for 1 and 2 against 3, then 4 against 5 and 6;
    - ``links``: the overlapping pairs of ids, for ``weigh_links``.

    A null or empty text has no tokens; neither has one that a tokenizer changes, so that its tokens don't
    spell it. Both files are read by the caller, and their content travels to the executors.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as a, open(pieces or default_pieces(), "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    added = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    added += [T.StructField("groups", T.StringType()), T.StructField("links", T.BinaryType())]
    docs = docs.drop(*(f.name for f in added))
    schema = T.StructType([*docs.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = only_model(TokenPair, *files.value)
        for part, texts in _slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, *align_slice(own, [t or "" for t in texts])], names=schema.names)

    return docs.mapInArrow(run, schema)


def _link_counts(stored: DataFrame, code: str) -> DataFrame:
    """How many links of the corpus hold each pair of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n = np.zeros(0, "int64"), np.zeros(0, "int64")

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"pair": pair, "n": n})

        for _, links in _slices(batches, "links"):
            new, times = np.unique(np.frombuffer(b"".join(links), code), return_counts=True)
            both = np.concatenate([pair, new.astype("int64")])
            pair, at = np.unique(both, return_inverse=True)
            total = np.zeros(len(pair), "int64")
            np.add.at(total, at, np.concatenate([n, times]))
            n = total
            if len(pair) > HELD_PAIRS:
                yield rows()
                pair, n = pair[:0], n[:0]
        yield rows()

    return stored.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame, vocabulary: str | None = None, pieces: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Replaces ``links`` of ``align_tokens`` by what the corpus-wide counts of its pairs of ids say.

    ``count_sum`` is the sum of the counts over a document's links; ``n_best`` is how many of its links
    are the most frequent one of their B id in the corpus, ties included. Both are 0 for a document
    without tokens. Rows are stored once, so drop columns such as the text and the groups before.
    At most ``frequent`` counts are broadcast.
    """
    spark = aligned.sparkSession
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as a, open(pieces or default_pieces(), "rb") as b:
        pair = TokenPair(a.read(), b.read())
    code, n_b = pair.code.str, len(pair.bytes_b)
    kept = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    path = scratch_path(spark, "aligned_tokens", fresh=True)
    packed = aligned.select(F.struct(*kept).alias("row"), "links", F.monotonically_increasing_id().alias("place"))
    packed.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    counts = materialize(_link_counts(stored, code))
    best = counts.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("n").alias("most"))  # as many rows as B has tokens at most
    counts = counts.join(F.broadcast(best), F.col("pair") % n_b == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    # The smallest power of two that few enough counts reach.
    sizes = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    least = next(1 << bits for bits in range(65) if sum(r["count"] for r in sizes if r.bits > bits) <= frequent)
    table = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])
    schema = T.StructType([f for f in stored.schema.fields if f.name != "links"]).add("count_sum", "long").add("n_best", "long").add(
        "rare", T.ArrayType(T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch, links in _slices(batches, "links"):
            codes = np.frombuffer(b"".join(links), code).astype("int64")
            at = np.searchsorted(pairs, codes)
            found = np.append(pairs, -1)[at] == codes
            ends = np.cumsum([0, *(len(x) // np.dtype(code).itemsize for x in links)])
            sums = [np.diff(np.append(0, np.cumsum(np.where(found, np.append(v, 0)[at], 0)))[ends]) for v in (n, best.astype("int64"))]
            rare = _lists(pa.array(codes[~found]), np.append(0, np.cumsum(~found))[ends[:-1]])
            others = [batch.column(i) for i, f in enumerate(batch.schema) if f.name != "links"]
            yield pa.RecordBatch.from_arrays([*others, *map(pa.array, sums), rare], names=schema.names)

    weighed = stored.mapInArrow(run, schema)
    if least > 1:
        weighed = materialize(weighed)
        rare = weighed.select("place", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least), "pair")
        rare = rare.groupBy("place").agg(F.sum("n").alias("more"), F.count_if("best").alias("more_best"))
        weighed = weighed.join(rare, "place", "left").withColumns({
            "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0))})
    return weighed.select("row.*", "n_best", "count_sum")
