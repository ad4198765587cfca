"""Removal of lines that many documents share.

Boilerplate such as licence lines or navigation bars stays in one document and goes from
all others. Two Bloom filters find the candidates without moving the lines: the first holds
the fingerprints seen once, the second those seen again. Every task fills its own pair, the
pairs are merged block by block, and only lines that the second filter knows are shuffled,
to count their documents exactly and to choose the one that keeps the line. A fuller filter
lets more lines through to that count; it never changes the result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.pretokens import text_slices

WHITE = " \t\n\v\f\r"
KEY_BYTES = 16
BLOCK = 1 << 18  # bytes of a filter that are merged together


def line_key(line: str, least: int) -> bytes | None:
    """Fingerprint of a line without white space at its ends and with A-Z in lower case;
    None for lines of fewer than ``least`` characters."""
    line = line.strip(WHITE)
    if len(line) < least:
        return None
    return hashlib.blake2b(line.encode().lower(), digest_size=KEY_BYTES).digest()  # bytes.lower knows A-Z only


def document_keys(text: str, least: int) -> set[bytes]:
    return {k for line in text.split("\n") if (k := line_key(line, least))}


def places_of(keys: bytes, bits: int) -> np.ndarray:
    """Two bit numbers for each fingerprint, as a row each."""
    return np.frombuffer(keys, "<u8").reshape(-1, 2).T & np.uint64(bits - 1)


class BloomPair:
    """Bit arrays of the fingerprints seen once and of those seen again."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.again = np.zeros(bits // 8, "u1"), np.zeros(bits // 8, "u1")

    @staticmethod
    def _set(bits: np.ndarray, places: np.ndarray) -> None:
        np.bitwise_or.at(bits, (places >> np.uint64(3)).ravel(), (1 << (places & np.uint64(7))).astype("u1").ravel())

    @staticmethod
    def known(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether both bits of each fingerprint are set."""
        return ((bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype("u1")) & 1).all(axis=0)

    def add(self, documents: list[set[bytes]]) -> None:
        """Takes in the fingerprints of some documents, each document's without repeats."""
        new: set[bytes] = set()
        repeated: set[bytes] = set()
        for keys in documents:
            repeated |= new & keys
            new |= keys
        places = places_of(b"".join(new), self.bits)
        self._set(self.again, places[:, self.known(self.once, places)])
        self._set(self.again, places_of(b"".join(repeated), self.bits))
        self._set(self.once, places)


def repeated_filter(docs: DataFrame, text: str, least: int, bits: int) -> np.ndarray:
    """The filter of lines that two documents or more seem to hold; ``bits / 8`` bytes whatever the input."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = None
        for _, texts in text_slices(batches, text):
            pair = pair or BloomPair(bits)
            pair.add([document_keys(t, least) for t in texts])
        for at in range(0, bits // 8 if pair else 0, BLOCK):
            parts = [zlib.compress(side[at:at + BLOCK].tobytes(), 1) for side in (pair.once, pair.again)]
            yield pa.RecordBatch.from_pydict({"at": [at], "once": [parts[0]], "again": [parts[1]]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for at, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                once, again = (np.frombuffer(zlib.decompress(p), "u1") for p in packed)
                if at in blocks:  # a fingerprint in both parts is repeated, too
                    own = blocks[at]
                    blocks[at] = [own[0] | once, own[1] | again | (own[0] & once)]
                else:
                    blocks[at] = [once, again]
        for at, (_, again) in blocks.items():
            yield pa.RecordBatch.from_pydict({"at": [at], "again": [zlib.compress(again.tobytes(), 1)]})

    filled = docs.select(text).mapInArrow(fill, "at long, once binary, again binary")
    whole = np.zeros(bits // 8, "u1")
    for row in filled.repartition("at").mapInArrow(merge, "at long, again binary").collect():
        block = np.frombuffer(zlib.decompress(row.again), "u1")
        whole[row.at:row.at + len(block)] = block
    return whole


def drop_shared_lines(docs: DataFrame, least: int = 40, documents: int = 5, bits: int = 1 << 27,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Takes lines out of all documents but one: the one with the largest ``key`` that holds them.

    Lines are compared without white space at their ends and regardless of the case of A-Z.
    Lines of fewer than ``least`` characters, or found in fewer than ``documents`` documents,
    stay. Returns all rows and columns with the remaining lines in ``text``, and adds ``n_lines``
    (before) and ``n_dropped``, replacing columns of these names. A null text counts as one empty
    line and becomes an empty text; rows without a key keep their lines and count for no one's;
    rows with equal keys are one document. ``bits`` (a power of two) sizes the filters: eight or
    more for each line that is long enough keep the shuffle small.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    known = spark.sparkContext.broadcast(repeated_filter(texts, "text", least, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in text_slices(batches, "text"):
            keys = [document_keys(t, least) for t in found]
            flat = b"".join(b"".join(k) for k in keys)
            own = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            hit = np.flatnonzero(BloomPair.known(known.value, places_of(flat, bits)))
            if len(hit):
                lines = pa.array([flat[i * KEY_BYTES:(i + 1) * KEY_BYTES] for i in hit.tolist()], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(own[hit])), lines], names=["doc", "line"])

    schema = T.StructType([T.StructField("doc", texts.schema["doc"].dataType), T.StructField("line", T.BinaryType())])
    held = texts.mapInArrow(suspects, schema).distinct()
    shared = held.groupBy("line").agg(F.count("*").alias("n"), F.max("doc").alias("keeper")).where(F.col("n") >= documents)
    dropped = (held.join(shared, "line").where("doc < keeper")
               .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("line").alias("_lines")))
    joined = docs.join(dropped, F.col(key) == F.col("_doc"), "left").drop("_doc")
    names = [f.name for f in docs.schema.fields]
    out = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in text_slices(batches, text):
            lines, kept = [t.split("\n") for t in found], []
            for own, t, gone in zip(lines, found, rows.column(len(names)).to_pylist()):
                if gone:
                    gone = set(gone)
                    stay = [line for line in own if line_key(line, least) not in gone]
                    kept.append(("\n".join(stay), len(own) - len(stay)))
                else:
                    kept.append((t, 0))
            columns = {n: rows.column(i) for i, n in enumerate(names)} | {text: pa.array([t for t, _ in kept], pa.string())}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(map(len, lines), pa.int64()),
                                              pa.array([n for _, n in kept], pa.int64())], names=out.names)

    return joined.mapInArrow(cut, out)
