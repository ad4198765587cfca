"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece has exactly one last token in its BPE encoding: the token that
ends there, is what BPE makes of its own bytes, and is compatible with the last token of
the prefix before it. An automaton over the vocabulary's suffix links names all tokens
that end at each position, the compatibility test picks the one, and following the back
pointers from the end gives the ids. The work grows with the length of the piece, also
for pieces of many thousand bytes without a break.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.pretokens import PieceTable, Vocabulary, default_vocabulary, text_slices
from clickwell.llm.workers import only_model

NEVER = 1 << 40


class PrefixEncoder:
    """Encodes pieces of text by the last token of each of their prefixes."""

    def __init__(self, vocab: Vocabulary):
        self.merges = vocab.merges
        # How each token came about: the rank of its merge and the two parts; single bytes have rank -1.
        self.made = {i: (-1, i, i) for i in vocab.byte_ids}
        self.made |= {merged: (rank, *pair) for pair, (rank, merged) in vocab.merges.items()}
        self.compatible = functools.lru_cache(maxsize=200_000)(self._compatible)
        self.automaton = ahocorasick.Automaton()
        for token, (rank, left, right) in self.made.items():
            if rank < 0 or self._compatible(left, right, rank):
                text = vocab.token_bytes[token]
                self.automaton.add_word(text.decode("latin-1"), (token, len(text)))
        self.automaton.make_automaton()

    def _compatible(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether BPE keeps a boundary between two tokens (up to the merge of rank ``before``).

        Undoes the merges of both tokens from the latest to the earliest. The parts that
        touch the boundary at each moment must not have a merge of their own that comes
        sooner than the merge that replaces one of them. Of equal merges the left one is first.
        """
        while True:
            across = self.merges.get((left, right))
            if across and across[0] < before:
                return False
            a, b = self.made[left], self.made[right]
            if a[0] < 0 and b[0] < 0:
                return True
            if a[0] > b[0]:
                before, left = a[0], a[2]
            else:
                before, right = b[0] + 1, b[1]

    def __call__(self, piece: str) -> bytes:
        """Token ids of ``piece`` as little-endian unsigned 32-bit integers."""
        data = piece.encode().decode("latin-1")
        last: list[tuple[int, int]] = [(-1, 0)] * (len(data) + 1)
        for end, (token, size) in self.automaton.iter(data):
            start = end + 1 - size
            if last[end + 1][0] < 0 and (not start or self.compatible(last[start][0], token)):
                last[end + 1] = (token, start)
        ids, at = [], len(data)
        while at:
            token, at = last[at]
            ids.append(token)
        return struct.pack(f"<{len(ids)}I", *reversed(ids))


class Codec:
    """Encodes whole texts to ids and decodes ids to text, special strings included."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.table = PieceTable(vocab, PrefixEncoder(vocab), b"".join, limit=200_000)
        size = max(vocab.token_bytes) + 1
        self.bytes_of = [vocab.token_bytes.get(i, b"") for i in range(size)]

    def encode(self, text: str) -> bytes:
        return b"".join(self.table(t) if i is None else struct.pack("<I", i) for t, i in self.vocab.around_special(text))

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def codec(content: str) -> Codec:
    """The codec of a vocabulary file's content."""
    return Codec(Vocabulary(content))


def encode_and_decode(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """Adds ``ids`` (binary: little-endian unsigned 32-bit token ids) and ``decoded`` (string).

    A null or empty text has no ids and decodes to the empty string. Columns of these two
    names are replaced; all other columns and all rows stay. ``path`` is a vocabulary file
    readable by the caller; its content travels to the executors.
    """
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("ids", "decoded")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = only_model(codec, content.value)
        for part, texts in text_slices(batches, text):
            ids = [own.encode(t) for t in texts]
            columns = [*part.columns, pa.array(ids, pa.binary()), pa.array([own.decode(i) for i in ids], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def encoding_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the decoded text, and ``more`` columns."""
    return encoded.select(
        "doc_id", *more,
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
