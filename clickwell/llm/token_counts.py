"""Token counts by byte-pair merging with a heap and a linked list.

A piece starts as its bytes in a linked list. A heap gives the lowest-rank adjacent pair
(the leftmost of equals); merging it replaces two neighbours by one and may create two new
pairs. The number of tokens is the number of bytes less the number of merges, so no ids
are written down.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickwell.llm.pretokens import PieceTable, Vocabulary, default_vocabulary, text_slices
from clickwell.llm.workers import only_model


class MergeCounter:
    """Counts the tokens of a piece of text."""

    def __init__(self, vocab: Vocabulary):
        self.merges, self.byte_ids = vocab.merges, vocab.byte_ids

    def __call__(self, piece: str) -> int:
        symbol = [self.byte_ids[b] for b in piece.encode()]
        end = n = len(symbol)
        merges = self.merges.get
        heap = [(found[0], i, pair, found[1]) for i, pair in enumerate(zip(symbol, symbol[1:])) if (found := merges(pair))]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            _, at, pair, merged = heapq.heappop(heap)
            right = after[at]
            if right == end or (symbol[at], symbol[right]) != pair:
                continue  # one of the two has been merged meanwhile
            symbol[at], symbol[right] = merged, -1
            after[at] = beyond = after[right]
            n -= 1
            if beyond != end:
                before[beyond] = at
                if found := merges((merged, symbol[beyond])):
                    heapq.heappush(heap, (found[0], at, (merged, symbol[beyond]), found[1]))
            if (left := before[at]) >= 0 and (found := merges((symbol[left], merged))):
                heapq.heappush(heap, (found[0], left, (symbol[left], merged), found[1]))
        return n


def piece_counts(content: str) -> PieceTable:
    """Counts of a vocabulary's pieces."""
    vocab = Vocabulary(content)
    return PieceTable(vocab, MergeCounter(vocab), sum)


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = 1024, text: str = "text") -> DataFrame:
    """Adds ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null or empty text counts 0 bytes and 0 tokens. A special string inside a text is one
    token. Columns of these names and the text are dropped; all other columns and all rows stay.
    """
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    kept = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("over_limit", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = only_model(piece_counts, content.value)
        for part, texts in text_slices(batches, text):
            counts = [sum(table(t) if i is None else 1 for t, i in table.vocab.around_special(x)) for x in texts]
            columns = [part.column(part.schema.get_field_index(f.name)) for f in kept]
            columns += [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.int64()),
                        pa.array([n > limit for n in counts], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
