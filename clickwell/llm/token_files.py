"""Token ids in Arrow files of equal-length sequences.

The ids of all documents, in ascending order of their key, form one long row of tokens,
which each file continues where the one before it ends. A file is an Arrow IPC file of
record batches with three columns:

- ``ids``: fixed-size list of ``length`` token ids (16 bits if the vocabulary allows, else 32);
- ``mask``: fixed-size list of ``length`` booleans, false for the padding after a file's last token;
- ``docs``: the key of each document that starts in the sequence, and where it starts.

Fixed-size lists lie end to end in the file, so sequence *i* is a slice of a memory-mapped
file and nothing is copied or decoded to reach it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.llm.pretokens import PieceTable, Vocabulary, default_vocabulary, text_slices
from clickwell.llm.workers import only_model

SEQUENCES_A_BATCH = 256


def library_table(content: str, limit: int = 600_000) -> PieceTable:
    """Ids (little-endian unsigned 32 bits) as the tokenizers library gives them."""
    vocab = Vocabulary(content)
    tokenize, of_byte = vocab.library.model.tokenize, vocab.byte_characters.__getitem__

    def encode(piece: str) -> bytes:
        ids = [token.id for token in tokenize("".join(map(of_byte, piece.encode())))]
        return struct.pack(f"<{len(ids)}I", *ids)

    return PieceTable(vocab, encode, b"".join, limit)


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, sink, key_type: pa.DataType, length: int, dtype: str):
        self.length, self.dtype = length, np.dtype(dtype)
        self.docs_type = pa.list_(pa.struct([("key", key_type), ("at", pa.int32())]))
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length)), ("docs", self.docs_type)])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.keys: list = []
        self.starts: list[int] = []
        self.held = self.tokens = self.sequences = 0

    def add(self, key, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.starts.append(self.held)
        self.waiting.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        while self.held >= self.length * SEQUENCES_A_BATCH:
            self._write(SEQUENCES_A_BATCH)

    def _write(self, sequences: int) -> None:
        size = sequences * self.length
        flat = np.concatenate(self.waiting)
        ids, rest = flat[:size].astype(self.dtype), flat[size:]
        mask = np.arange(size) < len(ids)
        ids = np.pad(ids, (0, size - len(ids)))
        here = int(np.searchsorted(self.starts, size))
        offsets = np.searchsorted(self.starts[:here], np.arange(sequences + 1) * self.length).astype("int32")
        at = pa.array(np.array(self.starts[:here], "int64") % self.length, pa.int32())
        docs = pa.StructArray.from_arrays([pa.array(self.keys[:here], self.docs_type.value_type[0].type), at], ["key", "at"])
        self.file.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(pa.array(offsets), docs).cast(self.docs_type)], schema=self.schema))
        self.keys, self.starts = self.keys[here:], [s - size for s in self.starts[here:]]
        self.waiting, self.held = [rest], len(rest)
        self.sequences += sequences

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, path: str | None = None, length: int = 2048, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the files below ``folder`` (a URI or path that all executors reach) and lists them.

    Returns one row per file: ``file``, ``first_token`` (tokens in all files before it) and
    ``n_tokens``. A null or empty text is the single token ``end_id``; a null key sorts first;
    rows with equal keys are all written. An empty table gives no files. A task that runs again
    writes the same rows to a new file and then puts it in the place of the old one.
    """
    spark = docs.sparkSession
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())
    tie = F.xxhash64(text)
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), tie.alias("tie"))
    ordered = ordered.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = only_model(library_table, content.value)
        store, base = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, draft = f"{base}/part-{part:06d}.arrow", f"{base}/.draft-{part:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], "<u4")
        dtype = "uint16" if max(table.vocab.token_bytes) < 1 << 16 else "uint32"
        writer = None
        for rows, texts in text_slices(batches, "text"):
            if writer is None:
                store.create_dir(base, recursive=True)
                sink = store.open_output_stream(draft)
                writer = SequenceWriter(sink, pa.int64(), length, dtype)
            for doc, t in zip(rows.column(0).to_pylist(), texts):
                ids = b"".join(table(x) if i is None else np.array([i], "<u4").tobytes() for x, i in table.vocab.around_special(t))
                writer.add(doc, np.concatenate([np.frombuffer(ids, "<u4"), end]))
        if writer is not None:
            writer.close()
            sink.close()
            store.move(draft, name)
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"part-{part:06d}.arrow"], "n_tokens": [writer.tokens]})

    # One small row per file: their running sum places each file in the whole.
    files, first, listed = ordered.mapInArrow(run, "part long, file string, n_tokens long").collect(), 0, []
    for row in sorted(files):
        listed.append((f"{folder}/{row.file}", first, row.n_tokens))
        first += row.n_tokens
    return spark.createDataFrame(listed, "file string, first_token long, n_tokens long")


def open_token_file(uri: str) -> pa.ipc.RecordBatchFileReader:
    """A token file, memory-mapped where it lies on a local disk."""
    store, path = fs.FileSystem.from_uri(uri)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def sequence(reader: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file; the ids are a view of the file itself."""
    batch = reader.get_batch(number // SEQUENCES_A_BATCH)
    ids, mask = (batch.column(c)[number % SEQUENCES_A_BATCH].values for c in (0, 1))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def documents_in(uri: str, first_token: int) -> Iterator[tuple[int | None, int, int, int]]:
    """Key, start, number of tokens and CRC-32 of each document of a file, read batch by batch."""
    reader = open_token_file(uri)
    key, start, size, crc, open_doc = None, first_token, 0, 0, False
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        ids, docs = batch.column(0).flatten().to_numpy(), batch.column(2)
        ids = ids[:batch.column(1).flatten().true_count].astype("<u4")
        length = batch.schema.field(0).type.list_size
        row = np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy(zero_copy_only=False))
        cuts = row * length + docs.flatten().field(1).to_numpy(zero_copy_only=False)
        keys = docs.flatten().field(0).to_pylist()
        for at, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ids)])):
            crc, size = zlib.crc32(ids[a:b], crc), size + int(b - a)
            if at < len(keys):
                if open_doc:
                    yield key, start, size, crc
                    start += size
                key, size, crc, open_doc = keys[at], 0, 0, True
    if open_doc:
        yield key, start, size, crc


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the files that ``write_token_files`` lists: doc_id, start, n_tokens, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = list(documents_in(uri, first))
                for at in range(0, len(found), 10_000):
                    columns = zip(*found[at:at + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "first_token").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
