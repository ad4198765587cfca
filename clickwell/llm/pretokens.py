"""Byte-level BPE vocabularies and the splitting of texts into separately encoded pieces.

Byte-level BPE never merges across the pieces that its split pattern cuts, so the
encoding of a text is the concatenation of its pieces' encodings. A word of running
text is cut off right before its leading space, whatever surrounds it. ``PieceTable``
uses that: it remembers the encoding of every space-separated chunk in a table of
bounded size, and the encoder proper only runs for chunks not seen lately.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Letters and digits below this one are classed alike in every Unicode version since 2010;
#: chunks with later characters are split by the tokenizers library, which has its own tables.
LATER_UNICODE = "՘"


def default_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file: bytes that are
    printable in Latin-1 stand for themselves, the others take the characters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special strings of a byte-level BPE file.

    ``token_bytes[id]`` is a token's text in bytes, ``byte_ids[b]`` the token of a single
    byte, and ``merges[(left, right)] = (rank, merged)`` the merge rules by token id.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        if spec.get("normalizer") or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("expected a byte-level BPE vocabulary without a normalizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that absorb neighbouring characters are not supported")
        self.content = content
        of_char = byte_characters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(of_char[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [vocab[c] for c, _ in sorted(of_char.items(), key=lambda x: x[1])]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
        self._special_split = regex.compile("|".join(f"({regex.escape(s)})" for s in sorted(self.special, key=len, reverse=True)))

    @functools.cached_property
    def byte_characters(self) -> list[str]:
        """The character that stands for each byte."""
        return [c for c, _ in sorted(byte_characters().items(), key=lambda x: x[1])]

    @functools.cached_property
    def library(self):
        """The tokenizers library's own encoder for this vocabulary."""
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self, text: str) -> list[str]:
        """The separately encoded pieces of ``text``, in order."""
        if text.isascii() or max(text) < LATER_UNICODE:
            return SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def around_special(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Stretches of ordinary text with None, and special strings with their id."""
        if not any(s in text for s in self.special):
            yield text, None
            return
        at = 0
        for m in self._special_split.finditer(text):
            if m.start() > at:
                yield text[at:m.start()], None
            yield m[0], self.special[m[0]]
            at = m.end()
        if at < len(text):
            yield text[at:], None


class _Irregular(Exception):
    """A chunk whose leading space belongs to a longer run of white space."""


class _Recent(dict):
    """A table that computes missing values and holds the ``limit`` to ``2 * limit`` latest ones."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceTable:
    """Applies ``encode(piece)`` to every piece of a text and returns the results in a few parts.

    The results are combined by ``join``, such as ``b"".join`` or ``sum``.
    """

    def __init__(self, vocab: Vocabulary, encode: Callable[[str], object], join: Callable, limit: int = 600_000):
        self.vocab, self.encode, self.join = vocab, encode, join
        self.piece = _Recent(encode, limit)
        self.chunk = _Recent(self._chunk, limit)

    def _whole(self, text: str):
        return self.join(map(self.piece.__getitem__, self.vocab.pieces(text)))

    def _chunk(self, word: str):
        if not word or word[0].isspace():
            raise _Irregular
        if word.isascii() or max(word) < LATER_UNICODE:  # most words need no pattern to split them
            if word.isalpha():
                return self.encode(" " + word)  # remembered as a chunk, so not as a piece as well
            if word[-1] in ",." and word[:-1].isalpha():
                return self.join((self.chunk[word[:-1]], self.piece[word[-1]]))
        return self._whole(" " + word)

    def __call__(self, text: str):
        """The combined results over one stretch of text without special strings."""
        first, *rest = text.split(" ")
        try:
            return self.join([self._whole(first), *map(self.chunk.__getitem__, rest)])
        except _Irregular:
            return self._whole(text)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, rows: int = 256) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Small slices of Arrow batches with their texts; a null text counts as empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, [t or "" for t in part.column(part.schema.get_field_index(column)).to_pylist()]
