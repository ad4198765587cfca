"""Chat formatting: a declarative template, a state machine over roles, and loss flags.

A conversation becomes a row of text segments. Each turn gives an opening mark with the
role, the turn's text, and a closing mark; only the texts of the trained roles count in
the loss. Control strings inside a text or a role are escaped by one more backslash after
their first character, so that the formatted text can be read back without doubt.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles may follow each other, and which are trained on.

    ``order`` maps a state (the last role, or ``start``) to the roles that may come next;
    ``final`` holds the roles that may end a conversation. ``controls`` are further strings
    that tokenizers treat as commands and that texts must not smuggle in.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    order: tuple = (("start", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)))
    final: tuple = ("assistant",)
    trained: tuple = ("assistant",)
    controls: tuple = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    @functools.cached_property
    def _slots(self) -> str:
        marks = (self.turn, self.text, self.end, *self.controls)
        return "|".join(rf"(?<={re.escape(m[0])})\\*(?={re.escape(m[1:])})" for m in marks)

    @functools.cached_property
    def _slot(self) -> re.Pattern:
        return re.compile(self._slots)

    def escape(self, text: str) -> str:
        return self._slot.sub(lambda m: "\\" + m[0], text)

    def unescape(self, text: str) -> str:
        return self._slot.sub(lambda m: m[0][1:], text)

    def next_state(self, state: str | None, role: str) -> str | None:
        """The state after a turn of ``role``; None once a turn was out of order."""
        return role if role in dict(self.order).get(state, ()) else None


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of all conversations: conv_id, turn_no, part (0 mark, 1 text, 2 mark), text, loss, in_order.

    Turns are taken by ``turn``, equal ones by role and text; repeated rows are repeated turns.
    A null text or role counts as empty, a null conv_id is a conversation of its own. ``in_order``
    says whether the roles so far follow the template; turns out of order are formatted all the
    same, for the caller to keep or drop. The rows of a conversation lie together, in order, in one
    partition, and pass through it a batch at a time, however long the conversation is.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, state = object(), 0, "start"
        for batch in batches:
            out: list[tuple] = []
            for conv, who, said in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3))):
                if conv != current:
                    current, number, state = conv, 0, "start"
                state = template.next_state(state, who)
                in_order = state is not None
                out += [(conv, number, 0, template.turn + template.escape(who) + template.text, False, in_order),
                        (conv, number, 1, template.escape(said), who in template.trained, in_order),
                        (conv, number, 2, template.end, False, in_order)]
                number += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i not in (0, 3) else pa.array(c, (pa.int64(), 0, 0, pa.string())[i])
                                                  for i, c in enumerate(zip(*out))],
                                                 names=["conv_id", "turn_no", "part", "text", "loss", "in_order"])

    return rows.mapInArrow(run, "conv_id long, turn_no long, part long, text string, loss boolean, in_order boolean")


class _Reader:
    """Reads one conversation's formatted text back, turn by turn."""

    def __init__(self, conv: int | None, template: ChatTemplate):
        self.conv, self.template = conv, template
        self.open, self.turns, self.chars, self.loss_chars = "", 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()
        self.state: str | None = "start"

    def add(self, text: str, loss: bool) -> None:
        t = self.template
        self.chars += len(text)
        if loss:
            plain = t.unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        self.open += text
        if text.endswith(t.end):
            role, said = self.open.removeprefix(t.turn).removesuffix(t.end).split(t.text)
            role = t.unescape(role)
            self.said.update(f"{role}\n{t.unescape(said)}\n".encode())
            self.state, self.turns, self.open = t.next_state(self.state, role), self.turns + 1, ""

    def row(self) -> tuple:
        return (self.conv, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.state in self.template.final)


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, read from the segments of ``format_conversations``: the number and a digest of
    its turns, length and digest of the text under the loss flags, the length of the formatted text,
    and whether its roles follow the template from the first to the last turn (``valid``)."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv, number, part, text, loss in zip(*(batch.column(c).to_pylist() for c in range(5))):
                if not number and not part:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(conv, template)
                reader.add(text, loss)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
        if reader:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(reader.row(), types)], names=names)

    return segments.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long, valid boolean")
