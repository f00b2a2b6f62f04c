"""Format conversations as training text, with a loss flag for every segment.

A template states how the turns of each role are marked and which are learned.  A finite-state machine over the
roles walks through the turns in order, checks that each may follow the last, and emits the segments of the turn:
marker, text, end.  Control strings inside texts are escaped with a backslash, which
``read_back`` takes away again.

Turns stream through the machine in order, so memory does not grow with a conversation's length.  A single text is searched and
unescaped by string operations that need about three bytes a character, or 25 where it is full of backslashes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.words import slices


def _unescaped(formatted: str, mark: str, at: int) -> int:
    """Where ``mark`` stands next, from ``at`` on, without a backslash that escapes it."""
    for found in re.compile(r"\\.|" + re.escape(mark), re.DOTALL).finditer(formatted, at):
        if found[0] == mark:
            return found.start()
    raise ValueError(f"no {mark!r} after character {at}")


@dataclass(frozen=True)
class Template:
    """How turns are written: ``### Role: text</turn>`` and a line break."""

    open: str = "### "
    after_role: str = ": "
    close: str = "</turn>"
    gap: str = "\n"
    names: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role; "" is the start.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: str, *more: str) -> str:
        """``text`` with a backslash before every backslash and control string."""
        escaped = {c: "\\" + c for c in ("\\", self.open.strip(), self.close, *more)}
        return re.sub("|".join(map(re.escape, escaped)), lambda m: escaped[m[0]], text)

    @staticmethod
    def unescape(text: str) -> str:
        return "\\".join(part.replace("\\", "") for part in text.split("\\\\"))

    def segments(self, role: str | None, text: str | None) -> list[tuple[str, bool]]:
        """The turn's segments, each with whether it is learned."""
        name = self.names.get(role or "", "=" + self.escape(role or "", self.after_role.strip()))
        return [(self.open + name + self.after_role, False), (self.escape(text or ""), role in self.learned),
                (self.close + self.gap, False)]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """``(role, text)`` of every turn of a formatted conversation."""
        roles, turns, at = {v: k for k, v in self.names.items()}, [], 0
        while at < len(formatted):
            if not formatted.startswith(self.open, at):
                raise ValueError(f"no turn at character {at}")
            at += len(self.open)
            colon = _unescaped(formatted, self.after_role, at)
            name, at = formatted[at:colon], colon + len(self.after_role)
            end = _unescaped(formatted, self.close + self.gap, at)
            turns.append((self.unescape(name[1:]) if name.startswith("=") else roles[name], self.unescape(formatted[at:end])))
            at = end + len(self.close + self.gap)
        return turns


SEGMENTS = "conv_id bigint, turn_number bigint, segment string, learned boolean, valid boolean"


def _format(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    conversation, state, number = object(), "", 0
    for batch in slices(batches, "text"):
        rows = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != conversation:
                conversation, state, number = conv_id, "", 0
            valid = role in template.follows.get(state, ())
            state = role or "?"
            rows += [(conv_id, number, s, learned, valid) for s, learned in template.segments(role, text)]
            number += 1
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["conv_id", "turn_number", "segment", "learned", "valid"])


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """The segments of every conversation, each conversation's rows together and in order.

    ``valid`` is false for a turn whose role may not follow the one before it; it is formatted all the same.
    Turns go by ``turn``, NULL first, and equal ones by role and text.  A NULL text is empty, a NULL role reads back as
    an empty one, rows with a NULL ``conv_id`` form one conversation, and an empty table gives no segments.  Other columns are not read.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: _format(batches, template), SEGMENTS)


def _read_back(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    class Digest:
        def __init__(self):
            self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
            self.n_turns = self.loss_chars = self.chars = 0
            self.valid = True

        def row(self, conv_id):
            return (conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.valid)

    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    conversation, digest, turn = None, None, []
    for batch in slices(batches, "segment"):
        done = []
        for conv_id, _, segment, learned, valid in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conv_id != conversation:
                if digest:
                    done.append(digest.row(conversation))
                conversation, digest, turn = conv_id, Digest(), []
            digest.chars += len(segment)
            digest.valid &= valid
            if learned:
                plain = template.unescape(segment)
                digest.loss.update(plain.encode("utf-8", "surrogatepass"))
                digest.loss_chars += len(plain)
            turn.append(segment)
            if segment == template.close + template.gap and len(turn) == 3:
                for role, text in template.parse("".join(turn)):
                    for part in (role, "\n", text, "\n"):
                        digest.turns.update(part.encode("utf-8", "surrogatepass"))
                    digest.n_turns += 1
                turn = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(digest.row(conversation), kinds)], names)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """What a reader of the formatted conversations gets back: turns, learned text and length of each, as digests."""
    return format_conversations(turns, template).mapInArrow(
        lambda batches: _read_back(batches, template),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean")
