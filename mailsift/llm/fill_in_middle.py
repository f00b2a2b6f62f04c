"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into lines, and two cuts between lines part it into prefix, middle and suffix.  The cuts fall by line number, while the text is stored as
bytes and measured in code points.  An indexable skip list over the lines leads from one to the others: each link carries how many lines, code points
and bytes it passes, so a descent from the widest lane to the single lines adds up all three on its way to a line number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.words import slices

FAN = 16  # links of one lane that a link of the next passes
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Place(NamedTuple):
    lines: int
    chars: int
    bytes: int


class LineSkipList:
    """The lines of a UTF-8 text below express lanes; a line ends behind its ``\\n`` or with the text."""

    def __init__(self, text: bytes | pa.Buffer):
        data = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(data == 10) + 1
        if len(data) and (not len(ends) or ends[-1] < len(data)):
            ends = np.append(ends, len(data))
        self.size = len(ends)
        starts = np.concatenate(([0], ends))[:-1]
        chars = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64) if self.size else ends
        lane = np.array([np.ones(self.size, np.int64), chars, ends - starts], np.int64).T
        self.lanes = [lane]
        while len(lane) > FAN:
            lane = np.add.reduceat(lane, np.arange(0, len(lane), FAN))
            self.lanes.append(lane)

    def before(self, rank: int) -> Place:
        """What lies before line number ``rank``, counted from 0."""
        lines = chars = size = link = 0
        for lane in reversed(self.lanes):
            link *= FAN
            for passed in lane[link: link + FAN].tolist():
                if lines + passed[0] > rank:
                    break
                lines, chars, size, link = lines + passed[0], chars + passed[1], size + passed[2], link + 1
        return Place(lines, chars, size)


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]


def _arranged(batches: Iterator[pa.RecordBatch], seed: int, percent: int, spm_percent: int) -> Iterator[pa.RecordBatch]:
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))
    for batch in slices(batches, "text"):
        rows = []
        for doc_id, scalar in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            text = scalar.as_py() or b""
            lines = LineSkipList(text)
            first, second, chosen, order = draws(seed, doc_id)
            if not text or p in text or s in text or m in text or chosen % 100 >= percent:
                rows.append((lines.size, "plain", None, None, text))
                continue
            one, two = (lines.before(rank) for rank in sorted((first % (lines.size + 1), second % (lines.size + 1))))
            prefix, middle, suffix = text[:one.bytes], text[one.bytes: two.bytes], text[two.bytes:]
            form = "spm" if order % 100 < spm_percent else "psm"
            parts = (s, suffix, p, prefix, m, middle) if form == "spm" else (p, prefix, s, suffix, m, middle)
            rows.append((lines.size, form, one.chars, two.chars - one.chars, b"".join(parts)))
        n, form, prefix_chars, middle_chars, output = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()),
             pa.array(output, pa.binary()).cast(pa.string(), safe=False)],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """``percent`` of the documents rearranged, ``spm_percent`` of these with the suffix first.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``: the text itself for the form ``plain``, otherwise its
    parts behind their markers, in the order suffix, prefix, middle (``spm``) or prefix, suffix, middle (``psm``).  Where the cuts fall depends on the seed and
    ``doc_id`` alone, so rows with equal identifiers are cut alike if their line counts agree.  A NULL text counts as empty.  Empty texts and those that hold a marker stay plain.
    A NULL ``doc_id`` draws as an empty one.  An empty table gives no rows; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _arranged(batches, seed, percent, spm_percent),
        f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    def between(marker: str, end: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(marker), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
