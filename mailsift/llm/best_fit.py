"""Pack documents into as few sequences as possible, cutting only those longer than a sequence.

How documents are best combined depends on nothing but how many there are of each length, and there are no more lengths than a sequence has tokens.  So the plan is
made from that histogram alone, in steps of fixed size for any number of documents:

1. Large lengths are sorted and cut into groups of equal numbers of documents; each group counts as its largest length.
2. For these few sizes, the best mix of configurations (which sizes share a sequence) is found by linear programming with column generation.
3. Actual documents take the places of their groups, all but the smallest of each configuration, and the room they leave is known exactly.
4. All other documents, the longest first, go where they leave the least room.

The plan is a list of runs: documents number a to b of one length go into sequences c to d at one offset.  Every document finds its place from its length and its
number among those of equal length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.packing import BYTE_LETTERS
from mailsift.llm.storage import stored
from mailsift.llm.words import slices

WINDOW = 2048
END_TOKEN = 0
GROUPS = 48
LARGE = 3  # lengths of at least a third of a sequence are grouped
NEAR_BEST = 0.001

# How byte-level tokenisers part a text before they join bytes.
PARTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class ByteTokeniser:
    """Token ids of texts for a byte-level vocabulary, with the faster of two libraries that give the same ids."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokeniser = Tokenizer.from_file(path)
        special = {token.content: number for number, token in tokeniser.get_added_tokens_decoder().items()}
        byte = {letter: value for value, letter in BYTE_LETTERS.items()}
        ranks = {bytes(byte.get(c, ord(c)) for c in token): number for token, number in tokeniser.get_vocab().items() if token not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        """Ids of ``text`` as unsigned 32-bit little-endian numbers; the names of special tokens are these tokens."""
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype("<u4").tobytes()


_TOKENISERS: dict[str, ByteTokeniser] = {}


def _tokens(batches: Iterator[pa.RecordBatch], path: str, window: int) -> Iterator[pa.RecordBatch]:
    tokeniser = _TOKENISERS.get(path) or _TOKENISERS.setdefault(path, ByteTokeniser(path))
    end = np.array([END_TOKEN], "<u4").tobytes()
    task, seen, filled = TaskContext.get().partitionId(), [0] * window, 0
    for batch in slices(batches, "text"):
        rows = []
        for text in batch.column("text").to_pylist():
            ids = tokeniser.ids(text or "") + end
            whole, tail = divmod(len(ids) // 4, window)
            rows.append((ids, tail, seen[tail], filled))
            seen[tail] += 1
            filled += whole
        ids, tail, rank, before = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(np.full(len(rows), task)), pa.array(tail), pa.array(rank), pa.array(before)],
            ["doc_id", "ids", "task", "tail", "rank", "filled"])


def configurations(sizes: np.ndarray, demand: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which numbers of each size to put in one sequence (a column each), and in how many sequences, to need the fewest for ``demand``.

    Starts from sequences of one size each.  The prices that the present mix puts on the sizes show which configuration is worth most; it replaces one of the mix
    until the number of sequences is within ``NEAR_BEST`` of the least possible.  Numbers of sequences are fractions.
    """
    mix, least, bound = np.diag(window // sizes).astype(float), int(sizes.min()), 0.0
    while True:
        inverse = np.linalg.inv(mix)
        amounts, prices = np.maximum(inverse @ demand, 0), np.maximum(inverse.sum(axis=0), 0)
        # The most valuable contents of every amount of room; what is left beside one piece lies in an earlier stretch.
        worth, piece = np.zeros(window + 1), np.zeros(window + 1, np.int64)
        for start in range(least, window + 1, least):
            room = np.arange(start, min(start + least, window + 1))
            left = room - sizes[:, None]
            offers = np.where(left >= 0, worth[np.maximum(left, 0)] + prices[:, None], -1)
            piece[room], worth[room] = offers.argmax(axis=0), offers.max(axis=0)
        bound = max(bound, amounts.sum() / worth[window])
        if amounts.sum() <= bound * (1 + NEAR_BEST):
            return mix.astype(int), amounts
        new, room = np.zeros(len(sizes)), window
        while room >= least:
            new[piece[room]] += 1
            room -= sizes[piece[room]]
        change = inverse @ new
        mix[:, np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf).argmin()] = new


class SequencePlan:
    """Where every document goes, from the number of documents of each length (``counts[length]``)."""

    def __init__(self, counts: np.ndarray, window: int, groups: int = GROUPS, large: int = LARGE):
        self.window, self.sequences = window, 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first number, first sequence, pieces in each, offset
        self.rooms: list[int] = []  # amounts of room that some sequence has
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence and how many
        lengths = np.arange(window - 1, 0, -1)
        self.lengths, self.ends = lengths, np.cumsum(np.asarray(counts)[lengths])
        grouped, documents = (int(self.ends[window - 1 - least]) if window > 1 else 0 for least in (max(1, window // large), 1))
        for first, last in [*self._group(grouped, groups), (grouped, documents)]:
            for length, number, n in self._stretches(first, last):
                self._fit(length, number, n)
        self.runs.sort()
        table = np.array(self.runs, np.int64).reshape(-1, 5)
        self.keys, self.table = (table[:, 0] << 44) + table[:, 1], table

    def _stretches(self, first: int, last: int) -> Iterator[tuple[int, int, int]]:
        """Documents ``first`` to ``last`` in order of falling length, as length, number among its equals and how many."""
        at = int(np.searchsorted(self.ends, first, side="right"))
        while first < last:
            until = min(last, int(self.ends[at]))
            if until > first:
                yield int(self.lengths[at]), first - (int(self.ends[at - 1]) if at else 0), until - first
            first, at = until, at + 1

    def _leave(self, room: int, first: int, n: int) -> None:
        if room and n:
            if not self.open[room]:
                insort(self.rooms, room)
            self.open[room].append((first, n))

    def _group(self, longest: int, groups: int) -> list[tuple[int, int]]:
        """Place the first ``longest`` documents in order of falling length by configurations of rounded lengths; returns those left over."""
        edges = sorted({longest * g // groups for g in range(groups + 1)})
        spans: dict[int, list[int]] = {}  # groups that round up to one size are one
        for first, last in zip(edges, edges[1:]):
            size = int(self.lengths[np.searchsorted(self.ends, first, side="right")])
            spans.setdefault(size, [first, last])[1] = last
        if not spans:
            return []
        sizes = np.array(list(spans))
        mix, amounts = configurations(sizes, np.array([b - a for a, b in spans.values()], float), self.window)
        for contents, amount in zip(mix.T, np.floor(amounts + 1e-6).astype(int).tolist()):
            # The smallest place stays open for the document that fits best.
            places = np.repeat(sizes, contents).tolist()[:-1]
            amount = min([amount, *((spans[s][1] - spans[s][0]) // places.count(s) for s in places)])
            if places and amount:
                taken = []
                for size in places:
                    start = spans[size][0]
                    taken.append(list(self._stretches(start, start + amount)))
                    spans[size][0] += amount
                self._substitute(taken, amount)
        return [(a, b) for a, b in spans.values()]

    def _substitute(self, taken: list[list[tuple[int, int, int]]], amount: int) -> None:
        """New sequences that hold one document of each list, in stretches with equal lengths throughout."""
        done, at, used = 0, [0] * len(taken), [0] * len(taken)
        while done < amount:
            heads = [stretches[i] for stretches, i in zip(taken, at)]
            n = min(head[2] - u for head, u in zip(heads, used))
            offset = 0
            for k, (length, number, size) in enumerate(heads):
                self.runs.append((length, number + used[k], self.sequences, 1, offset))
                offset += length
                used[k] += n
                if used[k] == size:
                    at[k], used[k] = at[k] + 1, 0
            self._leave(self.window - offset, self.sequences, n)
            self.sequences += n
            done += n

    def _fit(self, length: int, number: int, n: int) -> None:
        """Put ``n`` documents of one length where they leave the least room, and the rest into new sequences."""
        while n:
            place = bisect_left(self.rooms, length)
            if place < len(self.rooms):
                room = self.rooms[place]
                first, many = self.open[room].pop()
                if not self.open[room]:
                    del self.rooms[place]
            else:
                room = self.window
                first, many = self.sequences, -(-n // (room // length))
                self.sequences += many
            each = room // length
            full = min(many, n // each)
            rest = min(n - full * each, each - 1) if full < many else 0
            self.runs.append((length, number, first, each, self.window - room))
            self._leave(room - each * length, first, full)
            if rest:
                self._leave(room - rest * length, first + full, 1)
            self._leave(room, first + full + (rest > 0), many - full - (rest > 0))
            number, n = number + full * each + rest, n - full * each - rest

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents by length and number among those of equal length."""
        run = self.table[np.searchsorted(self.keys, (length << 44) + number, side="right") - 1]
        sequence, within = np.divmod(number - run[:, 1], run[:, 3])
        return run[:, 2] + sequence, run[:, 4] + within * length


def _pieces(batches: Iterator[pa.RecordBatch], plan: SequencePlan) -> Iterator[pa.RecordBatch]:
    window = plan.window
    for batch in slices(batches, "ids"):
        tail, rank, before, task, filled = (batch.column(name).to_numpy() for name in ("tail", "rank", "before", "task", "filled"))
        cut = np.flatnonzero(tail)
        sequence, offset = np.zeros(len(tail), np.int64), np.zeros(len(tail), np.int64)
        sequence[cut], offset[cut] = plan.places(tail[cut], rank[cut] + before[cut])
        rows = []
        for i, data in enumerate(batch.column("ids")):
            ids = data.as_buffer()
            if tail[i]:
                rows.append((i, 0, 0, ids[: 4 * tail[i]].to_pybytes(), sequence[i], offset[i]))
            for k, start in enumerate(range(tail[i], len(ids) // 4, window)):
                # Whole sequences are numbered below zero, by task and place in it.
                number = -1 - (int(task[i]) << 36) - int(filled[i]) - k
                rows.append((i, k + (tail[i] > 0), start, ids[4 * start: 4 * (start + window)].to_pybytes(), number, 0))
        row, piece, start, ids, sequence, offset = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(p) // 4 for p in ids]),
             pa.array(ids, pa.binary()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])


def pack_best_fit(docs: DataFrame, tokeniser_path: str, window: int = WINDOW, groups: int = GROUPS, large: int = LARGE) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` and ``length`` of the piece in its document, its ``ids`` (unsigned 32-bit, little-endian), ``sequence_id`` and ``offset``
    in the sequence.  Every document ends with the end token, so a NULL or empty text is one token.  A document longer than a sequence is cut into whole sequences and,
    in front of them, a piece with the rest.  Lengths of at least a ``large``-th of a sequence are combined by configurations of ``groups`` sizes; more of them help
    where most documents have one of few lengths.  Rows with equal or NULL identifiers are packed one by one; an empty table gives no pieces; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _tokens(batches, tokeniser_path, window),
        f"doc_id {kind}, ids binary, task bigint, tail bigint, rank bigint, filled bigint"), "tokens")
    # Documents are numbered within their task; those of equal length in earlier tasks come before.
    counts = stored(tokens.groupBy("task", "tail").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    earlier = Window.partitionBy("tail").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "tail", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = np.zeros(window, np.int64)
    for tail, n in counts.groupBy("tail").agg(F.sum("n")).collect():  # at most one row for each length
        histogram[tail] = n
    plan = SequencePlan(histogram, window, groups, large)
    # The counts grow with the number of tasks, so they are never sent whole to every task.
    return tokens.join(before.hint("shuffle_hash"), ["task", "tail"]).mapInArrow(
        lambda batches: _pieces(batches, plan),
        f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")
