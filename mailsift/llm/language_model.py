"""Score texts with a weighted backoff automaton.

The automaton reads a text from left to right and carries the preceding word as its state.  Each word of the training texts
has a state, and so has the start of a text.  An arc leads to each word seen behind it, with the pair's discounted probability.  For any other word the failure arc leads, at the cost of the mass
kept back, into the state without a preceding word, where every word seen in training is an arc.  From there another failure arc leads unseen words into
states that spell them: each state is the longest known stretch of preceding bytes, each arc a byte, and where a state has no
arc for the next byte its failure arc drops the oldest byte of the stretch at the cost of the state's backoff weight.

The spelling states are small and go to every task.  Words and pairs grow with the corpus, so each block of
documents gets only the arcs for its own: it sends its words, and then its pairs, to buckets that count them over
all blocks and answer.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.storage import stored
from mailsift.llm.words import slices, split_words

ORDER = 5
DISCOUNT = 0.75
COMMON = 1 << 16  # the pairs of a word are counted in one place unless it makes up one in so many tokens
RAREST_SPELLING = 1 << 20
BLOCK_BYTES = 8 << 20
END = ""  # stands for the end of a text among the words


def held_out(doc_id):
    """Documents kept from training: a seventh, by checksum of the identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, each followed by a zero byte, and where each word starts."""
    data = pc.binary_join_element_wise(words.cast(pa.binary()), b"", b"\0").cast(pa.large_binary())
    starts = np.frombuffer(data.buffers()[1], np.int64)[data.offset: data.offset + len(data) + 1]
    return np.frombuffer(data.buffers()[2], np.uint8)[starts[0]: starts[-1]], starts - starts[0]


def _grams(data: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """For each byte, it and the ``order`` - 1 before it in one number; words that are shorter give zero bytes in front."""
    begin = np.repeat(starts[:-1], np.diff(starts))
    at = np.arange(len(data))
    key = data.astype(np.uint64)
    for back in range(1, order):
        earlier = at - back
        key |= np.where(earlier >= begin, data[np.maximum(earlier, 0)], 0).astype(np.uint64) << np.uint64(8 * back)
    return key


def _spelling_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while many := list(islice(batches, 64)):
        table = pa.Table.from_batches(many).combine_chunks()
        for batch in slices(table.filter(pc.not_equal(table["word"], END)).to_batches(), "word", 8 << 20):
            data, starts = spelled(batch.column("word"))
            weights = np.repeat(np.log2(1 + batch.column("n").to_numpy()), np.diff(starts))
            # Long words are read in stretches that overlap by the context.
            for first in range(0, len(data), 8 << 20):
                before = min(first, ORDER - 1)
                part = slice(first - before, first + (8 << 20))
                within = np.unique(np.clip(starts, part.start, min(part.stop, len(data)))) - part.start
                grams, place = np.unique(_grams(data[part], within, ORDER)[before:], return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(np.bincount(place, weights=weights[first: part.stop]))], ["gram", "n"])


@dataclass
class Spelling:
    """States and arcs for spelling words: for each length of context, arcs by context and byte, and backoff weights by context."""

    arcs: list[tuple[np.ndarray, np.ndarray]]
    backoffs: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def train(cls, tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> "Spelling":
        """From stretches of one byte, two and so on: sorted stretches, their counts, and the counts of their contexts.

        Absolute discounting keeps back some mass in each state, as do stretches that are left out; the backoff weight spreads that over the bytes without an arc.
        """
        arcs, backoffs = [], []
        for length, (keys, n, total) in enumerate(tables):
            contexts, first, owner = np.unique(keys >> np.uint64(8), return_index=True, return_inverse=True)
            kept = (n - np.minimum(DISCOUNT, n / 2)) / total
            spare = 1 - np.bincount(owner, weights=kept, minlength=len(contexts))
            if length:
                shorter = 10 ** cls._find(arcs[-1], keys & np.uint64((1 << (8 * length)) - 1))[1]
            else:
                shorter = np.full(len(keys), 1 / 256)
            beyond = 1 - np.bincount(owner, weights=shorter, minlength=len(contexts))
            arcs.append((keys, np.log10(kept)))
            backoffs.append((contexts, np.log10(np.maximum(spare, 1e-12) / np.maximum(beyond, 1e-6))))
        return cls(arcs, backoffs)

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], keys), max(0, len(table[0]) - 1))
        if not len(table[0]):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        return table[0][at] == keys, table[1][at]

    def score(self, words: pa.Array) -> np.ndarray:
        """Log10 probability of spelling each word and ending it there.

        All words go through the automaton side by side, a byte a step.
        """
        if not len(words):
            return np.zeros(0)
        data, starts = spelled(words)
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = starts[:-1][order], sizes[order]
        state, scores = np.zeros(len(order), np.uint64), np.zeros(len(order))
        for step in range(int(sizes[0])):
            active = int(np.searchsorted(-sizes, -step, side="left"))
            byte = data[begin[:active] + step].astype(np.uint64)
            left = np.arange(active)
            for length in range(ORDER - 1, -1, -1):
                context = state[left] & np.uint64((1 << (8 * length)) - 1)
                there, gain = self._find(self.arcs[length], context << np.uint64(8) | byte[left])
                scores[left[there]] += gain[there]
                left, context = left[~there], context[~there]
                if not len(left):
                    break
                known, weight = self._find(self.backoffs[length], context)
                scores[left] += np.where(known, weight, 0)
            scores[left] -= math.log10(256)  # a byte never seen
            state[:active] = (state[:active] << np.uint64(8) | byte) & np.uint64((1 << (8 * (ORDER - 1))) - 1)
        result = np.empty(len(order))
        result[order] = scores
        return result


def spelling_tables(grams: DataFrame) -> DataFrame:
    """``(length, gram, n, total)`` from the counts of the longest stretches: every shorter one, counted over all, and the count of its context.

    Stretches of less than one in ``RAREST_SPELLING`` of all weight have no arc of their own, which bounds the table; the shorter ones still count them.
    """
    masks = F.array(*[F.lit((1 << (8 * (k + 1))) - 1) for k in range(ORDER)])
    counts = grams.select("n", F.posexplode(masks).alias("length", "mask"), "gram").groupBy("length", F.col("gram").bitwiseAND(F.col("mask")).alias("gram")).agg(F.sum("n").alias("n"))
    context = Window.partitionBy("length", F.shiftrightunsigned("gram", 8))
    least = (grams.agg(F.sum("n")).first()[0] or 0) / RAREST_SPELLING
    return counts.withColumn("total", F.sum("n").over(context)).where(F.col("n") >= least)


def train_spelling(counts: DataFrame) -> Spelling:
    """Spelling states from all training words."""
    grams = stored(counts.where("n > 0").mapInArrow(_spelling_counts, "gram bigint, n double").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    table = spelling_tables(grams).toArrow().sort_by([("length", "ascending"), ("gram", "ascending")])
    length = table["length"].to_numpy()
    columns = [table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy(), table["total"].to_numpy()]
    return Spelling.train([tuple(c[length == k] for c in columns) for k in range(ORDER)])


def packed(values: np.ndarray) -> bytes:
    """Whole numbers with bytes of equal weight side by side, which compress well."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: str = "<u4") -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    plain = pa.decompress(data[8:], n * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(width, n).T).reshape(-1).view(kind)


def _joined(words: pa.Array) -> str:
    """Words in one string; none holds a line end."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\n")[0].as_py()


def _listed(joined: pa.Array) -> pa.Array:
    return pc.split_pattern(joined, "\n").flatten()


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: pa.array([row[i] for row in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


def _blocks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.Table]:
    """The same rows in tables of about ``most_bytes`` of text (one row at least)."""
    held, size = [], 0
    for batch in slices(batches, "text", most_bytes):
        more = pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
        if held and size + more > most_bytes:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
        held.append(batch)
        size += more
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def code_texts(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per block of texts: its distinct words with how often training texts have them, and each text as numbers of these words and one end."""
    task = TaskContext.get().partitionId()
    for number, texts in enumerate(_blocks(batches, block_bytes)):
        found = split_words(texts["text"].combine_chunks() if texts.num_rows else pa.array([], pa.string()), lower=True)
        vocabulary, end = found.vocabulary, pc.index(found.vocabulary, END).as_py()
        if end < 0:
            vocabulary, end = pa.concat_arrays([vocabulary, pa.array([END], vocabulary.type)]), len(vocabulary)
        codes = np.insert(found.codes, found.starts[1:], end).astype("<u4")
        held = texts["held_out"].to_numpy()
        counts = np.bincount(codes[np.repeat(~held, found.counts + 1)], minlength=len(vocabulary)).astype("<u4")
        ids = texts["doc_id"].combine_chunks()
        yield pa.RecordBatch.from_arrays([
            pa.array([task << 32 | number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([_joined(vocabulary)]),
            *(pa.array([packed(v)], pa.binary()) for v in (counts, held.astype("u1"), (found.counts + 1).astype("<i8"), codes))],
            ["block", "doc_ids", "words", "counts", "held_out", "sizes", "codes"])


ASKED_WORDS = "bucket bigint, block bigint, words string, places binary, counts binary"
ASKED_PAIRS = "bucket bigint, block bigint, pairs binary, counts binary"
# For words: their places in the block's list, numbers and counts.  For pairs: the bucket, their counts, and for each first word how many different words follow it.
ANSWERS = "block bigint, bucket bigint, places binary, first binary, second binary"


def _parts(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of what it holds, in order."""
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    yield from zip(names.tolist(), np.split(order, starts[1:]) if len(names) else [])


def ask_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The words of each block, dealt to buckets by checksum."""
    for batch in batches:
        for block, joined, counts in zip(*(batch.column(name) for name in ("block", "words", "counts"))):
            words, n = _listed(pa.array([joined.as_py()])), unpacked(counts.as_py())
            bucket = np.fromiter((zlib.crc32(w) % buckets for w in words.cast(pa.binary()).to_pylist()), np.int64, len(words))
            yield from _table(ASKED_WORDS, [(b, block.as_py(), _joined(words.take(pa.array(at))), packed(at.astype("<u4")), packed(n[at])) for b, at in _parts(bucket)]).combine_chunks().to_batches()


def answer_words(key: tuple, table: pa.Table, buckets: int) -> pa.Table:
    """Number and count over all blocks for each word asked for; for block -1, every word once."""
    coded = _listed(table["words"].combine_chunks()).dictionary_encode()
    place, counts = coded.indices.to_numpy(), [unpacked(c) for c in table["counts"].to_pylist()]
    total = np.bincount(place, weights=np.concatenate(counts)).astype("<i8")
    numbers = (np.arange(len(total)) * buckets + key[0].as_py()).astype("<u4")
    rows = [(-1, None, None, packed(numbers), packed(total), _joined(coded.dictionary))]
    ends = np.cumsum([len(c) for c in counts])
    for block, places, n, end in zip(table["block"].to_pylist(), table["places"].to_pylist(), counts, ends):
        asked = place[end - len(n): end]
        rows.append((block, None, places, packed(numbers[asked]), packed(total[asked]), None))
    return _table(ANSWERS + ", words string", rows)


def _all_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for joined, numbers, total in zip(*(batch.column(name) for name in ("words", "first", "second"))):
            table = pa.table({"word": _listed(pa.array([joined.as_py()])), "n": unpacked(total.as_py(), "<i8"), "number": unpacked(numbers.as_py()).astype(np.int64)})
            yield from table.to_batches(max_chunksize=1 << 16)


class Block:
    """The texts of a block as steps from word to word, with what is known of its words over all blocks.

    A text's end stands before its first word and behind its last.
    """

    def __init__(self, coded: pa.Table, answers: pa.Table, common: np.ndarray, buckets: int):
        row = {name: coded[name][0].as_py() for name in ("words", "held_out", "sizes", "codes")}
        self.words = _listed(pa.array([row["words"]]))
        self.held_out, self.sizes = unpacked(row["held_out"], "u1").astype(bool), unpacked(row["sizes"], "<i8")
        self.codes = unpacked(row["codes"])
        self.n, numbers = np.zeros(len(self.words), np.int64), np.zeros(len(self.words), np.uint64)
        for places, first, second in zip(*(answers.filter(pc.is_valid(answers["places"]))[name].to_pylist() for name in ("places", "first", "second"))):
            at = unpacked(places)
            numbers[at], self.n[at] = unpacked(first), unpacked(second, "<i8")
        self.before = np.concatenate((self.codes[-1:], self.codes[:-1]))
        # Words that training texts lack have no state.
        self.steps = np.flatnonzero(self.n[self.before] > 0)
        pairs = numbers[self.before[self.steps]] << np.uint64(32) | numbers[self.codes[self.steps]]
        self.pairs, self.place = np.unique(pairs, return_inverse=True)
        # All pairs of a first word meet in one bucket, unless it is common.
        first = self.pairs >> np.uint64(32)
        dealt = np.where(is_in(first, common), self.pairs, first) * np.uint64(0x9E3779B97F4A7C15)
        self.buckets = list(_parts((dealt >> np.uint64(33)).astype(np.int64) % buckets))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def ask_pairs(block: Block, name: int) -> pa.Table:
    """The block's pairs, dealt to buckets, with how often its training texts have them."""
    train = np.repeat(~block.held_out, block.sizes)[block.steps]
    counts = np.bincount(block.place, weights=train, minlength=len(block.pairs)).astype("<u4")
    return _table(ASKED_PAIRS, [(b, name, packed(np.diff(block.pairs[at], prepend=np.uint64(0))), packed(counts[at])) for b, at in block.buckets])


def answer_pairs(key: tuple, table: pa.Table, common: np.ndarray) -> pa.Table:
    """Counts over all blocks for the pairs asked for, in their order; for block -1, how many different words follow each common one."""
    lists = [np.cumsum(unpacked(p, "<u8"), dtype=np.uint64) for p in table["pairs"].to_pylist()]
    pairs, place = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(place, weights=np.concatenate([unpacked(c) for c in table["counts"].to_pylist()])).astype("<u4")
    words, first = np.unique(pairs >> np.uint64(32), return_inverse=True)
    followers = np.bincount(first, weights=total > 0).astype("<u4")
    shared = is_in(words, common)
    rows = [(-1, key[0].as_py(), None, packed(words[shared].astype("<u4")), packed(followers[shared]))]
    for block, end, asked in zip(table["block"].to_pylist(), np.cumsum([len(p) for p in lists]), lists):
        at = place[end - len(asked): end]
        rows.append((block, key[0].as_py(), None, packed(total[at]), packed(followers[first[at][_changes(asked)]])))
    return _table(ANSWERS, rows)


def _changes(pairs: np.ndarray) -> np.ndarray:
    """Where a new first word begins in sorted pairs."""
    first = pairs >> np.uint64(32)
    return np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1])))


def _followers(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(len(common), np.int64)
    for batch in batches:
        for first, second in zip(batch.column("first").to_pylist(), batch.column("second").to_pylist()):
            sums[np.searchsorted(common, unpacked(first))] += unpacked(second)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(common))), pa.array(sums)], ["place", "n"])


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score of every document under a model learned from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (add-one word probabilities) and ``score`` (the automaton), both log10 of the text's probability.  A NULL or empty text is an end
    alone; rows with equal or NULL identifiers are scored one by one; an empty table gives no scores.  Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    rows = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    coded = stored(rows.mapInArrow(lambda batches: code_texts(batches, block_bytes),
                                   f"block bigint, doc_ids array<{kind}>, words string, counts binary, held_out binary, sizes binary, codes binary"), "coded-texts")
    asked = coded.select("block", "words", "counts").mapInArrow(lambda batches: ask_words(batches, buckets), ASKED_WORDS)
    known = stored(asked.groupBy("bucket").applyInArrow(lambda key, table: answer_words(key, table, buckets), ANSWERS + ", words string"), "word-counts")
    words = known.where("block = -1").select("words", "first", "second").mapInArrow(_all_words, "word string, n bigint, number bigint").where("n > 0")
    total = words.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    tokens, distinct = total["tokens"] or 0, total["words"] or 0
    spelling = train_spelling(words.select("word", "n"))
    # What rare words promise too much is kept for unseen ones.
    discount = min(max((total["once"] or 0) / max(1, (total["once"] or 0) + 2 * (total["twice"] or 0)), 0.1), 0.9)
    unseen = max(1, distinct) * discount / (tokens + 1)
    # No more than COMMON words can be as frequent as this.
    common = np.array(sorted(r["number"] for r in words.where(F.col("n") * COMMON >= tokens).select("number").collect()), np.uint64)

    def asking(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        return ask_pairs(Block(texts, answers, common, buckets), key[0].as_py())

    answers = known.where("block >= 0").drop("words")
    pairs = coded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(asking, ASKED_PAIRS)
    counted = stored(pairs.groupBy("bucket").applyInArrow(lambda key, table: answer_pairs(key, table, common), ANSWERS), "pair-counts")
    partly = counted.where("block = -1").select("first", "second").mapInArrow(lambda batches: _followers(batches, common), "place bigint, n bigint")
    after_common = np.zeros(len(common))
    for place, n in partly.groupBy("place").agg(F.sum("n")).collect():
        after_common[place] = n

    def score(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts, answers, common, buckets)
        found, followers = np.zeros(len(block.pairs)), np.zeros(len(block.pairs))
        replies = answers.filter(pc.is_valid(answers["bucket"]))
        replies = {b: (unpacked(n), unpacked(f)) for b, n, f in zip(*(replies[name].to_pylist() for name in ("bucket", "first", "second")))}
        for bucket, at in block.buckets:
            found[at] = replies[bucket][0]
            starts = _changes(block.pairs[at])
            followers[at] = np.repeat(replies[bucket][1], np.diff(np.append(starts, len(at))))
        first = block.pairs >> np.uint64(32)
        shared = np.flatnonzero(is_in(first, common))
        followers[shared] = after_common[np.searchsorted(common, first[shared])]
        alone = np.log10(np.maximum(block.n - discount, 0.1) / (tokens + 1))
        new = np.flatnonzero((block.n == 0) & pc.not_equal(block.words, END).to_numpy(zero_copy_only=False))
        alone[new] = math.log10(unseen) + spelling.score(block.words.take(pa.array(new)))
        path, times = alone[block.codes], block.n[block.before[block.steps]]
        # What the discount takes from a word's pairs goes to its failure arc.
        path[block.steps] += np.log10(DISCOUNT * followers[block.place] / times)
        count = found[block.place]
        seen = np.flatnonzero(count)
        arc = block.steps[seen]
        path[arc] = np.log10(10 ** path[arc] + (count[seen] - DISCOUNT) / times[seen])
        starts, n = np.cumsum(block.sizes) - block.sizes, block.n[block.codes]
        return pa.table({
            "doc_id": texts["doc_ids"].combine_chunks().flatten(), "held_out": block.held_out, "n_tokens": block.sizes, "n_known": np.add.reduceat((n > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), tokens, np.int64), "base_score": np.add.reduceat(np.log10(n + 1), starts) - block.sizes * math.log10(tokens + distinct + 1),
            "score": np.add.reduceat(path, starts)})

    return coded.groupBy("block").cogroup(answers.unionByName(counted.where("block >= 0")).groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
