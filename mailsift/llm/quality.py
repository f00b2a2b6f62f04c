"""Quality rules: how far a document's make-up is from ordinary text of a language.

The references are the shares of character classes and of common words over all documents of each
language of the table; the common words are counted there too.  A document is compared with each reference by Jensen-Shannon
distance and judged by the nearest, so a wrong label does no harm.  Junk of symbols, capitals, tables or repeated phrases is
far from all of them.  Short texts scatter more, so their limit is wider, and texts below a minimum length fail.

A language with too little text has no reference, and its documents are not compared with those of others.  Documents without a
label count as a language of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.storage import stored
from mailsift.llm.words import Words, slices, split_words

COMMON_WORDS = 20  # of each language, the most frequent
LEAST_REFERENCE = 10_000  # words of a language that make a reference
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
MOST_CLASS_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.18  # widened by SHORT_TEXT / sqrt(words)
SHORT_TEXT = 1.3


def _classes() -> np.ndarray:
    """Class of each UTF-8 byte: 0 lower case, 1 upper case, 2 digit, 3 white space, 4 punctuation, 5 symbol,
    6 first byte of another character, 7 a later byte of one."""
    table = np.full(256, 5, np.int64)
    table[97:123], table[65:91], table[48:58] = 0, 1, 2
    table[[32, 9, 10, 11, 12, 13]] = 3
    table[list(b".,;:!?'\"-")] = 4
    table[128:192], table[192:] = 7, 6
    return table


CLASSES = _classes()


def _bytes_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.frombuffer(text.as_buffer() or b"", np.uint8)


def class_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, characters of the seven classes, and characters of ``SYMBOLS``."""
    counts, symbols = np.zeros((len(texts), 7), np.int64), np.zeros(len(texts), np.int64)
    for i, data in enumerate(_bytes_by_text(texts)):
        each = np.bincount(data, minlength=256)
        counts[i] = np.bincount(CLASSES, weights=each, minlength=8)[:7]
        symbols[i] = each[list(SYMBOLS)].sum()
    return counts, symbols


class Reference(NamedTuple):
    """Make-up of all documents of a language."""

    common: list[str]
    classes: np.ndarray  # characters of the seven classes
    words: np.ndarray  # occurrences of each common word, then of all other words


def bare_words(words: Words) -> pa.Array:
    """The vocabulary in lower case, without punctuation around it."""
    return pc.ascii_trim(pc.utf8_lower(words.vocabulary), characters=".,;:!?'\"()")


def common_counts(words: Words, common: dict[str, list[str]]) -> Iterator[tuple[str, np.ndarray]]:
    """For each language, how often each of its common words occurs in each text, then all other words."""
    bare = bare_words(words)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    for language, listed in common.items():
        at = pc.fill_null(pc.index_in(bare, pa.array(listed, pa.string())), len(listed)).to_numpy(zero_copy_only=False)
        width = len(listed) + 1
        flat = np.bincount(owner * width + at[words.codes], minlength=len(words.counts) * width)
        yield language, flat.reshape(len(words.counts), width)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``counts`` from ``reference``; 1 for a row without counts."""
    total = counts.sum(axis=1, keepdims=True)
    p, q = counts / np.maximum(total, 1), reference[None, :] / max(reference.sum(), 1)
    middle = np.maximum((p + q) / 2, 1e-300)

    def part(x):
        return (x * np.log2(np.maximum(x, 1e-300) / middle)).sum(axis=1)

    return np.where(total[:, 0] > 0, np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1)), 1.0)


def _labels(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(pc.fill_null(batch.column("lang"), "").to_pylist(), object)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 32 << 20):
        labels = _labels(batch)
        for language in set(labels):
            words = split_words(batch.column("text").filter(pa.array(labels == language)))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            counted = pa.table({"word": bare_words(words), "n": counts}).group_by("word").aggregate([("n", "sum")])
            counted = counted.filter(pc.and_(pc.greater(counted["n_sum"], 0), pc.not_equal(counted["word"], ""))).combine_chunks()
            for part in counted.to_batches():
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(part), pa.string()), part["word"], part["n_sum"]], ["lang", "word", "n"])


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The most frequent words of each language with enough text for a reference; "" stands for documents without a label."""
    counted = docs.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "language-words")
    enough = counted.groupBy("lang").agg(F.sum("n").alias("total")).where(F.col("total") >= LEAST_REFERENCE).select("lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found: dict[str, list[str]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).join(F.broadcast(enough), "lang").orderBy("lang", "place").collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return found


def _reference_counts(batches: Iterator[pa.RecordBatch], common: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[str, str], np.ndarray] = {}
    for batch in slices(batches, "text"):
        texts, labels = pc.fill_null(batch.column("text"), ""), _labels(batch)
        for language in set(labels) & set(common):
            own = texts.filter(pa.array(labels == language))
            (_, words), = common_counts(split_words(own), {language: common[language]})
            for what, counts in (("class", class_counts(own)[0]), ("word", words)):
                sums[language, what] = sums.get((language, what), 0) + counts.sum(axis=0)
    rows = [(*key, i, int(n)) for key, counts in sums.items() for i, n in enumerate(counts)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "what", "place", "n"])


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """The reference of each language that has enough text."""
    common = common_words(docs)
    found = {language: Reference(words, np.zeros(7), np.zeros(len(words) + 1)) for language, words in common.items()}
    counted = docs.select("lang", "text").mapInArrow(
        lambda batches: _reference_counts(batches, common), "lang string, what string, place bigint, n bigint")
    for row in counted.groupBy("lang", "what", "place").agg(F.sum("n").alias("n")).collect():
        reference = found[row["lang"]]
        (reference.classes if row["what"] == "class" else reference.words)[row["place"]] = row["n"]
    return found


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of three which occurs twice or more."""
    if len(codes) < 4:
        return 0
    if int(codes.max()) >= 1 << 21:
        codes = np.unique(codes, return_inverse=True)[1]
    codes = codes.astype(np.int64)
    windows = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    order = np.sort(windows)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    starts = np.isin(windows, again)
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift: shift + len(starts)] |= starts
    return int(covered.sum())


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(texts, "\n")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    coded = lines.flatten().dictionary_encode()
    full = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    kept = full[codes]
    owner, codes = owner[kept], codes[kept].astype(np.int64)
    distinct = np.unique(owner * (len(full) + 1) + codes) // (len(full) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _judge(batches: Iterator[pa.RecordBatch], references: dict[str, Reference]) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for batch in slices(batches, "text"):
        texts = pc.fill_null(batch.column("text"), "")
        words, (classes, symbols) = split_words(texts), class_counts(texts)
        far = {what: np.full(len(texts), np.inf) for what in ("class", "word")}
        for language, counts in common_counts(words, {k: r.common for k, r in references.items()}):
            far["class"] = np.minimum(far["class"], distance(classes, references[language].classes))
            far["word"] = np.minimum(far["word"], distance(counts, references[language].words))
        compared = pa.array([label in references for label in _labels(batch)], pa.bool_())
        chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
        repeats = [repeated_words(words.codes[a:b]) for a, b in zip(words.starts[:-1], words.starts[1:])]
        columns = [words.counts, words.sums(chars), symbols, repeated_lines(texts), np.array(repeats, np.int64)]
        rest_names = [n for n in batch.schema.names if n not in ("text", "lang")]
        rest = [batch.column(n) for n in rest_names]
        yield pa.RecordBatch.from_arrays(
            [*rest, *(pa.array(c, pa.int64()) for c in columns), pa.array(far["class"]), pa.array(far["word"]), compared],
            [*rest_names, *names, "class_distance", "word_distance", "compared"])


def quality_report(docs: DataFrame, references: dict[str, Reference] | None = None) -> DataFrame:
    """Counts, distances and verdict (``kept``) of every document.

    ``base_failed`` marks texts that are too short or mostly repeat themselves.  A NULL text has no words and fails;
    identifiers may be NULL or repeat.  Only the base rules decide on documents of a language without a reference.
    """
    references = language_references(docs) if references is None else references
    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = docs.select("doc_id", "lang", "text").mapInArrow(
        lambda batches: _judge(batches, references),
        f"doc_id {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "class_distance double, word_distance double, compared boolean")
    return _verdict(judged)


def _verdict(judged: DataFrame) -> DataFrame:
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    near = (F.col("class_distance") <= MOST_CLASS_DISTANCE) & (
        F.col("word_distance") <= MOST_WORD_DISTANCE + SHORT_TEXT / F.sqrt("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (near | ~F.col("compared"))).drop("compared")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, all their columns unchanged."""
    references = language_references(docs)
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    row = docs.select(F.struct(*[F.col(c).alias(n) for c, n in names.items()]).alias("row"), "lang", "text")
    fields = row.schema["row"].dataType
    judged = row.mapInArrow(
        lambda batches: _judge(batches, references),
        f"row {fields.simpleString()}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, class_distance double, word_distance double, compared boolean")
    return _verdict(judged).where("kept").select(*[F.col(f"row.{n}").alias(c) for c, n in names.items()])
