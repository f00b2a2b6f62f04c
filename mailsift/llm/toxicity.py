"""Score toxicity after undoing disguises of words.

A disguised word (``1d10t``, ``i.d.i.o.t``, ``idiiiot``, ``i d i o t``) is taken for the output of a noisy channel.  Its characters form a
lattice of letters they may stand for, separators and repeats may vanish, and the Viterbi path that a letter trigram model finds most likely
is the restored word.  Punctuation around a word may be part of it (``$illy``), and letters that stand alone may be several words; the path decides both.

Restored words are weighed by how much more often toxic documents have them, or words that begin alike,
than clean ones do.  A logistic regression turns the evidence in a document into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored
from mailsift.llm.words import slices, split_words

MOST_LABELLED = 40_000
PREFIXES = (5, 6, 7, 8)
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = 1.0

#: Letters that a character may stand for besides itself.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = ".-_*~'"
SUSPECT = re.compile(r"[^\W\d_][0-9@$!|+.*_~-]+[^\W\d_]|^[0-9@$!|+]+[^\W\d_]{2}|([^\W\d_])\1\1")
SPACED = re.compile(r"(?<!\S)(?:[^\W_] ){3,}[^\W_](?!\S)")
EDGES = ".,;:!?\"'()[]{}<>#*$%&|~"
BREAK = "\u200b"  # zero-width space: a word may end here
STRAY = 2 * math.log(27)  # cost of a disguise at the edge of a word that stands for nothing, as much as two letters at random


def held_out(doc_id):
    """Documents whose labels are never learned from: a third, by checksum of the identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _letters() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[97:123] = np.arange(1, 27)
    table[65:91] = np.arange(1, 27)
    return table


LETTERS = _letters()


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27 ** 3, np.int64)
    for batch in slices(batches, "text", 4 << 20):
        text = pc.binary_join_element_wise(pc.fill_null(batch.column("text"), "").cast(pa.binary()), b"", b" ")
        code = LETTERS[np.frombuffer(b"".join(text.to_pylist()), np.uint8)]
        if len(code) > 2:
            counts += np.bincount((code[:-2] * 27 + code[1:-1]) * 27 + code[2:], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, from all texts; 0 stands for anything but a to z."""
    rows = docs.select("text").mapInArrow(_trigrams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(27 ** 3, 0.1)
    for row in rows:
        counts[row["gram"]] += row["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest word behind ``word`` (lower case), or words with spaces between them."""
    core = word.strip(EDGES + BREAK)
    if not core or core.isdigit():
        return core
    at = word.index(core)
    before, after = ("".join(c for c in edge if c in DISGUISES) for edge in (word[:at], word[at + len(core):]))
    plain = not SUSPECT.search(core)
    if plain and not before and not after and BREAK not in core:
        return core
    runs = [(m[1], len(m[0]), part) for part, text in enumerate((before, core, after)) for m in re.finditer(r"(.)\1*", text, re.DOTALL)]
    # Score and letters so far, as a chain from the last letter back, by the last two letters.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for char, times, part in runs:
        if char == BREAK:
            steps = [("", 0.0), (" ", 0.0)]
        elif part == 1 and plain:
            steps = [(char * times, 0.0)]
        else:
            options = [] if not char.isalpha() else [char]
            options += DISGUISES.get(char, "")
            steps = [(o * n, -0.5 * (times - n)) for o in options for n in {min(times, 2), 1}]
            if char in SEPARATORS or not options or part == 2 and char == "!":
                steps.append(("", -0.5))
            elif part != 1:
                steps.append(("", -STRAY * times))
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, cost in steps:
                x, y, total = a, b, score + cost
                for letter in letters:
                    code = int(LETTERS[ord(letter)]) if letter < "\x80" else 0
                    total += model[x, y, code]
                    x, y = y, code
                if (x, y) not in following or following[x, y][0] < total:
                    following[x, y] = (total, (text, letters) if letters else text)
        paths = following
    _, chain = max(((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])
    found = []
    while chain:
        chain, letters = chain
        found.append(letters)
    return "".join(reversed(found)) or core


def join_spaced(texts: pa.Array) -> pa.Array:
    """Texts with letters that stand alone in a row, four or more, joined by ``BREAK``."""
    texts = pc.fill_null(texts, "")
    spaced = pc.match_substring_regex(texts, r"(^|\s)[\pL\d] [\pL\d] [\pL\d] [\pL\d](\s|$)").to_numpy(zero_copy_only=False)
    if not spaced.any():
        return texts
    return pa.array([SPACED.sub(lambda m: m[0].replace(" ", BREAK), t) if s else t for t, s in zip(texts.to_pylist(), spaced)], pa.string())


def restored_words(vocabulary: pa.Array, model: np.ndarray) -> list[str]:
    return [restore(w, model) for w in pc.utf8_lower(vocabulary).to_pylist()]


def terms_of(restored: str) -> list[str]:
    """Each word and what it begins with, the most telling parts of a word."""
    return [term for word in restored.split(" ") if len(word) > 2 for term in (word + "$", *(word[:n] for n in PREFIXES if len(word) >= n))]


def _document_terms(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        words = split_words(join_spaced(batch.column("text")))
        restored = restored_words(words.vocabulary, model)
        toxic = batch.column("toxic").to_pylist()
        counts: dict[str, list[int]] = {}
        for a, b, label in zip(words.starts[:-1], words.starts[1:], toxic):
            for term in {t for code in np.unique(words.codes[a:b]) for t in terms_of(restored[code])}:
                counts.setdefault(term, [0, 0])[label] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array([c[i] for c in counts.values()], pa.int64()) for i in (0, 1))],
                                         ["term", "clean", "toxic"])


def learn_terms(labelled: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Weight of each term that toxic documents have clearly more often.

    The weight is the lower end of the log odds ratio, so rare terms count for little.  There are no more terms than the bounded number of labelled documents gives.
    """
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return {}
    counts = labelled.select("text", "toxic").mapInArrow(
        lambda batches: _document_terms(batches, model), "term string, clean bigint, toxic bigint")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_DOCUMENTS)
    odds = F.log((F.col("toxic") + 0.5) / (toxic - F.col("toxic") + 0.5)) - F.log((F.col("clean") + 0.5) / (clean - F.col("clean") + 0.5))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    weighed = counts.select("term", (odds - error).alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
    return {r["term"]: r["weight"] for r in weighed.collect()}


EVIDENCE = ("sum", "density", "most")


def _evidence(batches: Iterator[pa.RecordBatch], terms: dict[str, float], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(join_spaced(batch.column("text")))
        weights = np.array([max((terms.get(t, 0.0) for t in terms_of(w)), default=0.0) for w in restored_words(words.vocabulary, model)])
        total = words.sums(weights)
        each = weights[words.codes]
        most = np.zeros(len(total))
        filled = words.counts > 0
        if filled.any():
            most[filled] = np.maximum.reduceat(each, words.starts[:-1][filled])
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in rest), pa.array(np.log1p(total)), pa.array(np.log1p(100 * total / np.maximum(words.counts, 1))), pa.array(most)],
            [*rest, *EVIDENCE])


def gather_evidence(rows: DataFrame, terms: dict[str, float], model: np.ndarray) -> DataFrame:
    rest = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(lambda batches: _evidence(batches, terms, model), rest + "".join(f", {e} double" for e in EVIDENCE))


def fit_evidence(evidence: DataFrame) -> tuple[list[float], float]:
    """Weights and intercept of a logistic regression of ``toxic`` on the evidence."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = VectorAssembler(inputCols=list(EVIDENCE), outputCol="features").transform(evidence)
    fitted = LogisticRegression(labelCol="toxic", regParam=0.001, family="binomial").fit(rows)
    return [float(w) for w in fitted.coefficients], float(fitted.intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every document.

    Learns from at most ``most_labelled`` labelled documents that are not held out, chosen by a hash; half of them give the terms, the other half the
    regression, so terms that fit by chance are not trusted.  The letter model covers all texts.  A NULL or empty text is scored as one without
    evidence.  Rows with a NULL label or identifier are not learned from.  Without labels of both kinds every score is the share of toxic labels (0 without any).
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("_labelled"), "toxic").limit(most_labelled)
    # At most `most_labelled` rows of two numbers, so the broadcast is bounded.
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).select("doc_id", "text", "toxic"), "labelled")
    model = letter_model(docs)
    first = F.xxhash64("doc_id", F.lit("half")) % 2 == 0
    terms = learn_terms(labelled.where(first), model)
    rest = stored(gather_evidence(labelled.where(~first).select("text", "toxic"), terms, model), "evidence")
    kinds = {r["toxic"]: r["count"] for r in rest.groupBy("toxic").count().collect()}
    if len(kinds) == 2 and terms:
        weights, intercept = fit_evidence(rest)
    else:
        share = min(max(kinds.get(1, 0) / max(1, sum(kinds.values())), 1e-6), 1 - 1e-6)
        weights, intercept = [0.0] * len(EVIDENCE), math.log(share / (1 - share))
    margin = F.lit(intercept)
    for name, weight in zip(EVIDENCE, weights):
        margin = margin + F.col(name) * F.lit(weight)
    scored = gather_evidence(docs.select("doc_id", "text"), terms, model)
    score = 1 / (1 + F.exp(-margin))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
