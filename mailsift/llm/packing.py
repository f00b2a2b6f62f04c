"""Pack documents into training windows next to documents on the same subject.

Documents are tokenised once and dealt to shards by subject, each small enough for one task.  The subject of a document is one of its most
telling tokens.  It counts for more the closer the documents it tells of come to filling a shard, so that documents with common telling tokens agree on it.  Small
subjects share a shard, and only those too large for one are split by a hash.  A shard holds an
inverted index of its documents by token.  A seed document opens a window; a BM25 search with its most telling tokens
ranks the unused documents, and the best fill the window in turn.  The one that no longer fits is cut, and what is left of it
seeds the next window.  Token frequencies come from all documents.

Documents longer than a window fill windows of their own first.  The few tokens left at a shard's end go to
sequences whose lengths are powers of two, so there is no padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored
from mailsift.llm.words import lengths_to_starts, slices, split_words

WINDOW = 4096
END_TOKEN = 2
SHARD_TOKENS = 2 << 20
QUERY_TOKENS = 24
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b
MOST_CACHED = 1 << 20
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_TOKENISERS: dict[str, "WordTokeniser"] = {}


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and all others as the letters from U+0100 on."""
    others = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class WordTokeniser:
    """Token ids of texts, word by word with a cache, for tokenisers that treat white space only as a boundary."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokeniser = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.flat, self.firsts, self.sizes = array("I"), array("q"), array("q")

    def _letters(self, word: str) -> list[int]:
        """Ids of a word of letters; one piece for the model if lower-casing leaves letters only."""
        lower = word.lower()
        if not word.isascii() and ("\u03a3" in word or not lower.isalpha() or not is_normalized("NFC", word)):
            return self.tokeniser.encode(word, add_special_tokens=False).ids
        piece = lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.tokeniser.model.tokenize(piece)]

    def place(self, word: str) -> int:
        """Number of ``word`` in the cache.

        Letters and the punctuation behind them are looked up apart, as no token spans both.  Lower-casing may add a mark to a letter, which does join punctuation.
        """
        found = self.places.get(word)
        if found is None:
            core = word.rstrip(ASCII_PUNCTUATION)
            if not core.isalpha() or not core.lower().isalpha():
                ids = self.tokeniser.encode(word, add_special_tokens=False).ids
            elif core == word and word.islower():
                ids = self._letters(word)
            else:
                ids = []
                for part in (core.lower() if core.isascii() else core, word[len(core):]):
                    if part == word:
                        ids = self._letters(word)
                    elif part:
                        at = self.place(part)
                        ids += self.flat[self.firsts[at]: self.firsts[at] + self.sizes[at]]
            found = self.places[word] = len(self.sizes)
            self.firsts.append(len(self.flat))
            self.sizes.append(len(ids))
            self.flat.extend(ids)
        return found

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by the end token, and where each text starts."""
        words = split_words(texts)
        if len(self.places) > MOST_CACHED:
            self.clear()
        known = self.places.get
        places = np.array([p if (p := known(w)) is not None else self.place(w) for w in words.vocabulary.to_pylist()], np.int64)
        flat = np.array(self.flat, np.uint32)
        sizes, firsts = (np.array(a, np.int64)[places] for a in (self.sizes, self.firsts))
        lengths = words.sums(sizes) + 1
        starts = lengths_to_starts(lengths)
        each = sizes[words.codes]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        result = np.full(starts[-1], END_TOKEN, np.uint32)
        body = np.ones(starts[-1], bool)
        body[starts[1:] - 1] = False
        result[body] = flat[np.repeat(firsts[words.codes], each) + within]
        return result, starts


def _tokens(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokeniser = _TOKENISERS.get(path) or _TOKENISERS.setdefault(path, WordTokeniser(path))
    for batch in slices(batches, "text", 16 << 20):
        ids, starts = tokeniser.texts(batch.column("text"))
        narrow = ids.astype("<u2") if tokeniser.tokeniser.get_vocab_size() <= 1 << 16 else ids.astype("<u4")
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [
            None, pa.py_buffer((starts * narrow.itemsize).astype(np.int64)), pa.py_buffer(narrow)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), packed.cast(pa.binary()), pa.array(np.diff(starts)), pa.array(np.full(len(starts) - 1, narrow.itemsize, np.int32))],
            ["doc_id", "ids", "doc_tokens", "width"])


def tokenised(docs: DataFrame, tokeniser_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (unsigned little-endian integers of ``width`` bytes, the end token last) and ``doc_tokens``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _tokens(batches, tokeniser_path), f"doc_id {kind}, ids binary, doc_tokens bigint, width int")


def _ids(data: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), "<u2" if width == 2 else "<u4")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for data, width in zip(batch.column("ids"), batch.column("width").to_pylist()):
            seen = np.unique(_ids(data, width))
            if seen[-1] >= len(counts):
                counts = np.pad(counts, (0, int(seen[-1]) + 1 - len(counts)))
            counts[seen] += 1
    tokens = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts[tokens])], ["token", "n"])


def telling_tokens(ids: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that say most about a document, and how much: by how often it has them and how few others do."""
    tokens, times = np.unique(ids, return_counts=True)
    told = times * rarity[tokens]
    best = np.argsort(-told, kind="stable")[:QUERY_TOKENS]
    return tokens[best], told[best]


def _token_sums(batches: Iterator[pa.RecordBatch], chosen: Callable[[np.ndarray], np.ndarray | int], size: int) -> Iterator[pa.RecordBatch]:
    """For each token, the total length of the documents for which it is ``chosen``."""
    sums = np.zeros(size, np.int64)
    for batch in batches:
        for data, width, length in zip(batch.column("ids"), batch.column("width").to_pylist(), batch.column("doc_tokens").to_pylist()):
            sums[chosen(_ids(data, width))] += length
    tokens = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(sums[tokens])], ["token", "n"])


def _by_token(counts: DataFrame, size: int = 0) -> np.ndarray:
    """Sums of ``n`` by token.  One row a token of the vocabulary, so its size is fixed."""
    found = counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(max(size, (pc.max(found["token"]).as_py() or 0) + 1))
    result[found["token"].to_numpy()] = found["n"].to_numpy()
    return result


def subject_shards(sizes: np.ndarray, shard_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """First shard of each subject and how many it has, from the subjects' sizes; no shard gets more than ``shard_tokens`` on average."""
    first, count = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    shard, filled = 0, 0
    after = 1
    for subject in np.flatnonzero(sizes):
        size = int(sizes[subject])
        if size > shard_tokens:
            first[subject], count[subject] = after, -(-size // shard_tokens)
            after += count[subject]
            continue
        if filled + size > shard_tokens:
            shard, filled = after, 0
            after += 1
        first[subject] = shard
        filled += size
    return first, count


def dealt_by_subject(tokens: DataFrame, rarity: np.ndarray, shard_tokens: int) -> DataFrame:
    """``tokens`` with the ``shard`` of each document, where those like it are."""
    size = len(rarity)
    sums = "token bigint, n bigint"
    rows = tokens.select("ids", "width", "doc_tokens")
    reach = _by_token(rows.mapInArrow(lambda batches: _token_sums(batches, lambda ids: telling_tokens(ids, rarity)[0], size), sums), size)
    fit = np.minimum(reach / shard_tokens, shard_tokens / np.maximum(reach, 1))

    def subject(ids: np.ndarray) -> int:
        telling, told = telling_tokens(ids, rarity)
        return int(telling[np.argmax(told * fit[telling])])

    first, count = subject_shards(_by_token(rows.mapInArrow(lambda batches: _token_sums(batches, subject, size), sums), size), shard_tokens)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subjects = np.array([subject(_ids(d, w)) for d, w in zip(batch.column("ids"), batch.column("width").to_pylist())], np.int64)
            shard = first[subjects] + batch.column("place").to_numpy() % count[subjects]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], [*batch.schema.names, "shard"])

    placed = tokens.withColumn("place", F.xxhash64("doc_id"))
    return placed.mapInArrow(deal, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema) + ", shard bigint")


class ShardIndex:
    """An inverted index of documents by token, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_tokens: float):
        self.documents, self.rarity = documents, rarity
        sizes = np.array([len(d) for d in documents], np.int64)
        owner = np.repeat(np.arange(len(documents)), sizes)
        tokens = np.concatenate(documents).astype(np.int64) if documents else np.zeros(0, np.int64)
        pairs, times = np.unique(tokens * max(1, len(documents)) + owner, return_counts=True)
        self.owners = pairs % max(1, len(documents))
        token = pairs // max(1, len(documents))
        self.lists = np.searchsorted(token, np.arange(len(rarity) + 1))
        length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes[self.owners] / mean_tokens
        self.weights = rarity[token] * times * (SATURATION + 1) / (times + SATURATION * length)

    def ranking(self, seed: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Unused documents, those most like ``seed`` first; unlike ones keep their order."""
        scores = np.zeros(len(self.documents))
        for token in telling_tokens(seed, self.rarity)[0]:
            a, b = self.lists[token], self.lists[token + 1]
            scores[self.owners[a:b]] += self.weights[a:b]
        left = np.flatnonzero(unused)
        return left[np.argsort(-scores[left], kind="stable")]


def pack_shard(documents: list[np.ndarray], rarity: np.ndarray, mean_tokens: float, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that cover every token of ``documents`` once."""
    pieces, sequence = [], 0
    tails = []
    for i, ids in enumerate(documents):
        whole = len(ids) // window
        for k in range(whole):
            pieces.append((i, k * window, window, sequence, 0))
            sequence += 1
        if len(ids) % window:
            tails.append((i, whole * window))
    index = ShardIndex([documents[i][start:] for i, start in tails], rarity, mean_tokens)
    unused = np.ones(len(tails), bool)
    stretch: list[tuple[int, int, int]] = []  # pieces of the open window
    filled, seed = 0, None
    first = 0
    while True:
        if seed is None:
            while first < len(tails) and not unused[first]:
                first += 1
            if first == len(tails):
                break
            ranked = [first, *index.ranking(index.documents[first], unused)]
        else:
            ranked = index.ranking(index.documents[seed], unused)
            seed = None
            if not len(ranked):
                break
        for d in ranked:
            if not unused[d]:
                continue
            unused[d] = False
            i, start = tails[d]
            size = len(index.documents[d])
            fits = min(size, window - filled)
            stretch.append((i, start, fits))
            filled += fits
            if filled == window:
                pieces += _placed(stretch, sequence)
                sequence += 1
                stretch, filled = ([(i, start + fits, size - fits)], size - fits) if fits < size else ([], 0)
                seed = d if fits < size else None
                break
    # What is left is cut into sequences of power-of-two lengths.
    while filled:
        length = 1 << (filled.bit_length() - 1)
        part, room = [], length
        while room:
            i, start, size = stretch.pop(0)
            part.append((i, start, min(size, room)))
            if size > room:
                stretch.insert(0, (i, start + room, size - room))
            room -= part[-1][2]
        pieces += _placed(part, sequence)
        sequence += 1
        filled -= length
    return pieces


def _placed(stretch: list[tuple[int, int, int]], sequence: int) -> list[tuple[int, int, int, int, int]]:
    offsets = lengths_to_starts(np.array([s[2] for s in stretch]))
    return [(i, start, size, sequence, int(at)) for (i, start, size), at in zip(stretch, offsets)]


def pack_documents(docs: DataFrame, tokeniser_path: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens.

    Returns ``doc_id``, ``start`` and ``length`` of the piece in its document, its ``ids`` (unsigned 32-bit, little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every document ends with the end token, so a NULL or empty text is
    one token.  Rows with equal identifiers are packed one by one; a NULL identifier is kept; an empty table gives no pieces.
    """
    tokens = stored(tokenised(docs, tokeniser_path), "tokens")
    total = tokens.agg(F.sum("doc_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")).first()
    counts = tokens.select("ids", "width").mapInArrow(_document_counts, "token bigint, n bigint")
    frequency = _by_token(counts)
    rarity = np.log1p((total["documents"] - frequency + 0.5) / (frequency + 0.5))
    mean = (total["tokens"] or 0) / max(1, total["documents"])
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(key, table):
        order = pc.sort_indices(table, sort_keys=[("place", "ascending"), ("doc_tokens", "ascending")])
        table = table.take(order)
        widths = table["width"].to_pylist()
        documents = [_ids(d, w) for d, w in zip(table["ids"], widths)]
        pieces = pack_shard(documents, rarity, mean, window)
        document, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces))
        ids = [documents[i][s: s + n].astype("<u4").tobytes() for i, s, n, _, _ in pieces]
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(document)), "start": start, "length": length, "ids": pa.array(ids, pa.binary()),
            "doc_tokens": table["doc_tokens"].take(pa.array(document)), "sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset})

    return dealt_by_subject(tokens, rarity, shard_tokens).groupBy("shard").applyInArrow(
        pack, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
