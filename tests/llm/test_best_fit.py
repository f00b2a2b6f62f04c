"""Every token in one place, sequences without gaps, and few of them."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from mailsift.llm.best_fit import ByteTokeniser, SequencePlan, configurations, pack_best_fit


@pytest.fixture(scope="module")
def tokeniser_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(tokeniser_path):
    from tokenizers import Tokenizer

    tokeniser = Tokenizer.from_file(tokeniser_path)
    return lambda text: tokeniser.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_plain_tokenisers(tokeniser_path, plain_ids):
    ours, draw = ByteTokeniser(tokeniser_path), random.Random(3)
    letters = "ab I'mll're  \n\r\t\x1c\x85\xa0 ,.!_1२²Ⅷéİßσ漢́\U0001f600<|endoftext|>"
    for _ in range(5000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 30))) + draw.choice(["", "<|endoftext|>", " <|endoftext|>  x"])
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == plain_ids(text), repr(text)


def check(docs, pieces, plain_ids, window):
    """Asserts that ``pieces`` hold all documents as promised; returns the number of sequences and the least possible."""
    expected = Counter((r["doc_id"], (*plain_ids(r["text"]), 0)) for r in docs.collect())
    rows = pieces.collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append((r["piece"], r["start"], ids))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= window
    for (doc_id, ids), times in expected.items():
        first = len(ids) % window or window
        starts = [0, *range(first, len(ids), window)]
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            assert documents[doc_id].count((k, a, list(ids[a:b]))) >= times
    assert len(rows) == sum(times * -(-len(ids) // window) for (_, ids), times in expected.items())
    return len(sequences), -(-sum(r["length"] for r in rows) // window)


@pytest.mark.parametrize("window", [1, 16, 2048])
def test_odd_documents(spark, tokeniser_path, plain_ids, window):
    texts = [None, "", " ", "one", "a b c", "word " * 15, "word " * 16, "word " * 17, "漢字" * 3000, "<|endoftext|>", "x\n" * 2048, "same text here"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(100 + i, "same text here", 2, "y") for i in range(300)]
    rows += [rows[4], rows[4], (None, "nobody's text", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int, ids string").repartition(4)
    check(docs, pack_best_fit(docs, tokeniser_path, window), plain_ids, window)
    assert pack_best_fit(docs.where(F.lit(False)), tokeniser_path, window).count() == 0


def test_table_is_packed_closely(spark, tokeniser_path, plain_ids):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").repartition(3)
    used, least = check(docs, pack_best_fit(docs, tokeniser_path), plain_ids, 2048)
    assert used <= 1.01 * least + 1


def placed(counts, window, *options):
    """All documents' sequences and offsets, checked for gaps and overlaps."""
    plan = SequencePlan(np.array(counts), window, *options)
    lengths = np.repeat(np.arange(window), counts)
    numbers = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = plan.places(lengths, numbers)
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    new = np.diff(sequence[order], prepend=-1) > 0
    assert (offset[order] == np.where(new, 0, np.roll(ends, 1))).all() and ends.max(initial=0) <= window
    assert len(np.unique(sequence)) == plan.sequences
    return plan


def plain_best_fit(counts, window):
    """Sequences needed when documents go one by one, the longest first, where they leave the least room."""
    rooms, used = [], 0
    for length in range(window - 1, 0, -1):
        for _ in range(counts[length]):
            at = bisect_left(rooms, length)
            room = rooms.pop(at) if at < len(rooms) else window
            used += room == window
            insort(rooms, room - length)
    return used


@pytest.mark.parametrize("seed", range(25))
def test_plans_of_many_lengths(seed):
    draw = np.random.default_rng(seed)
    window = int(draw.choice([2, 7, 64, 500]))
    counts = draw.integers(0, 10 ** int(draw.integers(1, 3)), window) * (draw.random(window) < draw.random())
    counts[0] = 0
    assert placed(counts, window, 48).sequences <= 1.03 * plain_best_fit(counts, window) + 2


def test_configurations_beat_greedy_choices():
    """A 40 and two 30 fill a sequence; the longest first would put two 40 together."""
    counts = np.zeros(100, np.int64)
    counts[[40, 30]] = [100_000, 200_000]
    assert placed(counts, 100, 3, 4).sequences <= 100_001


def test_configurations_reach_the_best_mix():
    # By hand: 44 pairs with 56 and three 33 fill a sequence, so the least is 100 + 100 / 3.
    mix, amounts = configurations(np.array([56, 44, 33]), np.array([100.0, 100.0, 100.0]), 100)
    assert amounts.sum() == pytest.approx(100 + 100 / 3, rel=2e-3)
    assert (np.array([56, 44, 33]) @ mix <= 100).all() and (mix @ amounts == pytest.approx(100))
