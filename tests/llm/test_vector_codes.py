"""Codes and codebooks against a plain Python version without blocks or boxes."""

import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from mailsift.llm.vector_codes import compress_vectors, curve_order, hilbert_keys, nearest, shortlists, with_label_errors


def by_hand(rows, rounds=6):
    """``{(vec_id, label): [(code, error), ...]}`` and the codebooks, with Python integers only."""
    kept = [r for r in rows if r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    longest = max((len(r[2]) for r in kept), default=0)
    width = max(1, -(-longest // 8))
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    ints = [[math.floor(4096 * x) for x in r[2]] + [0] * (8 * width - len(r[2])) for r in kept]
    parts = [[v[p * width: (p + 1) * width] for v in ints] for p in range(8)]
    books = [[list(v) for v in parts[p][:16]] for p in range(8)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(8):
            members = defaultdict(list)
            for part in parts[p]:
                members[assign(part, books[p])[1]].append(part)
            for e, found in members.items():
                books[p][e] = [sum(column) // len(found) for column in zip(*found)]
    result = defaultdict(list)
    for i, r in enumerate(kept):
        found = [assign(parts[p][i], books[p]) for p in range(8)]
        result[r[0], r[1]].append((bytes(e for _, e in found), sum(d for d, _ in found)))
    return {k: sorted(v) for k, v in result.items()}, books


def found(df):
    codes, books = compress_vectors(df)
    result = defaultdict(list)
    for r in codes.collect():
        result[r["vec_id"], r["label"]].append((bytes(r["code"]), r["error"]))
    return {k: sorted(v) for k, v in result.items()}, books.tolist()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_tables(spark, sf):
    df = spark.read.parquet(data_dir(sf) + "/embeddings.parquet").repartition(3)
    assert found(df) == by_hand([(r["vec_id"], r["label"], r["embedding"]) for r in df.collect()])


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    same = [0.5, -0.25, 0.125, 1.0, -1.0, 0.0, 2.0, -2.0, 0.3]
    rows = [(i, i % 3 if i % 4 else None, [math.sin(i * 7 + k) for k in range(9)]) for i in range(40)]
    rows += [(100 + i, 1, same) for i in range(700)] + [(7, 0, same), (7, 0, same), (None, None, same), (None, 2, [0.1] * 9)]
    rows += [(3, 1, None), (4, 1, [None] + same[1:]), (5, 1, [nan] + same[1:]), (6, 1, [inf] + same[1:]), (50, 1, []), (51, 1, [0.7])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, label int, embedding array<double>, code string, error int").repartition(3)
    assert found(df) == by_hand(rows)
    few = df.where("vec_id in (0, 1, 3)")
    assert found(few) == by_hand([r for r in rows if r[0] in (0, 1, 3)])
    nothing, books = compress_vectors(df.where("false"))
    assert nothing.count() == 0 and books.size == 0


def test_errors_by_label(spark):
    rows = [(1, None, b"", 5), (2, None, b"", 6), (3, 1, b"", 7), (4, 2, b"", 0), (5, 1, b"", 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, label int, code binary, error bigint")
    assert {r["vec_id"]: r["label_error"] for r in with_label_errors(df).collect()} == {1: 11, 2: 11, 3: 8, 4: 0, 5: 8}


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (5, 2), (1, 6)])
def test_curve_visits_every_cell_once_and_steps_to_neighbours(axes, bits):
    cells = np.indices((1 << bits,) * axes).reshape(axes, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(cells.shape[1]))
    path = cells[:, np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def test_shortlists_hold_every_nearest_entry():
    draw = np.random.default_rng(5)
    for _ in range(30):
        parts = draw.integers(-50, 50, (1, 4)) + draw.integers(-9, 9, (40, 4))
        entries = draw.integers(-60, 60, (16, 4))
        possible = shortlists(parts.min(axis=0)[None], parts.max(axis=0)[None], entries)[0]
        assert possible[nearest(parts, entries)[0]].all()
    assert sorted(curve_order(parts)) == list(range(40))
