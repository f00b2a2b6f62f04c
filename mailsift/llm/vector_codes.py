"""Compress vectors to short codes: each eighth of a vector becomes the number of the nearest of sixteen codebook entries.

Components become integers first, so codes, errors and codebooks are exact and do not depend on how rows are spread over tasks.

Vectors are written once as flat chunks.  In a chunk, the parts at one position are sorted along a Hilbert curve and cut into blocks of neighbours; a block
stores the box around its parts and their sum.  In each round the distances from the codebook's entries to a box tell which entries can be nearest to anything
in it.  If only one can, the block's sum goes to it whole; otherwise only the entries of this shortlist are compared with the parts.  A round sends
nothing but counts and sums by entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
MOST = (1 << 27) - 1  # squared distances of scaled components up to this size fit 64 bits
CHUNK_VALUES = 1 << 21
BLOCK = 64
CURVE_BITS = 60


class Codes(NamedTuple):
    vectors: DataFrame  # vec_id, label, code (a byte for each part) and error
    codebooks: np.ndarray  # part, entry, position in the part


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on a Hilbert curve through a grid of ``bits`` bits a side; ``points`` has one row per axis.

    Works on whole axes at a time, from the coarsest bit to the finest: the half of the grid that a point lies in decides how the curve is turned inside it.
    """
    x = points.astype(np.uint64)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for axis in x:
            upper = (axis >> np.uint64(bit)) & np.uint64(1) == 1
            swapped = np.where(upper, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            if axis is not x[0]:
                axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << np.uint64(1) | (axis >> np.uint64(bit)) & np.uint64(1)
    return keys


def curve_order(parts: np.ndarray) -> np.ndarray:
    """Order of the rows along a Hilbert curve through the axes on which they spread most."""
    spread = np.ptp(parts, axis=0)
    axes = np.argsort(-spread, kind="stable")[:CURVE_BITS // 4]
    bits = min(16, CURVE_BITS // len(axes))
    cells = (parts[:, axes] - parts[:, axes].min(axis=0)) * ((1 << bits) - 1) // np.maximum(spread[axes], 1)
    return np.argsort(hilbert_keys(cells.T, bits), kind="stable")


def scaled(vectors: pa.Array, size: int) -> np.ndarray:
    """Components times ``SCALE``, rounded down, one row per vector; shorter vectors end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    result = np.zeros((len(vectors), size), np.int32)
    result[np.arange(size) < lengths[:, None]] = np.clip(np.floor(values * SCALE), -MOST, MOST)
    return result


def _chunk(batches: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    parts = scaled(table["vector"].chunk(0), size).reshape(len(table), PARTS, -1).astype(np.int64)
    orders = np.array([curve_order(parts[:, p]) for p in range(PARTS)])
    flat = np.stack([parts[order, p] for p, order in enumerate(orders)])
    starts = np.arange(0, len(table), BLOCK)
    boxes = [np.minimum.reduceat(flat, starts, axis=1), np.maximum.reduceat(flat, starts, axis=1), np.add.reduceat(flat, starts, axis=1)]
    data = [flat.astype(np.int32), orders.astype(np.int32), np.stack(boxes)]
    whole = [pa.ListArray.from_arrays([0, len(table)], table[name].chunk(0)) for name in ("vec_id", "label")]
    return pa.RecordBatch.from_arrays([*whole, *(pa.array([d.tobytes()], pa.binary()) for d in data)], ["vec_id", "label", "flat", "orders", "boxes"])


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    most = max(1, CHUNK_VALUES // size)
    waiting, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part, batch = batch.slice(0, most - rows), batch.slice(most - rows)
            waiting.append(part)
            rows += part.num_rows
            if rows == most:
                yield _chunk(waiting, size)
                waiting, rows = [], 0
    if waiting:
        yield _chunk(waiting, size)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the nearest entry, the first of equally near ones, and its squared distance."""
    gaps = parts[:, None] - entries
    distances = np.einsum("ijk,ijk->ij", gaps, gaps)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(parts)), best]


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a point in it: those no farther at best than another is at worst."""
    below, above = low[:, None] - entries, entries - high[:, None]
    at_best = np.maximum(np.maximum(below, above), 0)
    at_worst = np.maximum(np.abs(below), np.abs(above))
    return np.einsum("ijk,ijk->ij", at_best, at_best) <= np.einsum("ijk,ijk->ij", at_worst, at_worst).min(axis=1)[:, None]


def _opened(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Each chunk's row with its parts, orders, and the low ends, high ends and sums of its blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            flat, orders, boxes = (np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in
                                   (("flat", np.int32), ("orders", np.int32), ("boxes", np.int64)))
            width = size // PARTS
            yield batch.slice(i, 1), flat.reshape(PARTS, -1, width), orders.reshape(PARTS, -1), boxes.reshape(3, PARTS, -1, width)


def _gathered(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many parts of a task each entry is nearest to, and their sum."""
    counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for _, flat, _, (low, high, total) in _opened(batches, PARTS * books.shape[2]):
        for p, entries in enumerate(books):
            possible = shortlists(low[p], high[p], entries)
            for block, choice in enumerate(possible):
                choice = np.flatnonzero(choice)
                parts = flat[p, block * BLOCK: (block + 1) * BLOCK]
                if len(choice) == 1:
                    counts[p, choice[0]] += len(parts)
                    sums[p, choice[0]] += total[p, block]
                    continue
                best = choice[nearest(parts.astype(np.int64), entries[choice])[0]]
                counts[p] += np.bincount(best, minlength=len(entries))
                np.add.at(sums[p], best, parts)
    part, entry, place = np.indices(books.shape).reshape(3, -1)
    yield pa.RecordBatch.from_arrays([pa.array(a) for a in (part, entry, place, np.repeat(counts, books.shape[2]), sums.ravel())],
                                     ["part", "entry", "place", "n", "total"])


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row, flat, orders, (low, high, _) in _opened(batches, PARTS * books.shape[2]):
        codes, errors = np.zeros((flat.shape[1], PARTS), np.uint8), np.zeros(flat.shape[1], np.int64)
        for p, entries in enumerate(books):
            for block, choice in enumerate(shortlists(low[p], high[p], entries)):
                choice, place = np.flatnonzero(choice), slice(block * BLOCK, (block + 1) * BLOCK)
                best, distance = nearest(flat[p, place].astype(np.int64), entries[choice])
                codes[orders[p, place], p] = choice[best]
                errors[orders[p, place]] += distance
        code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARTS), len(codes), [None, pa.py_buffer(codes)]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([row.column("vec_id").flatten(), row.column("label").flatten(), code, pa.array(errors)],
                                         ["vec_id", "label", "code", "error"])


def whole_vector(vector: Column) -> Column:
    """True for a vector whose components are all numbers."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(known, F.lit(False))


def compress_vectors(vectors: DataFrame, vector: str = "embedding", rounds: int = ROUNDS) -> Codes:
    """Learn a codebook for each of eight parts of the vectors and code every vector with them.

    Vectors that are NULL or hold NULL or non-finite components are left out.  A codebook starts from the vectors with the smallest ``vec_id`` (for equal ones, the
    smaller vector; NULL last), as many as there are up to sixteen.  An entry to which no part is nearest stays as it is.  ``error`` is the squared distance between
    a vector's scaled components and its entries.

    Components beyond 32,767 count as that.  If lengths differ or are not a multiple of eight, vectors count as ending in zeros.  Repeated rows are coded one by
    one.  Without usable vectors there are no codes and the codebooks are empty.  Columns other than ``vec_id``, ``label`` and ``vector`` are not read.
    """
    rows = vectors.select("vec_id", "label", F.col(vector).alias("vector")).where(whole_vector(F.col("vector")))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(1, -(-longest // PARTS)) * PARTS
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(ENTRIES).toArrow()["vector"].combine_chunks()
    books = scaled(first, size).reshape(len(first), PARTS, size // PARTS).transpose(1, 0, 2).astype(np.int64)
    id_type, label_type = (rows.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    chunks = stored(rows.mapInArrow(lambda batches: _chunks(batches, size),
                                    f"vec_id array<{id_type}>, label array<{label_type}>, flat binary, orders binary, boxes binary"), "vector-chunks")
    for _ in range(rounds if len(first) else 0):
        books = _moved(chunks, books)
    codes = chunks.mapInArrow(lambda batches: _coded(batches, books), f"vec_id {id_type}, label {label_type}, code binary, error bigint")
    return Codes(codes, books)


def _moved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry in the middle of its parts.  One row for each component of an entry comes back, whatever the number of vectors."""
    gathered = chunks.select("flat", "orders", "boxes").mapInArrow(
        lambda batches: _gathered(batches, books), "part bigint, entry bigint, place bigint, n bigint, total bigint")
    moved = books.copy()
    sums = gathered.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    for part, entry, place, n, total in sums.where("n > 0").collect():
        moved[part, entry, place] = int(total) // n
    return moved


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error of all vectors with an equal label; NULL labels are equal.

    Codes and sums are written first, so Spark knows from the sums' size whether to send them to every task or to join by label and split large labels.
    """
    codes = stored(codes, "vector-codes")
    sums = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sums, codes["label"].eqNullSafe(sums["of"])).drop("of")
