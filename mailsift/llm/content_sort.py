"""Exact deduplication by sorting contents.

Texts are normalised by deleting ASCII white space, dealt to sorted ranges by
sampled splitters, and sorted within each range, so equal texts are neighbours.
One pass then compares each text in full with the one before it.

The splitters use a short prefix, a hash, the length and the identifier, so what
the sampling sends to the driver is small, and a text that fills a third of the
table spreads over many ranges.  Runs that touch the edge of a range (two a range at
most) are joined up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from mailsift.llm.storage import stored

PREFIX_CHARS = 32


def normalised(text):
    """``text`` without the characters ``[\\x20\\x09-\\x0D]``; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _walk(batches: Iterator[pa.RecordBatch], carried: list[str]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours and drop the normalised text.

    The rows of the run still open wait for its end without their texts unless these are carried.
    """
    part = TaskContext.get().partitionId()
    open_rows: list[pa.RecordBatch] = []
    last = None
    first_run = True

    def closed(rows: list[pa.RecordBatch], at_end: bool) -> Iterator[pa.RecordBatch]:
        size = sum(r.num_rows for r in rows)
        keep = rows[0].column("_id")[0]
        leads = True
        for r in rows:
            yield _out(r, np.full(r.num_rows, size), pa.repeat(keep, r.num_rows), np.arange(r.num_rows) == 0 if leads else
                       np.zeros(r.num_rows, bool), np.full(r.num_rows, first_run or at_end))
            leads = False

    def _out(rows, size, keep, leads, edge):
        columns = [rows.column(c) for c in carried]
        columns += [rows.column("text_sha256"), rows.column("_missing"), rows.column("_order"), keep.cast(pa.int64()),
                    pa.array(size, pa.int64()), pa.array(leads), pa.array(edge),
                    pa.array(np.full(rows.num_rows, part), pa.int32())]
        return pa.RecordBatch.from_arrays(columns, [*carried, "text_sha256", "_missing", "_order", "_keep", "_size", "_leads",
                                                    "_edge", "_part"])

    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("_text")
        changes = np.empty(batch.num_rows, bool)
        changes[0] = last is None or not pc.equal(text[0], last).as_py()
        changes[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        last = text[-1]
        slim = batch.drop_columns(["_text"])
        starts = np.flatnonzero(changes)
        if not len(starts):
            open_rows.append(slim)
            continue
        if starts[0]:
            open_rows.append(slim.slice(0, starts[0]))
        if open_rows:
            yield from closed(open_rows, False)
            first_run = False
        if len(starts) > 1:
            sizes = np.diff(starts)
            whole = slim.slice(starts[0], starts[-1] - starts[0])
            keep = whole.column("_id").take(pa.array(np.repeat(starts[:-1] - starts[0], sizes)))
            edge = np.zeros(whole.num_rows, bool)
            edge[: sizes[0]] = first_run
            yield _out(whole, np.repeat(sizes, sizes), keep, changes[starts[0]: starts[-1]], edge)
            first_run = False
        open_rows = [slim.slice(starts[-1])]
    if open_rows:
        yield from closed(open_rows, True)


def equal_text_groups(docs: DataFrame, carry: list[str] | None = None, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Every row with the group of equal texts it belongs to.

    Returns the columns ``carry`` (default: the identifier) and ``keep_id`` (identifier of
    the row that stays), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the
    normalised text).  The row with the longest original text stays, then the smallest identifier.

    NULL texts count as empty; a NULL identifier comes after all others; of rows repeated
    in full exactly one is kept; an empty table gives an empty result.  Columns of the input that
    are not named are not read, whatever their names.
    """
    carried = [id_column] if carry is None else carry
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = [F.col(c).alias(f"c{i}") for i, c in enumerate(carried)]
    keyed = docs.select(*named, F.col(id_column).alias("_id"), text.alias("_raw"),
                        F.col(id_column).isNull().alias("_missing"), (-F.length(text)).alias("_order"),
                        normalised(F.col(text_column)).alias("_text"))
    keyed = keyed.select(*[c for c in keyed.columns if c != "_raw"], F.substring("_text", 1, PREFIX_CHARS).alias("_prefix"),
                         F.xxhash64("_text").alias("_hash"))
    order = ["_prefix", "_hash", "_order", "_missing", "_id"]
    ranges = keyed.repartitionByRange(*order).sortWithinPartitions("_prefix", "_hash", "_text", *order[2:])
    rows = ranges.select(*[f"c{i}" for i in range(len(carried))], "_id", "_missing", "_order",
                         F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"), "_text")
    kept_columns = [f"c{i}" for i in range(len(carried))]
    schema = StructType([*(rows.schema[c] for c in kept_columns), rows.schema["text_sha256"], rows.schema["_missing"],
                         rows.schema["_order"], StructField("_keep", LongType()), StructField("_size", LongType()),
                         StructField("_leads", BooleanType()), StructField("_edge", BooleanType()),
                         StructField("_part", IntegerType())])
    walked = stored(rows.mapInArrow(lambda batches: _walk(batches, kept_columns), schema), "equal-texts")
    # Two runs a range at most touch an edge, so this table is bounded by the number of ranges.
    edges = walked.where("_edge AND _leads").groupBy(F.col("text_sha256").alias("_sha")).agg(
        F.min(F.struct("_order", F.col("_keep").isNull(), "_keep")).getField("_keep").alias("_first"),
        F.sum("_size").alias("_total"), F.min("_part").alias("_home"))
    joined = walked.join(F.broadcast(edges), F.col("_edge") & (F.col("text_sha256") == F.col("_sha")), "left")
    return joined.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(carried)],
        F.when(F.col("_sha").isNull(), F.col("_keep")).otherwise(F.col("_first")).alias("keep_id"),
        F.coalesce("_total", "_size").alias("group_size"),
        (F.col("_leads") & F.coalesce(F.col("_home") == F.col("_part"), F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all its columns unchanged."""
    groups = equal_text_groups(docs, carry=docs.columns)
    names = groups.columns
    kept = groups.toDF(*[f"k{i}" for i in range(len(names))])
    width = len(docs.columns)
    return kept.where(F.col(f"k{width + 2}")).select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(docs.columns)])
