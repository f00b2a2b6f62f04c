"""Deal documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a 128-bit key: a hash of the text, then a hash of the
identifier.  Rounds of exact byte counts narrow down where each shard must begin: a
round splits only the key intervals that still hold a boundary, until every boundary is
within tolerance.  With the boundaries known, the documents are exchanged once, texts included.

Equal texts are neighbours in this order, so they share a shard unless a boundary falls between them;
a text that fills several shards is split by identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.storage import stored

KEY_DIGITS = 32
STEP_DIGITS = 3  # 4,096 intervals for each one that is split
ROW_OVERHEAD = 8


def _hex(column):
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def keyed_sizes(docs: DataFrame) -> DataFrame:
    """Every document with its size in bytes and its 128-bit key (hexadecimal)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        "text",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.concat(_hex(F.xxhash64(text)), _hex(F.xxhash64("doc_id"))).alias("key"),
    )


def splitters(keys: DataFrame, shards: int, tolerance: float = 0.001) -> list[str]:
    """Keys at which shards 1 to ``shards`` - 1 begin; empty for an empty table.

    Each is within ``tolerance`` of a shard's size from its ideal place, or as near as whole rows allow.
    A round brings at most 4,096 counts a boundary to the driver, whatever the table's size.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    targets = {i: total * i / shards for i in range(1, shards)}
    most = tolerance * total / shards
    place = {i: ("", 0) for i in targets}  # interval that holds the boundary, and the bytes before it
    found: dict[int, str] = {}
    for digits in range(STEP_DIGITS, KEY_DIGITS + STEP_DIGITS, STEP_DIGITS):
        digits = min(digits, KEY_DIGITS)
        opened = {place[i][0] for i in targets if i not in found}
        if not opened:
            break
        rows = keys
        if digits > STEP_DIGITS:
            rows = keys.where(F.substring("key", 1, len(next(iter(opened)))).isin(*opened))
        counts = rows.groupBy(F.substring("key", 1, digits).alias("interval")).agg(F.sum("size").alias("size")).collect()
        inside: dict[str, list[tuple[str, int]]] = {}
        width = len(next(iter(opened)))
        for row in sorted(counts):
            inside.setdefault(row["interval"][:width], []).append((row["interval"], row["size"]))
        for i in [i for i in targets if i not in found]:
            prefix, below = place[i]
            for interval, size in inside[prefix]:
                if below + size >= targets[i]:
                    break
                below += size
            before, after = targets[i] - below, below + size - targets[i]
            if min(before, after) <= most or digits == KEY_DIGITS:
                # "g" sorts after every hexadecimal digit: the place just behind the interval.
                found[i] = interval if before <= after else interval + "g"
            place[i] = (interval, below)
    return [found[i] for i in sorted(found)]


def assign_shards(docs: DataFrame, keys: DataFrame, bounds: list[str]) -> DataFrame:
    """Keyed ``docs`` with ``shard`` and ``slot``, the gapless place of the row in its shard.

    Rows of a shard are in the order of a hash of their identifier.  Places come from counts of 4,096
    parts of each shard, taken from the ``keys`` of the same documents, so no task sorts a whole shard.
    """
    shard = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<string>"), lambda b: b <= F.col("key")))
    order = F.substring("key", 17, 16)
    parts = {"shard": shard.cast("int"), "_order": order, "_part": F.substring(order, 1, STEP_DIGITS)}
    dealt = docs.withColumns(parts)
    counts = keys.withColumns(parts).groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order", "doc_id", "key", "size"))
    return (dealt.withColumn("_place", place).join(bases, ["shard", "_part"])
            .withColumn("slot", (F.col("_base") + F.col("_place") - 1).cast("long")).drop("_part", "_order", "_base", "_place"))


def shard_documents(docs: DataFrame, shards: int = 24, tolerance: float = 0.001) -> DataFrame:
    """Every document with its text, shard and slot, sizes of shards near equal.

    Returns ``doc_id``, ``text``, ``size``, ``shard``, ``slot`` and ``text_crc32``, a checksum of the text as it was dealt.
    A NULL text has no bytes; a NULL identifier is hashed like any other value; repeated rows
    count each time; an empty table gives an empty result.  Other columns are not read.
    """
    keyed = keyed_sizes(docs)
    keys = stored(keyed.select("size", "key"), "shard-keys")
    dealt = assign_shards(keyed, keys, splitters(keys, shards, tolerance)).drop("key")
    return dealt.withColumn("text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
