"""Link documents whose word shingles overlap, without missing a pair.

1. The rarest shingles find who may be linked.  Order all shingles from rare to frequent.  Two sets of which one shares at least T shingles with the
   other have one in common among the first ``size - T + 1`` of each.  Documents that share such a shingle are candidates; chains of them form
   candidate groups, and no link leaves its group.  A passage that many documents share comes last in the order, so it makes no candidates
   unless it fills most of a document.
2. A T-occurrence search finds the links in each group.  Each set asks an inverted index for the sets that occur in at least T of its
   lists.  Following DivideSkip, only the shorter lists are merged, and the sets found there are looked up in the long ones by binary
   search.  Groups of many sets or of long ones are dealt to pairs of blocks, so no task holds a group.
3. Connected components of the links are the result.

Equal sets are one node throughout, so copies are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.components import connected
from mailsift.llm.storage import stored
from mailsift.llm.words import slices, split_words

COUNTED = 2.5  # shingles whose frequency is counted, as a multiple of those in which linked sets can differ
TASK_SETS = 128  # sets in a search task of small groups, and least size of a block
TASK_SHINGLES = 1 << 23  # shingles in a search task, which needs some 50 bytes for each; only two sets longer than that exceed it
PROBES = 1 << 20  # binary searches at a time
MOST_BROADCAST_ROWS = 1_000_000

U = np.uint64
A, B, C, D = (U(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> U(32))) * A
    x = (x ^ (x >> U(29))) * B
    return x ^ (x >> U(32))


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``n``-word shingles of each text, A to Z lower-cased.

    A text with fewer words is one shingle; a text without words has none.
    """
    import xxhash

    words = split_words(texts, lower=True)
    vocabulary = words.vocabulary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary), np.uint64, len(vocabulary))[words.codes]
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(n):
        rolled[: len(hashes) - i] = mixed(rolled[: len(hashes) - i] * C + hashes[i:] + D)
    sets = []
    for a, b in zip(words.starts[:-1], words.starts[1:]):
        if b - a >= n:
            sets.append(np.unique(rolled[a: b - n + 1]))
        elif b > a:
            short = U(b - a)
            for h in hashes[a:b]:
                short = mixed(np.array([short], np.uint64) * C + h + D)[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """Signed 64-bit number of a set; equal sets have equal ones."""
    with np.errstate(over="ignore"):
        total = mixed(shingles).sum(dtype=np.uint64) * A + U(len(shingles))
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])


def countable(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles to count for a set, and how many of them, the most frequent ones, to leave out afterwards.

    Only a fixed part of all possible shingles, those with small hashes, is put in order of frequency; the others follow in order of their hashes.  A
    set that has too few of the first kind adds some of the others and leaves none out.
    """
    first = len(shingles) + -percent * len(shingles) // 100 + 1
    small = int(np.searchsorted(shingles, U(min(2**64 - 1, int(COUNTED * (100 - percent) / 100 * 2**64)))))
    return shingles[: max(first, small)], max(0, small - first)


def _keys(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), n)
        columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_key, sets), pa.int64()),
                   pa.array([countable(s, percent)[1] for s in sets], pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "node", "left_out"])


def _counted_shingles(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in slices(batches, "text"):
        nodes, found = [], []
        for shingles in shingle_sets(batch.column("text"), n):
            node = set_key(shingles)
            if len(shingles) and node not in seen:
                seen.add(node)
                found.append(countable(shingles, percent)[0])
                nodes.append(np.full(len(found[-1]), node, np.int64))
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(nodes))], ["shingle", "node"])


def candidate_edges(texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of sets, ``node`` and ``head``, whose chains join all sets that share one of their rarest shingles.

    ``classes`` has ``node`` and ``left_out`` of every set.  Shingles of a single set are dropped as soon as they are counted.
    """
    rows = texts.select("text").mapInArrow(lambda b: _counted_shingles(b, words, percent), "shingle bigint, node bigint")
    sharing = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    shared = rows.repartition("shingle").distinct().withColumn("sharing", sharing).where("sharing > 1")
    frequent_first = Window.partitionBy("node").orderBy(F.desc("sharing"), F.desc("shingle"))
    rarest = shared.join(classes.select("node", "left_out"), "node").withColumn("place", F.row_number().over(frequent_first)).where("place > left_out")
    head = F.min("node").over(Window.partitionBy("shingle"))
    return rarest.select("node", head.alias("head")).where("node != head").distinct()


def search(sets: list[np.ndarray], side: np.ndarray | None, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the smallest position it is linked with through others, and the copies of the sets it is linked with.

    Only sets on different sides are compared, or all if no sides are given.
    """
    count = len(sets)
    root, links = np.arange(count), np.zeros(count, np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    shingles, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), sizes)
    entries = np.sort(token * count + owner)  # all lists, one after another, each sorted by set
    lists = np.searchsorted(entries, np.arange(len(shingles) + 1) * count)
    lengths = np.diff(lists)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    for q in range(count):
        mine = token[starts[q]: starts[q + 1]]
        least = -(-percent * len(mine) // 100)  # T: a linked set shares at least so many
        mine = mine[np.argsort(lengths[mine], kind="stable")]
        # The long lists: with L of them set aside, a linked set is still in T - L of the others.
        aside = least - 1
        short, long_ = mine[: len(mine) - aside], mine[len(mine) - aside:]
        short = short[lengths[short] > 1]
        if not len(short):
            continue
        merged = np.concatenate([entries[lists[t]: lists[t + 1]] for t in short]) % count
        merged = merged[merged > q]
        found, times = np.unique(merged, return_counts=True)
        fits = (100 * sizes[found] >= percent * sizes[q]) & (100 * sizes[q] >= percent * sizes[found])
        if side is not None:
            fits &= side[found] != side[q]
        found, times = found[fits], times[fits]
        if not len(found):
            continue
        shared, step = times, max(1, PROBES // len(found))
        for some in (long_[i: i + step] for i in range(0, len(long_), step)):
            probes = (some[:, None] * count + found[None, :]).ravel()
            at = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
            shared = shared + (entries[at] == probes).reshape(len(some), len(found)).sum(axis=0)
        linked = found[100 * shared >= percent * (sizes[q] + sizes[found] - shared)]
        links[q] += copies[linked].sum()
        links[linked] += copies[q]
        for other in linked:
            a, b = top(q), top(int(other))
            root[max(a, b)] = min(a, b)
    return np.array([top(i) for i in range(count)], np.int64), links


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), n)
        same = pa.array([set_key(s) == node for s, node in zip(sets, batch.column("node").to_pylist())])
        rest = [c for c in batch.schema.names if c != "text"]
        out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array([s.tobytes() for s in sets], pa.binary())], [*rest, "shingles"])
        yield out.filter(same)


def _unnamed_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), n)
        yield pa.RecordBatch.from_arrays([pa.array(map(set_key, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def link_groups(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """The group of linked documents that each document belongs to.

    Two documents are linked when their sets of ``words``-word shingles share at least ``percent`` of a hundred of their union.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest identifier reachable by links) and ``n_links`` (documents it is linked with).

    A NULL or empty text has no shingles and is linked with nothing.  A row with a NULL identifier gets the group of its text; a group without any other has a
    NULL one.  Repeated rows are copies of each other.  An empty table gives an empty result.  Sets are told apart by 64-bit hashes.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    keys = stored(texts.mapInArrow(lambda b: _keys(b, words, percent), f"doc_id {kind}, n_shingles bigint, node bigint, left_out bigint"), "set-keys")
    classes = keys.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("left_out").alias("left_out"), F.first("n_shingles").alias("size"))
    classes = stored(classes, "set-classes")
    groups = connected(stored(candidate_edges(texts, classes, words, percent), "candidate-edges"))
    candidates = stored(groups.join(classes, "node"), "candidate-groups")

    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("held"))
    members = stored(candidates.join(sizes, "component"), "candidates")
    count, held, nameless = members.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0)), F.count_if(F.col("first_id").isNull())).first()
    small = F.broadcast(members) if count <= MOST_BROADCAST_ROWS else members
    wanted = ["node", "component", "members", "held", "copies"]
    found = texts.join(small, texts["doc_id"] == F.col("first_id")).select("text", *wanted)
    kept = "node bigint, component bigint, members bigint, held bigint, copies bigint, shingles binary"
    sets = found.mapInArrow(lambda b: _sets(b, words), kept)
    if nameless:
        unnamed = texts.where("doc_id IS NULL").select("text").mapInArrow(lambda b: _unnamed_sets(b, words), "node bigint, shingles binary")
        sets = sets.union(unnamed.join(members.where("first_id IS NULL"), "node").select(*wanted, "shingles"))
    sets = sets.dropDuplicates(["node"])

    # Each pair of a group's blocks is a task of its own.  A group of m sets has about sqrt(m) / 2.5 blocks, or more if its sets are long.  Small groups share tasks.
    large = (F.col("members") > TASK_SETS) | (F.col("held") > TASK_SHINGLES)
    needed = F.greatest(F.ceil(F.sqrt("members") / 2.5), F.ceil(2 * F.col("held") / TASK_SHINGLES))
    blocks = F.when(large, F.least("members", needed)).otherwise(1).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("blocks", blocks).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    buckets = max(1, count // TASK_SETS, 4 * held // TASK_SHINGLES)
    task = F.when(large, F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))).otherwise(F.pmod("component", F.lit(buckets)))

    def linked(table):
        table = table.sort_by("node")
        shingles = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        side = table["block"].to_numpy() if table["block"][0] != table["other"][0] else None
        root, links = search(shingles, side, table["copies"].to_numpy(), percent)
        return pa.table({"node": table["node"], "root": table["node"].take(pa.array(root)), "links": links})

    links = dealt.select(task.alias("task"), "node", "block", "other", "copies", "shingles").groupBy("task").applyInArrow(
        linked, "node bigint, root bigint, links bigint")
    links = stored(links, "links")
    groups = stored(connected(links.select("node", "root").where("node != root").distinct()), "groups")
    named = groups.join(classes, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    others = links.groupBy("node").agg(F.sum("links").alias("others"))
    described = classes.join(groups.join(named, "component").select("node", "component_id"), "node", "left").join(others, "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("component_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return keys.join(described, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_linked(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of linked ones: the one with the smallest identifier.

    All rows with that identifier stay, and so do rows with a NULL one.
    """
    dropped = link_groups(docs, words, percent).where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
