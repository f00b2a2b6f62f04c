"""Mix sources to target weights with hash thresholds.

Each source gets a budget of words.  Documents have a place between 0 and 1 by a hash; a source takes
those below a threshold.  Histograms of words by hash interval find the threshold: only the interval that
the budget ends in is split further, so nothing is sorted.  What a threshold leaves unspent,
less than one document, buys smaller documents further up by a threshold of its own, and so on.

Everything is DataFrame operations over a narrow table of sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
ROUNDS = 4
END = (1 << 63) - 1
SHIFTS = (51, 39, 0)  # 4,096 intervals, 4,096 in one of them, then single hashes


def n_words(text):
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source):
    """A key that sorts as the source does by code point, NULL last."""
    return F.when(source.isNull(), "t").otherwise(F.concat(F.lit("s"), source))


def place(doc_id, text):
    """63-bit hash of a document."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source_key``, ``source_size`` and ``target`` of each source.

    Weights repeat over the sources in order and share the words of all documents.  A target stops at ``most`` times its
    source's words; the excess goes to the others by weight, until none is above.
    """
    each = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy("source_key")) - 1
    each = each.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int")))
    each = each.withColumn("_most", (F.col("source_size") * most).cast("double")).withColumn("_level", F.col("_most") / F.col("weight"))
    # Sources stop in the order of _level.  With the first k stopped, the rest share what is left at `rate` a unit of weight.
    stopped = Window.orderBy("_level", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(stopped), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(stopped), F.lit(0.0))
    rated = each.withColumn("_rate", left / weight)
    rate = F.min(F.when(F.col("_rate") <= F.col("_level"), F.struct("_level", "_rate"))).over(everything).getField("_rate")
    return rated.withColumn("target", F.least("_most", F.coalesce(rate, F.lit(0.0)) * F.col("weight"))).select(
        "source_key", "source_size", "target")


def _threshold(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash up to which each source can take documents, and what is then left of its budget.

    ``budgets`` has ``source_key``, ``start`` (hash to begin at) and ``budget``; documents above the budget are passed over.
    """
    open_ = budgets.select("source_key", "start", "budget", F.col("budget").alias("_left"), F.lit(None).cast("long").alias("_interval"))
    ends = None
    for i, shift in enumerate(SHIFTS):
        rows = sizes.join(open_, "source_key").where("place >= start AND size <= budget AND size > 0")
        if i:
            rows = rows.where(F.shiftright("place", SHIFTS[i - 1]) == F.col("_interval"))
        counts = rows.groupBy("source_key", F.shiftright("place", shift).alias("_at")).agg(
            F.sum("size").alias("_size"), F.first("start").alias("start"), F.first("budget").alias("budget"), F.first("_left").alias("_all"))
        upto = F.sum("_size").over(Window.partitionBy("source_key").orderBy("_at"))
        counts = counts.withColumn("_upto", upto)
        over = counts.where(F.col("_upto") > F.col("_all")).groupBy("source_key").agg(
            F.min(F.struct("_at", "_upto", "_size", "start", "budget", "_all")).alias("b"))
        if not i:
            spent = counts.groupBy("source_key").agg(F.max("_upto").alias("_spent"))
        open_ = over.select("source_key", "b.start", "b.budget", (F.col("b._all") - F.col("b._upto") + F.col("b._size")).alias("_left"),
                            F.col("b._at").alias("_interval"))
        open_ = stored(open_, "mix-intervals")
    ends = open_.select("source_key", F.col("_interval").alias("_end"), F.col("_left").alias("_rest"))
    return budgets.join(spent, "source_key", "left").join(ends, "source_key", "left").select(
        "source_key", "start", "budget", F.coalesce("_end", F.lit(END)).alias("end"),
        F.when(F.col("_end").isNotNull(), F.col("_rest")).otherwise(F.col("budget") - F.coalesce("_spent", F.lit(0))).alias("rest"))


def mix_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, rounds: int = ROUNDS) -> DataFrame:
    """For each source, whole copies to take of every document and the hash ranges that get one more.

    ``ranges`` lists ``start``, ``end`` (not included) and ``budget``: documents up to that size in the range are taken once more.
    """
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("copies", copies.cast("long"))
    budgets = plan.select("source_key", F.lit(0).cast("long").alias("start"),
                          F.floor(F.col("target") - F.col("copies") * F.col("source_size")).cast("long").alias("budget"))
    found = None
    for _ in range(rounds):
        ends = stored(_threshold(sizes, budgets), "mix-thresholds")
        found = ends if found is None else found.unionByName(ends)
        budgets = ends.where(F.col("end") < END).select(
            "source_key", (F.col("end") + 1).alias("start"), F.col("rest").cast("long").alias("budget"))
    ranges = found.groupBy("source_key").agg(F.collect_list(F.struct("start", "end", "budget")).alias("ranges"))
    return stored(plan.join(ranges, "source_key", "left"), "mix-plan")


def _copies():
    inside = F.exists("ranges", lambda r: (F.col("place") >= r["start"]) & (F.col("place") < r["end"]) & (F.col("size") <= r["budget"]))
    return F.col("copies") + F.coalesce(inside, F.lit(False)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words the mix takes) of every document.

    The same documents give the same mix, however they are partitioned.  A NULL text has no words; a NULL source is a source of its own,
    after all others; documents repeated in full are taken alike; an empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", source_key(F.col("source")).alias("source_key"), n_words(F.col("text")).alias("size"),
                               place(F.col("doc_id"), F.col("text")).alias("place")), "mix-sizes")
    return sizes.join(mix_plan(sizes, weights, most), "source_key").select(
        "doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it, with their own columns."""
    measured = docs.select(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("row"),
                           source_key(F.col("source")).alias("source_key"), n_words(F.col("text")).alias("size"),
                           place(F.col("doc_id"), F.col("text")).alias("place"))
    sizes = stored(measured.select("source_key", "size", "place"), "mix-sizes")
    taken = measured.join(mix_plan(sizes, weights, most), "source_key").withColumn("_n", _copies().cast("int"))
    repeated = taken.where("_n > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return repeated.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])
