"""Who matters in the mail: people ranked by the mail they get from others who get much mail themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.parse import parse_headers
from mailsift.session import scratch_path
from mailsift.sources.sinks import write_parquet_overwrite

ADDRESS = r"[\p{L}\p{Nd}_.%+-]++@[\p{L}\p{Nd}_-]+(?:\.[\p{L}\p{Nd}_-]+)+"
PASSED_ON = 0.85  # share of a person's rank that goes to those they write to
STEPS = 5  # between two writes of the ranks
LEAST_CHANGE = 1e-5  # the ranks are settled when no one gains more than this share in so many steps


def addresses(header: Column) -> Column:
    """All mail addresses in ``header``, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(header, F.lit(ADDRESS), F.lit(0)), F.lower)


def mail_between(export: DataFrame) -> DataFrame:
    """``(sender, recipient, messages)`` for every two people of whom one wrote to the other.

    Rows with the same file and message count once; they are compared by digest, so no text is exchanged.  Mail to oneself doesn't count.
    """
    people = parse_headers(export, mode="strict", keep=("file", "message")).select(
        "file", F.sha2("message", 256).alias("digest"), F.get(addresses(F.col("from_addr")), F.lit(0)).alias("sender"),
        F.array_distinct(addresses(F.col("to_addrs"))).alias("recipients"))
    each = people.where("sender IS NOT NULL").dropDuplicates(["file", "digest"]).select("sender", F.explode("recipients").alias("recipient"))
    return each.where("sender != recipient").groupBy("sender", "recipient").agg(F.count(F.lit(1)).alias("messages"))


def rank_correspondents(export: DataFrame) -> DataFrame:
    """``(address, received, sent, rank)`` of everyone who wrote to or heard from someone else; the ranks sum to 1.

    A rank is what a reader has who follows the mail at random: from each person to one they wrote to, in proportion to the messages, and in 15 of 100
    steps, or from people who wrote to nobody, to anyone.  As those jumps reach all alike, ranks are worked out without them, as 1 plus what
    others pass on, and brought to a sum of 1 at the end.  Every step is a join and an aggregation over pairs of people.
    """
    spark = export.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_parquet_overwrite(df, scratch_path(spark, name))

    pairs = stored(mail_between(export), "mail-between")
    none = F.lit(0).cast("bigint")
    sides = F.inline(F.array(F.struct(F.col("sender").alias("address"), none.alias("received"), F.col("messages").alias("sent")),
                             F.struct(F.col("recipient").alias("address"), F.col("messages").alias("received"), none.alias("sent"))))
    people = stored(pairs.select(sides).groupBy("address").agg(F.sum("received").alias("received"), F.sum("sent").alias("sent")), "people")
    shares = stored(pairs.join(people.select(F.col("address").alias("sender"), "sent"), "sender").select(
        "sender", F.col("recipient").alias("address"), (F.col("messages") / F.col("sent")).alias("share")), "mail-shares")

    ranks = people.select("address", F.lit(1.0).alias("rank"))
    while True:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(STEPS):
            passed = shares.join(ranks.withColumnRenamed("address", "sender"), "sender").groupBy("address").agg(F.sum(F.col("rank") * F.col("share")).alias("passed"))
            ranks = people.select("address").join(passed, "address", "left").select(
                "address", (1 + PASSED_ON * F.coalesce("passed", F.lit(0.0))).alias("rank"))
        ranks = stored(ranks.join(before, "address"), "ranks")
        change, total = ranks.agg(F.max(F.col("rank") / F.col("before") - 1), F.sum("rank")).first()
        ranks = ranks.drop("before")
        if change is None or change <= LEAST_CHANGE:
            return people.join(ranks, "address").select("address", "received", "sent", (F.col("rank") / F.lit(total)).alias("rank"))
