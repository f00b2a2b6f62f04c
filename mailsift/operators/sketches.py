"""Bounded-memory summaries for corpora too large to count exactly.

Each summary is a mergeable sketch aggregated partially on every partition and
merged once, so memory per task stays fixed however large or skewed the input:

* frequent terms -- ``approx_top_k`` (a frequent-items sketch) whose count error
  is at most about 3.5 / ``max_items_tracked`` of the stream length;
* distinct counts -- ``approx_count_distinct`` (HyperLogLog++) with a chosen
  relative standard deviation;
* quantiles -- ``percentile_approx`` (Greenwald-Khanna summaries), which returns
  values that occur in the data with rank error at most 1 / ``accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.paths import mailbox_of


def approx_top_terms(tokens: DataFrame, k: int = 500, max_items_tracked: int = 16384,
                     filtered_col: str = "filtered") -> DataFrame:
    """About the ``k`` most frequent terms with estimated counts ``(term, occurrences)``."""
    terms = tokens.select(F.explode_outer(F.col(filtered_col)).alias("term")).where(F.col("term").isNotNull())
    top = terms.agg(F.call_function("approx_top_k", F.col("term"), F.lit(k), F.lit(max_items_tracked)).alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("term"), F.col("count").cast("bigint").alias("occurrences")
    )


def approx_distinct_by_group(df: DataFrame, group: str, value: str, log_entries: int = 14) -> DataFrame:
    """``(group, messages, senders)``: exact row count and distinct estimate.

    A theta sketch is exact up to about 2 ** ``log_entries`` values, so small groups have no error.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), log_entries)).cast("bigint").alias("senders"),
    )


def approx_distinct_senders(parsed_export: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per mailbox: messages and the estimated number of distinct ``From`` values."""
    with_box = parsed_export.select(mailbox_of(F.col("file")).alias("mailbox"), "from_addr")
    return approx_distinct_by_group(with_box, "mailbox", "from_addr", log_entries)


def approx_length_quantiles(parsed: DataFrame, group: str = "tag", accuracy: int = 10_000) -> DataFrame:
    """Per group: row count and approximate 50th, 90th and 99th percentile body lengths."""
    length = F.char_length(F.col("body"))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    agg = parsed.where(F.col("body").isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q")
    )
    return agg.select(
        group, "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def request_latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per client: distinct requests with both times, approximate median and 95th percentile delay, exact maximum.

    Delay is ``received_at - sent_at`` in seconds, one value per distinct
    request (deliveries sharing an id are copies).  The 95th percentile and the
    maximum show how long a watermark on ``sent_at`` must wait.
    """
    distinct = requests.dropDuplicates(["request_id"]).where(
        F.col("sent_at").isNotNull() & F.col("received_at").isNotNull()
    )
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))
    seconds = (delay / 1_000_000).alias("delay")
    q = F.percentile_approx(F.col("delay"), [0.5, 0.95], accuracy)
    agg = distinct.select("client", seconds).groupBy("client").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"), q.alias("q"), F.max("delay").alias("max_seconds")
    )
    return agg.select(
        "client", "requests",
        F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"), "max_seconds",
    )
