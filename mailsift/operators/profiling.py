"""Data-quality reports over exports, file trees, labelled mail and requests.

Each report is one aggregation pass (partial aggregation before the shuffle)
whose output is small: one row per header, column, tag, client or problem file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.config import HEADER_COLUMNS, PARSED_COLUMNS
from mailsift.functions.headers import MAILBOX_MARKER, BODY_MARKER, parse_message
from mailsift.functions.paths import fragment_match_count, is_hidden_path, tag_from_path
from mailsift.functions.requests import request_body


def _unpivot(agg: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str) -> DataFrame:
    """Turn one wide row ``{name}__{field}`` into one row per name (``stack``)."""
    args = []
    for i, name in enumerate(names):
        args.append(F.lit(name))
        args.extend(F.col(f"c{i}__{f}") for f in fields)
    return agg.select(F.stack(F.lit(len(names)), *args).alias(name_col, *fields))


def header_completeness(parsed: DataFrame) -> DataFrame:
    """Per header: rows where it is present (not NULL), blank (``""``) or absent (NULL)."""
    aggs = []
    for i, (_, col) in enumerate(HEADER_COLUMNS):
        c = F.col(col)
        aggs += [
            F.count(c).alias(f"c{i}__present"),
            F.count(F.when(c == "", 1)).alias(f"c{i}__blank"),
            F.count(F.when(c.isNull(), 1)).alias(f"c{i}__absent"),
        ]
    wide = parsed.agg(*aggs)
    names = [name for name, _ in HEADER_COLUMNS]
    out = _unpivot(wide, names, ["present", "blank", "absent"], "header")
    return out.select("header", *[F.col(f).cast("bigint") for f in ["present", "blank", "absent"]])


def parse_mode_disagreement(export: DataFrame, message_col: str = "message", eol: str = "\n") -> DataFrame:
    """Per parsed column: rows whose compat and strict values differ, and one-sided NULLs."""
    msg = F.col(message_col)
    compat = parse_message(msg, eol=eol, mode="compat")
    strict = parse_message(msg, mode="strict")
    pairs = export.select(
        *[c.alias(f"a{i}") for i, c in enumerate(compat)],
        *[c.alias(f"b{i}") for i, c in enumerate(strict)],
    )
    aggs = []
    for i in range(len(PARSED_COLUMNS)):
        a, b = F.col(f"a{i}"), F.col(f"b{i}")
        aggs += [
            F.count(F.when(~a.eqNullSafe(b), 1)).alias(f"c{i}__differ"),
            F.count(F.when(a.isNull() & b.isNotNull(), 1)).alias(f"c{i}__compat_null"),
            F.count(F.when(a.isNotNull() & b.isNull(), 1)).alias(f"c{i}__strict_null"),
        ]
    out = _unpivot(pairs.agg(*aggs), PARSED_COLUMNS, ["differ", "compat_null", "strict_null"], "column")
    return out.select("column", *[F.col(f).cast("bigint") for f in ["differ", "compat_null", "strict_null"]])


def repeated_records(export: DataFrame, key_col: str = "file", value_col: str = "message") -> DataFrame:
    """Keys occurring in more than one row: ``copies`` and distinct ``variants`` (NULL is one value).

    Variants are counted on a SHA-256 of the value, so the distinct step
    shuffles 32-byte digests rather than whole messages.
    """
    digest = F.sha2(F.col(value_col), 256)
    return (
        export.groupBy(key_col)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct(digest) + F.max(F.col(value_col).isNull().cast("int"))).alias("variants"),
        )
        .where(F.col("copies") > 1)
        .select(key_col, F.col("copies").cast("bigint"), F.col("variants").cast("bigint"))
    )


def unparseable_reason(message: Column) -> Column:
    """Why the compat body is NULL: ``null_message``, ``no_filename`` or ``no_nsf``."""
    tail = F.split_part(message, F.lit(MAILBOX_MARKER), F.lit(2))
    return (
        F.when(message.isNull(), F.lit("null_message"))
        .when(~message.contains(MAILBOX_MARKER), F.lit("no_filename"))
        .when(~tail.contains(BODY_MARKER), F.lit("no_nsf"))
    )


def unparseable_messages(export: DataFrame, message_col: str = "message", keep: Sequence[str] = ("file",)) -> DataFrame:
    """Rows whose compat body is NULL, with the reason."""
    reason = unparseable_reason(F.col(message_col))
    return export.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def folder_distribution(parsed: DataFrame, split_col: Column) -> DataFrame:
    """Per tag (NULL its own group): rows, rows with a body, and labelled rows per split set."""
    labelled = F.col("body").isNotNull() & F.col("tag").isNotNull()
    return parsed.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.col("body")).cast("bigint").alias("with_body"),
        F.count(F.when(labelled & (split_col == "train"), 1)).cast("bigint").alias("train_rows"),
        F.count(F.when(labelled & (split_col == "test"), 1)).cast("bigint").alias("test_rows"),
    )


def top_terms_per_group(tokens: DataFrame, group_col: str = "tag", k: int = 20,
                        filtered_col: str = "filtered") -> DataFrame:
    """Per group: the ``k`` most frequent terms (ties by term) with rank and share.

    The ``row_number <= k`` filter lets Spark keep only the top ``k`` rows per
    group in each partition before the window's shuffle.
    """
    counts = (
        tokens.select(group_col, F.explode_outer(F.col(filtered_col)).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy(group_col, "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    # Totals come from the same term counts, so the tokens are computed once.
    totals = counts.groupBy(group_col).agg(F.sum("occurrences").alias("_total"))
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(F.desc("occurrences"), F.asc("term")))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.join(totals, group_col).select(
        group_col,
        F.col("rank").cast("int"),
        "term",
        F.col("occurrences").cast("bigint"),
        (F.col("occurrences") / F.col("_total")).alias("share"),
    )


def request_quality(requests: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Per client: deliveries, distinct requests, repeats, unusable and late requests.

    Deliveries sharing a ``request_id`` are copies, so rows are first reduced
    per ``(client, request_id)`` and then summed per client: two partially
    aggregated shuffles, and a client sending a third of all traffic is still
    spread over many tasks in the first one.
    """
    body = request_body(F.col("payload"))
    late = F.col("received_at") > F.col("sent_at") + F.expr(f"INTERVAL {late_after}")
    per_request = requests.groupBy("client", "request_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(body.isNull().cast("int")).alias("unusable"),
        F.max(F.coalesce(late, F.lit(False)).cast("int")).alias("late"),
    )
    agg = per_request.groupBy("client").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("unusable").alias("unusable"),
        F.sum("late").alias("late"),
    )
    return agg.select(
        "client",
        F.col("deliveries").cast("bigint"),
        F.col("requests").cast("bigint"),
        (F.col("deliveries") - F.col("requests")).cast("bigint").alias("repeated"),
        F.col("unusable").cast("bigint"),
        F.col("late").cast("bigint"),
    )


def skipped_files(listing: DataFrame) -> DataFrame:
    """Files a tree reader leaves out: ``hidden`` names first, else ``empty`` content."""
    reason = (
        F.when(is_hidden_path(F.col("path")), F.lit("hidden"))
        .when(F.col("length") == 0, F.lit("empty"))
    )
    return listing.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def untagged_files(readable: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Readable files whose path matches no category fragment, or more than one."""
    matches = fragment_match_count(F.col("path"), categories)
    return readable.select(
        "path", matches.cast("int").alias("matches"), tag_from_path(F.col("path"), categories).alias("chosen")
    ).where(F.col("matches") != 1)


def undecodable_files(readable: DataFrame) -> DataFrame:
    """Readable files whose bytes are not valid UTF-8 (repaired with U+FFFD on ingest)."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    return readable.where(~valid).select("path", F.col("length").cast("bigint"))
