"""Scoring jobs: apply a stored model to request logs and to whole exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.dates import parse_mail_date
from mailsift.functions.headers import body_compat, header_compat
from mailsift.functions.paths import mailbox_of
from mailsift.functions.requests import request_body, request_is_valid
from mailsift.operators import models
from mailsift.sources.sinks import read_json_responses, write_json_lines, write_parquet_overwrite


def scan_requests(requests: DataFrame) -> DataFrame:
    """``(request_id, body, valid)`` for every delivery; malformed payloads are flagged, not fatal."""
    return requests.select(
        "request_id",
        request_body(F.col("payload")).alias("body"),
        request_is_valid(F.col("payload")).alias("valid"),
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One delivery per ``request_id`` (deliveries sharing an id are copies)."""
    return requests.dropDuplicates(["request_id"])


def score_requests(model, requests: DataFrame) -> DataFrame:
    """``(request_id, body, probability, prediction)`` per distinct request."""
    bodies = distinct_requests(requests).select(
        "request_id", request_body(F.col("payload")).alias("body")
    )
    return models.score(model, bodies, keep=["request_id"])


def predict_requests_batch(spark: SparkSession, requests: DataFrame, model_path: str,
                           output_path: str | None = None) -> DataFrame:
    """Score a request log with the stored model; write responses as JSON lines.

    The model is loaded once on the driver and applied as one projection.  With
    ``output_path`` the written responses are returned (read back), so using the
    result does not score the log a second time.
    """
    model, _ = models.load_model(model_path)
    scored = score_requests(model, requests)
    if not output_path:
        return scored
    write_json_lines(scored, output_path)
    return read_json_responses(spark, output_path)


def score_export(model, export: DataFrame, eol: str = "\n") -> DataFrame:
    """``(file, message_id, probability, prediction)`` for every export row.

    Repeated rows stay; a NULL body keeps its row with NULL probability and prediction.
    """
    msg = F.col("message")
    parsed = export.select("file", header_compat(msg, "Message-ID", eol).alias("message_id"),
                           body_compat(msg).alias("body"))
    return models.score(model, parsed, keep=["file", "message_id"]).drop("body")


def classify_export(spark: SparkSession, export: DataFrame, model_path: str, output_path: str,
                    eol: str = "\n") -> DataFrame:
    """Score every export row with the stored model (see ``score_export``); write the scored table as Parquet."""
    model, _ = models.load_model(model_path)
    return write_parquet_overwrite(score_export(model, export, eol), output_path)


def score_export_with_dates(model, export: DataFrame, eol: str = "\n") -> DataFrame:
    """``(file, sent_at, probability, prediction)`` for every export row."""
    msg = F.col("message")
    parsed = export.select("file", parse_mail_date(header_compat(msg, "Date", eol)).alias("sent_at"),
                           body_compat(msg).alias("body"))
    return models.score(model, parsed, keep=["file", "sent_at"]).drop("body")


def predicted_folder_by_month(scored_export: DataFrame) -> DataFrame:
    """Per month of sending and predicted folder: messages and share of the month.

    ``month`` is the first day of the month (UTC) as a date, NULL for unreadable dates.

    A shift of the shares over months shows mail drifting away from what the
    stored model was trained on.
    """
    # First day of the month of the UTC wall-clock time, whatever the session time zone.
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("sent_at"))
    counts = scored_export.groupBy(F.trunc(F.to_date(utc), "month").alias("month"), "prediction").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages")
    )
    total = F.sum("messages").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("messages") / total)


def folder_confidence(scored: DataFrame, low: float = 0.5) -> DataFrame:
    """Per predicted folder: rows, mean and lowest top probability, and rows whose top probability is below ``low``.

    Rows without a prediction (no usable body) form the NULL group with NULL
    confidences.  The figures show where a confidence threshold would leave
    mail unsorted.
    """
    top = F.array_max(F.col("probability"))
    return scored.groupBy("prediction").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.avg(top).alias("mean_confidence"),
        F.min(top).alias("min_confidence"),
        F.count(F.when(top < low, 1)).cast("bigint").alias("low_confidence"),
    )


def predicted_folder_by_mailbox(scored_export: DataFrame) -> DataFrame:
    """Per mailbox and predicted folder (NULL included): messages and share of the mailbox."""
    counts = scored_export.groupBy(mailbox_of(F.col("file")).alias("mailbox"), "prediction").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages")
    )
    total = F.sum("messages").over(Window.partitionBy("mailbox"))
    return counts.withColumn("share", F.col("messages") / total)
