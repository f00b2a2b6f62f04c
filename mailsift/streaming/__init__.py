"""Structured Streaming versions of the ingest and scoring jobs."""

from mailsift.streaming.ingest import ingest_export_stream, ingest_listing_stream, ingest_tagged_stream
from mailsift.streaming.predict import (
    hourly_folder_counts_stream,
    predict_request_stream,
    read_hourly_counts,
)

__all__ = [
    "ingest_export_stream",
    "ingest_listing_stream",
    "ingest_tagged_stream",
    "hourly_folder_counts_stream",
    "predict_request_stream",
    "read_hourly_counts",
]
