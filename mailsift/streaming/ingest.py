"""Incremental ingest: new export files and new message files, appended as they land.

The file sources record every file they have read in the checkpoint, and the
Parquet sink commits each micro-batch atomically, so a query stopped at any
point and restarted from its checkpoint neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailsift.plans.ingest import parse_tagged, parse_untagged, tagged_messages
from mailsift.sources.export_csv import read_export_csv_stream
from mailsift.sources.file_tree import list_file_tree_stream


def _start(df, output_path: str, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start(output_path)


def ingest_export_stream(spark: SparkSession, export_folder: str, output_path: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None,
                         name: str | None = None, source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Append parsed rows of every new CSV file of ``export_folder`` to ``output_path``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what
    is there and stop; use ``{"processingTime": "1 minute"}`` to run always).
    """
    raw = read_export_csv_stream(spark, export_folder, max_files_per_trigger=max_files_per_trigger,
                                 options=source_options)
    return _start(parse_untagged(raw), output_path, checkpoint, trigger, name)


def ingest_listing_stream(listing: DataFrame, categories: Sequence[str], output_path: str, checkpoint: str,
                          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append parsed, tagged rows of every readable file that a stream of listing rows brings."""
    return _start(parse_tagged(tagged_messages(listing), categories), output_path, checkpoint, trigger, name)


def ingest_tagged_stream(spark: SparkSession, root: str, categories: Sequence[str], output_path: str,
                         checkpoint: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None, name: str | None = None,
                         max_file_age: str = "36500d",
                         source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Append parsed, tagged rows of every new readable file below ``root``.

    Files landing late with a modification time up to ``max_file_age`` older
    than the newest file seen are still read (see ``list_file_tree_stream``).
    """
    listing = list_file_tree_stream(spark, root, max_files_per_trigger=max_files_per_trigger,
                                    max_file_age=max_file_age, options=source_options)
    return ingest_listing_stream(listing, categories, output_path, checkpoint, trigger, name)
