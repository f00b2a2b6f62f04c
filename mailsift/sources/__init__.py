"""Readers and writers for mail exports, message-file trees and tables."""

from mailsift.sources.export_csv import EXPORT_SCHEMA, read_export_csv, read_export_csv_stream
from mailsift.sources.file_tree import (
    BINARY_FILE_SCHEMA,
    decode_files,
    list_file_tree,
    list_file_tree_stream,
    readable_files,
    union_depth_scans,
)
from mailsift.sources.sinks import (
    read_json_responses,
    write_json_lines,
    write_parquet_overwrite,
)
from mailsift.sources.tables import read_table

__all__ = [
    "EXPORT_SCHEMA",
    "read_export_csv",
    "read_export_csv_stream",
    "BINARY_FILE_SCHEMA",
    "decode_files",
    "list_file_tree",
    "list_file_tree_stream",
    "readable_files",
    "union_depth_scans",
    "read_json_responses",
    "write_json_lines",
    "write_parquet_overwrite",
    "read_table",
]
