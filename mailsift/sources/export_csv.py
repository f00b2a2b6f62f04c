"""Untagged mail exports: folders of CSV files with multi-line quoted fields.

An export has a header row; a field may span lines inside quotes and a doubled
quote is a literal quote.  Multi-line CSV cannot be split inside a file, so one
task reads one file: large exports should arrive as many files, and parsing
downstream is a narrow projection that keeps that parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a mail export; every value is text.
EXPORT_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("message", T.StringType())]
)

# A NUL character is not allowed in mail.
NULL_MARKER = "\x00NULL"

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "multiLine": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # Values keep leading and trailing spaces exactly.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # An empty field is an empty string; only this marker, which mail cannot hold, is NULL.
    "nullValue": NULL_MARKER,
    "emptyValue": "",
}


def read_export_csv(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """All CSV files of ``folder`` as one table of string columns, no type inference.

    Without ``schema`` the column names come from the header row.  Files whose
    names start with ``_`` or ``.`` are not read.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(folder)


def read_export_csv_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = EXPORT_SCHEMA,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """New CSV files of ``folder`` as a stream; each file is read once.

    ``options`` go to the file source, e.g. ``cleanSource`` to archive read files.
    """
    reader = spark.readStream.options(**CSV_OPTIONS).options(**(options or {})).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)
