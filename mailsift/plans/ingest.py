"""Ingest jobs: raw mail (CSV exports, trees of message files) to parsed Parquet tables.

Both jobs are a scan followed by one projection (parse and tag) and a write:
no shuffle, so they scale with the number of input files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.headers import parse_message
from mailsift.functions.paths import tag_from_path
from mailsift.session import ensure_parallelism
from mailsift.sources.export_csv import read_export_csv
from mailsift.sources.file_tree import decode_files, list_file_tree, readable_files
from mailsift.sources.sinks import write_parquet_overwrite


def categories_from_rules(rules: DataFrame) -> list[str]:
    """Category fragments of a ``(priority, fragment)`` rule table, lowest priority first."""
    rows = rules.orderBy("priority", "fragment").select("fragment").collect()
    return [r["fragment"] for r in rows]


def parse_untagged(raw: DataFrame, eol: str = "\n", mode: str = "compat", message_col: str = "message") -> DataFrame:
    """Sixteen parsed columns and ``tag = ''`` (untagged, never NULL)."""
    return raw.select(*parse_message(F.col(message_col), eol=eol, mode=mode), F.lit("").alias("tag"))


def parse_tagged(files: DataFrame, categories: Sequence[str], eol: str = "\r", mode: str = "compat") -> DataFrame:
    """Sixteen parsed columns, ``file`` and the ``tag`` its path carries."""
    return files.select(
        *parse_message(F.col("message"), eol=eol, mode=mode),
        F.col("file"),
        tag_from_path(F.col("file"), categories).alias("tag"),
    )


def ingest_untagged_export(spark: SparkSession, export_folder: str, output_path: str,
                           eol: str = "\n", mode: str = "compat") -> DataFrame:
    """Read every CSV file of the export, parse it, and replace the parsed untagged table."""
    raw = ensure_parallelism(read_export_csv(spark, export_folder))
    return write_parquet_overwrite(parse_untagged(raw, eol, mode), output_path)


def tagged_messages(listing: DataFrame) -> DataFrame:
    """``(file, message)`` of the readable files of a tree listing."""
    return decode_files(readable_files(listing))


def ingest_tagged_files(listing: DataFrame, categories: Sequence[str], output_path: str,
                        eol: str = "\r", mode: str = "compat") -> DataFrame:
    """Parse and tag each readable file of a tree listing, and replace the parsed tagged table."""
    return write_parquet_overwrite(parse_tagged(tagged_messages(listing), categories, eol, mode), output_path)


def ingest_tagged_tree(spark: SparkSession, roots: str | Sequence[str], categories: Sequence[str],
                       output_path: str, eol: str = "\r", mode: str = "compat") -> DataFrame:
    """List the tree once, parse and tag each readable file, and replace the parsed tagged table."""
    return ingest_tagged_files(ensure_parallelism(list_file_tree(spark, roots)), categories, output_path, eol, mode)


def table_summary(name: str, table: DataFrame) -> DataFrame:
    """``(name, rows, null_body, null_tag)`` of a written parsed table."""
    return table.agg(
        F.lit(name).alias("name"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("body").isNull(), 1)).cast("bigint").alias("null_body"),
        F.count(F.when(F.col("tag").isNull(), 1)).cast("bigint").alias("null_tag"),
    )


def preprocessing_run(spark: SparkSession, export_folder: str, listing: DataFrame, categories: Sequence[str],
                      untagged_path: str, tagged_path: str, export_eol: str = "\n", tree_eol: str = "\r",
                      mode: str = "compat") -> DataFrame:
    """Run both ingest jobs and report what each written table holds.

    ``listing`` is the tagged tree as ``list_file_tree`` gives it, or a stored
    listing.  Each table replaces earlier content, so running twice leaves the
    same tables.
    """
    untagged = ingest_untagged_export(spark, export_folder, untagged_path, export_eol, mode)
    tagged = ingest_tagged_files(listing, categories, tagged_path, tree_eol, mode)
    return table_summary("parsed_untagged", untagged).unionByName(table_summary("parsed_tagged", tagged))
