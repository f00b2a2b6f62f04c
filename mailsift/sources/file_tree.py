"""Trees of one-message files.

A tree is listed once, recursively, with Spark's ``binaryFile`` source: one row
per file with ``path`` (not URL-encoded), ``modificationTime``, ``length`` and
``content``.  Hadoop listings skip names starting with ``_`` or ``.`` and the
source skips empty files; ``readable_files`` applies the same rule to a listing
that came from elsewhere, so both routes read the same files.  Content is
decoded as UTF-8 with every invalid byte run replaced by U+FFFD.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.paths import is_hidden_path

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def _as_roots(roots: str | Sequence[str]) -> list[str]:
    return [roots] if isinstance(roots, str) else list(roots)


def list_file_tree(spark: SparkSession, roots: str | Sequence[str]) -> DataFrame:
    """One row per file below ``roots``, at any depth, each file once.

    Several roots are read in one listing.  A folder such as ``_sent`` passed
    as its own root is listed, but ``readable_files`` still leaves it out, so
    ingest reads the same files whichever way the tree is listed.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(_as_roots(roots))
    )


def list_file_tree_stream(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Files landing below ``root`` as a stream, each file read once.

    ``max_file_age`` is long by default so that a file landing late with an
    old modification time is still read.  The source remembers every file
    younger than that on the driver, so for trees of many millions of files
    land them in an inbox that is archived after reading (``options`` such as
    ``{"cleanSource": "archive", "sourceArchiveDir": ...}``) and choose the
    shortest age that still covers the latest arrival.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
        .options(**(options or {}))
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root)


def listing_from_table(table: DataFrame) -> DataFrame:
    """Accept a stored listing with ``modification_time`` as a ``binaryFile`` listing."""
    if "modification_time" in table.columns and "modificationTime" not in table.columns:
        table = table.withColumnRenamed("modification_time", "modificationTime")
    return table


def readable_files(listing: DataFrame) -> DataFrame:
    """Files a tree reader reads: not empty and under no hidden name."""
    return listing.where((F.col("length") > 0) & ~is_hidden_path(F.col("path")))


def decode_files(listing: DataFrame) -> DataFrame:
    """``(file, message)``: the path and the whole content as text, bad bytes replaced."""
    return listing.select(
        F.col("path").alias("file"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("message"),
    )


def union_depth_scans(listing: DataFrame, root: str, depths: int = 4) -> DataFrame:
    """Rows of a ``UNION ALL`` of whole-file scans of ``root/*``, ``root/*/*`` ... ``depths``.

    A reader that takes one glob per depth reads a file at depth ``d`` below
    ``root`` twice: through the glob of depth ``d`` and through the glob of
    depth ``d - 1``, which matches its folder and reads the files directly in
    it.  Parsed tables written that way hold such repeats.  The
    same multiset is produced here from one recursive listing: each readable
    file is repeated once per glob that would read it (column ``glob_depth``),
    duplicates kept.  Prefer ``list_file_tree``, which reads each file once.
    """
    prefix = root.rstrip("/") + "/"
    relative = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    depth = F.size(F.split(relative, "/"))
    globs = F.filter(F.array(depth - 1, depth), lambda g: (g >= 1) & (g <= depths))
    files = readable_files(listing.where(F.col("path").startswith(prefix)))
    return files.select(
        F.col("path").alias("file"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("message"),
        F.explode(globs).alias("glob_depth"),
    )
