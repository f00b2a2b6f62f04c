"""Path expressions: folder tags, hidden files and mailboxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_from_path(path: Column, categories: Sequence[str]) -> Column:
    """First category fragment, in list order, that ``path`` contains; else NULL.

    Matching is a case-sensitive substring test that ignores folder
    boundaries, so ``tagged/business_old`` is tagged ``tagged/business``.  The
    list is compiled into one ``CASE`` expression, so tagging is a projection.
    """
    if not categories:
        return F.lit(None).cast("string")
    expr = None
    for fragment in categories:
        cond = path.contains(fragment)
        expr = F.when(cond, F.lit(fragment)) if expr is None else expr.when(cond, F.lit(fragment))
    return expr.otherwise(F.lit(None).cast("string"))


def fragment_match_count(path: Column, categories: Sequence[str]) -> Column:
    """How many of the category fragments ``path`` contains."""
    total = F.lit(0)
    for fragment in categories:
        total = total + path.contains(fragment).cast("int")
    return total


def is_hidden_path(path: Column) -> Column:
    """True when a folder or file name in ``path`` starts with ``_`` or ``.``.

    Hadoop file listings skip such names, so files under them are never read.
    """
    return path.rlike(r"/[_.]")


def mailbox_of(file: Column) -> Column:
    """Mailbox of an export record: its file path up to the first ``/``."""
    return F.substring_index(file, "/", 1)
