"""Header and body extraction from raw message text.

Two modes are offered:

``compat``
    First-match rules: the value of header ``N`` is the text after the first
    ``N:`` anywhere in the message, cut at the next line ending or the next
    ``N:``, with spaces trimmed.  Absent gives NULL, blank gives ``""``.  The
    body is the text after the mailbox file name (``X-FileName:``), between its
    first and second ``nsf``.  These rules are what existing parsed tables were
    written with; their faults (``To`` falling back to ``X-To``, bodies cut at
    the letters ``nsf``, NULL bodies for ``.pst`` mailboxes) are kept on purpose
    so that new ingests stay comparable with old ones.

``strict``
    Standard mail rules (RFC 5322 sections 2.1-2.2): headers come only from the
    header block before the first empty line, names match at line start in any
    case, folded lines are joined, LF and CRLF both work, and the body is
    everything after the empty line.

Everything is built from Spark SQL string functions, so a parse is a single
projection inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.config import HEADER_COLUMNS

MAILBOX_MARKER = "X-FileName:"
BODY_MARKER = "nsf"


def _between_first_and_second(text: Column, marker: str) -> Column:
    """Text after the first ``marker`` up to the second one (or the end)."""
    return F.split_part(text, F.lit(marker), F.lit(2))


def _literal(text: str) -> str:
    return r"\Q" + text + r"\E"


def _not_in(text: str) -> str:
    return "[^" + "".join(f"\\x{{{ord(c):X}}}" for c in text) + "]"


def header_compat(message: Column, name: str, eol: str = "\n") -> Column:
    """Value of header ``name`` under the first-match rules.

    One regular-expression search per header: from the first ``name:`` the
    value runs lazily to the nearest of the line ending, the next ``name:`` or
    the end of the text.  ``regexp_extract`` yields ``""`` rather than NULL when
    nothing matches, so the ``contains`` guard is what turns an absent header
    into NULL.
    """
    marker = name + ":"
    stop = "(?:" + _literal(marker) + "|" + _literal(eol) + r"|\z)"
    if len(eol) == 1:
        pattern = _literal(marker) + "(" + _not_in(eol) + "*?)" + stop
    else:
        pattern = _literal(marker) + "((?s:.)*?)" + stop
    return F.when(message.contains(marker), F.trim(F.regexp_extract(message, pattern, 1)))


def body_compat(message: Column) -> Column:
    """Body under the first-match rules: after ``X-FileName:``, between ``nsf``s."""
    tail = F.when(
        message.contains(MAILBOX_MARKER),
        _between_first_and_second(message, MAILBOX_MARKER),
    )
    return F.when(tail.contains(BODY_MARKER), _between_first_and_second(tail, BODY_MARKER))


def _strict_text(message: Column) -> Column:
    # White space before the first line does not count.
    return F.regexp_replace(message, r"^\s+", "")


def _strict_header_block(message: Column) -> Column:
    """Unfolded header block: up to the first empty line, CRLF read as LF."""
    text = _strict_text(message)
    block = F.when(
        text.rlike(r"\n\r?\n"), F.regexp_extract(text, r"(?s)^(.*?)\n\r?\n", 1)
    ).otherwise(text)
    block = F.regexp_replace(block, r"\r\n", "\n")
    # A line starting with a space or tab continues the previous header.
    return F.regexp_replace(block, r"\n(?=[ \t])", "")


def header_strict(message: Column, name: str) -> Column:
    """Value of the first header line named ``name`` (any case) in the header block."""
    block = _strict_header_block(message)
    line = F.regexp_substr(block, F.lit(r"(?imd)^" + name + r":.*"))
    value = F.regexp_replace(line, r"(?i)^" + name + r":", "")
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def body_strict(message: Column) -> Column:
    """Everything after the first empty line, unchanged; ``""`` when there is none."""
    return F.regexp_extract(_strict_text(message), r"(?s)^.*?\n\r?\n(.*)", 1)


def parse_message(message: Column, eol: str = "\n", mode: str = "compat") -> list[Column]:
    """Fifteen header columns and ``body``, named as in ``HEADER_COLUMNS``.

    ``eol`` is the line ending of the source in ``compat`` mode (``"\\n"`` for
    CSV exports, ``"\\r"`` for CRLF message files); ``strict`` ignores it.
    """
    if mode == "compat":
        cols = [header_compat(message, name, eol).alias(col) for name, col in HEADER_COLUMNS]
        return cols + [body_compat(message).alias("body")]
    if mode == "strict":
        cols = [header_strict(message, name).alias(col) for name, col in HEADER_COLUMNS]
        return cols + [body_strict(message).alias("body")]
    raise ValueError(f"unknown parse mode {mode!r}; use 'compat' or 'strict'")
