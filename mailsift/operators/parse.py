"""Parsing raw message tables into header and body columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import HEADER_COLUMNS
from mailsift.functions.headers import body_compat, body_strict, header_compat, header_strict, parse_message


def parse_messages(
    df: DataFrame,
    message_col: str = "message",
    eol: str = "\n",
    mode: str = "compat",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fifteen header columns and ``body`` for every row, plus the ``keep`` columns.

    One row out per row in; a NULL message gives NULL in every parsed column.
    """
    parsed = parse_message(F.col(message_col), eol=eol, mode=mode)
    return df.select(*parsed, *[F.col(c) for c in keep])


def parse_headers(df: DataFrame, message_col: str = "message", eol: str = "\n", mode: str = "compat",
                  keep: Sequence[str] = ("file",)) -> DataFrame:
    """``keep`` columns, then the fifteen header columns."""
    msg = F.col(message_col)
    if mode == "compat":
        cols = [header_compat(msg, name, eol).alias(col) for name, col in HEADER_COLUMNS]
    elif mode == "strict":
        cols = [header_strict(msg, name).alias(col) for name, col in HEADER_COLUMNS]
    else:
        raise ValueError(f"unknown parse mode {mode!r}")
    return df.select(*[F.col(c) for c in keep], *cols)


def extract_body(df: DataFrame, message_col: str = "message", mode: str = "compat",
                 keep: Sequence[str] = ("file",)) -> DataFrame:
    """``keep`` columns and ``body``."""
    msg = F.col(message_col)
    body = body_compat(msg) if mode == "compat" else body_strict(msg)
    return df.select(*[F.col(c) for c in keep], body.alias("body"))
