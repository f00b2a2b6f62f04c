"""Token expressions matching the model's tokenizer and stop-word stages.

The model itself uses Spark ML's ``RegexTokenizer`` (pattern ``\\W``) and
``StopWordsRemover`` so that a stored model loads with stock Spark only; these
expressions give the same tokens as plain SQL functions for reports that do not
need the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.config import STOP_WORDS

# Maximal runs of ASCII word characters, the complement of Java's \W.
WORD_RUN = r"[A-Za-z0-9_]+"


def tokenize(body: Column) -> Column:
    """Lower-case, then split into runs of ASCII letters, digits and ``_``."""
    return F.regexp_extract_all(F.lower(body), F.lit(WORD_RUN), F.lit(0))


def remove_stop_words(words: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Drop every token in ``stop_words``; order and repeats of the rest stay."""
    stops = list(stop_words)
    return F.filter(words, lambda w: ~w.isin(stops))
