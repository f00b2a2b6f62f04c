"""Words of whole batches of texts as integer codes, for numpy work on Arrow data.

A word is a longest run of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    codes: np.ndarray  # one code per word, text after text
    starts: np.ndarray  # text i holds codes[starts[i]:starts[i + 1]]
    vocabulary: pa.Array  # the word of each code; may hold an unused empty string

    def sums(self, per_code: np.ndarray) -> np.ndarray:
        """Sum of ``per_code`` over the words of each text."""
        total = np.concatenate(([0], np.cumsum(per_code[self.codes])))
        return total[self.starts[1:]] - total[self.starts[:-1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def lengths_to_starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; NULL has none.  ``lower`` lower-cases A to Z only."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    parts = pc.ascii_split_whitespace(texts)
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(coded.dictionary, "").as_py()
    kept = codes != blank
    before = np.concatenate(([0], np.cumsum(kept)))
    return Words(codes[kept], before[lengths_to_starts(sizes)], coded.dictionary)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of ``column`` (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + most_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
