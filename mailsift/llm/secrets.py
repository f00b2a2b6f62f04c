"""Find secrets in texts: known forms by pattern, unknown ones by how little they compress.

A credential shares no substrings with prose or code.  Each candidate string near a
sensitive word is compressed with a dictionary made of common identifiers and the text around it; what it adds
in bytes is its novelty.  Names, paths and words repeat the dictionary and add little, random strings add
nearly all of their entropy.  Strings with neither letters nor digits between them, such as the lines of a key or the parts of a signed token, belong
together: if one is near a sensitive word, all are looked at.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.words import slices

KINDS = ("assign", "access", "hex", "novel")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

#: Words that make a random-looking string beside them suspicious.
SENSITIVE = ("secret", "token", "passw", "credential", "auth", "bearer", "private", "api_key", "apikey", "access_key")
SENSITIVE_WORD = re.compile("(?i:" + "|".join(SENSITIVE) + ")", re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
REACH = 80  # most characters between a candidate and a sensitive word before or after it
APART = re.compile(r"(?:\\[nrt]|[\W_])*")  # what may lie between strings that belong together; line ends may be written as escapes
AROUND = 256  # characters of text on either side that prime the dictionary
NOVELTY = 0.6  # bytes a character; random base64 adds about 0.8, random hexadecimal about 0.6

#: Identifiers and phrases that surround credentials but are none.
IDENTIFIERS = (
    "access_token refresh_token authorization authentication bearer client_id client_secret private_key public_key "
    "api_key api_version credentials username password_hash session_id request_id configuration environment "
    "application/json content-type https://www.example.com/index.html getElementById createElement addEventListener "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 _test_ _default_ _example_ placeholder "
    "change_me your_token_here xxxxxxxxxxxxxxxx 0000000000000000 ----------------"
)


def novelty(candidate: str, around: str) -> float:
    """Bytes that ``candidate`` adds, for each of its characters, to text it is compressed after."""
    import zstandard

    primed = zstandard.ZstdCompressionDict((IDENTIFIERS + " " + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_checksum=False, write_content_size=False)
    added = len(packer.compress(candidate.encode())) - len(packer.compress(b""))
    return max(0, added) / max(1, len(candidate))


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the strings that are near a sensitive word, or belong together with one that is."""
    words = [m.span() for m in SENSITIVE_WORD.finditer(text)]
    ends = [end for _, end in words]
    together: list[tuple[int, int]] = []
    near = False
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if together and not APART.fullmatch(text, together[-1][1], start):
            if near:
                yield from together
            together, near = [], False
        together.append((start, end))
        word = bisect_left(ends, start - REACH)
        near = near or word < len(words) and words[word][0] <= end + REACH
    if near:
        yield from together


def novel_part(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The string, or what follows the last sensitive word in it, if that is no ordinary text."""
    inner = [m.end() for m in SENSITIVE_WORD.finditer(text, start, end)]
    for begin in (start, *inner[-1:]):
        around = text[max(0, begin - AROUND): begin] + text[end: end + AROUND]
        if CANDIDATE.fullmatch(text, begin, end) and novelty(text[begin:end], around) >= NOVELTY:
            return begin, end
    return None


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in ``text``, in code points, by start and kind.

    Strings inside a span found by pattern are not reported again as ``novel``.
    """
    spans: list[tuple[int, int, str]] = []
    plain = text.encode("utf-8", "replace").lower()
    if any(k.encode() in plain for k in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if any(k.encode() in plain for k in SENSITIVE):
        known = sorted(spans)
        starts, reached = [a for a, _, _ in known], list(accumulate((b for _, b, _ in known), max))
        for start, end in candidates(text):
            before = bisect_left(starts, end)
            if before and reached[before - 1] > start:
                continue
            if found := novel_part(text, start, end):
                spans.append((*found, "novel"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _scan(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    for batch in slices(batches, "text"):
        found = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t or "")] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, span)], ["doc_id", "found"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, the spans ``(start, end, kind)`` of all secrets, for every document.

    A NULL or empty text has none; identifiers may be NULL or repeat; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scan(batches, kind), f"doc_id {kind}, found array<struct<start:bigint,end:bigint,kind:string>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind and a digest of the spans of each document, to compare two scans without showing secrets."""
    def written(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(name):
        return F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long")

    base = F.filter("found", lambda s: s["kind"] != "novel")
    return scan_secrets(docs).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
        count("novel").alias("n_novel"))
