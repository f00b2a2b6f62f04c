"""Rearranged texts against a plain Python version, and back."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from mailsift.llm.fill_in_middle import FAN, LineSkipList, fill_in_middle, restored_text

LINE = re.compile(r"[^\n]*\n|[^\n]+")
TEXTS = [
    None, "", "\n", "one line", "one line\n", "\n\n\n", "a\nb", "é\n漢字\n\U0001f600\nend", "cr\r\nlf\r\n", "has <P> inside\nx", "has <S>\n", "<M>",
    "<\nP>\n<", "<P\n>\nS>", "".join(f"line {i} ü\n" for i in range(FAN ** 2 + 3)), "x\n" * FAN, "x\n" * (FAN + 1), "y" * 100_000 + "\n" + "ß" * 100_000,
]


def by_hand(doc_id, text, seed=7, percent=100, spm_percent=50):
    text = text or ""
    lines = LINE.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i * 8: i * 8 + 8], 16) for i in range(4)]
    if text == "" or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(h[i] % (len(lines) + 1) for i in (0, 1))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None])
def test_every_line_is_found(text):
    lines = LINE.findall(text)
    skips = LineSkipList(text.encode())
    assert skips.size == len(lines)
    for rank in range(len(lines) + 1):
        before = "".join(lines[:rank])
        assert skips.before(rank) == (rank, len(before), len(before.encode()))


@pytest.mark.parametrize("options", [{}, {"seed": 3, "percent": 60, "spm_percent": 0}])
def test_odd_texts(spark, options):
    # Extra columns have the names of result columns; rows repeat; one has no identifier.
    rows = [(i * 31 + k, t, "spm", 1) for k in range(4) for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[5], (None, "nobody's\ntext\n", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, n int").repartition(3)
    found = fill_in_middle(docs, **options).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    expected = sorted((str(r[0]), *map(str, by_hand(r[0], r[1], **options)), r[1] or "") for r in rows)
    assert sorted((str(r[0]), *map(str, r[1:6]), r["restored"]) for r in found.collect()) == expected
    assert fill_in_middle(docs.where("false")).count() == 0


def test_table(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in fill_in_middle(docs).collect()}
    assert found == {r["doc_id"]: by_hand(r["doc_id"], r["text"]) for r in docs.collect()}
    assert {f[1] for f in found.values()} >= {"psm", "spm"}
