"""Properties: strict parsing inverts message rendering; results do not depend on partitioning."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from mailsift.config import HEADER_COLUMNS
from mailsift.functions.headers import parse_message
from mailsift.plans import training
from mailsift.sources.tables import read_table

VALUE_CHARS = string.ascii_letters + string.digits + " \t:;,.<>@-_'\"()"
BODY_CHARS = string.ascii_letters + " \t\r\n:-"


@st.composite
def rendered_message(draw):
    names = draw(st.lists(st.sampled_from(HEADER_COLUMNS), min_size=1, max_size=15, unique=True))
    eol = draw(st.sampled_from(["\n", "\r\n"]))
    lines, expected = [], {}
    for name, column in names:
        value = draw(st.text(alphabet=VALUE_CHARS, max_size=30)).strip(" \t")
        cased = "".join(c.upper() if draw(st.booleans()) else c.lower() for c in name)
        rendered = value
        if " " in value and draw(st.booleans()):
            at = value.index(" ")
            rendered = value[:at] + eol + value[at:]
        lines.append(f"{cased}: {rendered}")
        expected[column] = value
    body = draw(st.text(alphabet=BODY_CHARS, max_size=60))
    message = eol.join(lines) + eol + eol + body
    expected["body"] = body
    return message, expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rendered_message(), min_size=1, max_size=25))
def test_strict_parse_inverts_rendering(spark, cases):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(cases)], "id int, message string")
    parsed = df.select("id", *parse_message(F.col("message"), mode="strict")).orderBy("id").collect()
    for row, (_, expected) in zip(parsed, cases):
        for _, column in HEADER_COLUMNS:
            assert row[column] == expected.get(column), (column, row[column], expected.get(column))
        assert row["body"] == expected["body"]


def test_naive_bayes_scores_do_not_depend_on_partitioning(spark):
    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    results = []
    for n in (1, 4, 9):
        _, scored = training.fit_and_score(parsed.repartition(n), "NaiveBayes")
        results.append(sorted((r["file"], tuple(round(p, 12) for p in r["probability"]), r["prediction"])
                              for r in scored.collect()))
    assert results[0] == results[1] == results[2]


HEADER_NAMES = [name for name, _ in HEADER_COLUMNS]
PIECES = [n + ":" for n in HEADER_NAMES] + ["nsf", "\n", "\r", "\r\n", " ", "  ", "a", "To", "X-", "pst", "é"]


def _stretch(text, marker, *ends):
    """What stands behind the first ``marker``, up to the nearest of ``ends`` or the end of the text; None without a marker."""
    start = text.find(marker)
    if start < 0:
        return None
    start += len(marker)
    return text[start:min((at for end in ends if (at := text.find(end, start)) >= 0), default=len(text))]


def _first_matches(message, eol):
    """Headers and body of ``message`` by the first-match rules."""
    if message is None:
        return [None] * 16
    headers = [_stretch(message, f"{name}:", f"{name}:", eol) for name in HEADER_NAMES]
    mailbox = _stretch(message, "X-FileName:", "X-FileName:")
    return [None if h is None else h.strip(" ") for h in headers] + [None if mailbox is None else _stretch(mailbox, "nsf", "nsf")]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=40).map("".join), min_size=1, max_size=30),
       st.sampled_from(["\n", "\r"]))
def test_compat_parse_matches_stated_rules(spark, messages, eol):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "id int, message string")
    rows = df.select("id", *parse_message(F.col("message"), eol=eol)).orderBy("id").collect()
    for row, message in zip(rows, messages):
        assert list(row)[1:] == _first_matches(message, eol), message
