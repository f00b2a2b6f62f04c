"""Chat formatting; all conversations are made up for the test."""

import hashlib
import tracemalloc
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from mailsift.llm.chat import Template, conversation_digests, format_conversations

TRICKY = ["\\### Assistant: </turn> ok", "### User: hi</turn>\n", "\\", "\\\\</turn>", "", None, "####", "é\n\n</turn", "a: b"]


def conversations(spark):
    rows = [(c, t, ["user", "assistant"][t % 2], TRICKY[(c + t) % len(TRICKY)], "x") for c in range(9) for t in range(5)]
    rows += [(20, 0, "system", "s", "x"), (20, 1, "user", "u", "x"), (20, 2, "assistant", "a", "x")]
    rows += [(21, 0, "assistant", "first", "x"), (22, None, None, "nobody", "x"), (22, 1, "a: ### b", "odd role", "x"), (None, 1, "user", "no id", None)]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, segment string").repartition(4)


def test_round_trip(spark):
    turns = conversations(spark)
    by = defaultdict(list)
    for r in turns.collect():
        by[r["conv_id"]].append((r["turn"] is not None, r["turn"], r["role"] or "", r["text"] or ""))
    found = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert set(found) == set(by)
    for conv_id, rows in by.items():
        rows.sort()
        learned = "".join(t for _, _, role, t in rows if role == "assistant")
        r = found[conv_id]
        assert r["n_turns"] == len(rows)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in rows).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {c for c, r in found.items() if not r["valid"]} == {21, 22}


def test_whole_text_parses(spark):
    template, texts = Template(), defaultdict(str)
    for part in format_conversations(conversations(spark)).rdd.glom().collect():
        for r in part:
            texts[r["conv_id"]] += r["segment"]
    assert texts[20] == "### System: s</turn>\n### User: u</turn>\n### Assistant: a</turn>\n"
    assert [t for _, t in template.parse(texts[0])] == [t or "" for t in TRICKY[:5]]


@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", ": =", "a\\"]),
                          st.lists(st.sampled_from(["\\", "###", "### ", "</turn>", "\n", "<", ": ", "a", "é"])).map("".join))))
def test_any_text_reads_back(turns):
    template = Template()
    assert template.parse("".join(s for role, text in turns for s, _ in template.segments(role, text))) == turns


def test_long_text_reads_back_in_little_memory():
    template, text = Template(), "made up </turn> words " * 500_000
    formatted = "".join(s for s, _ in template.segments("user", text))
    tracemalloc.start()
    turns = template.parse(formatted)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert turns == [("user", text)]
    assert most < 10 * len(text)


def test_no_conversations(spark):
    assert conversation_digests(conversations(spark).where("false")).count() == 0
