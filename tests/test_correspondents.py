"""Ranks of people by their mail, against a dense linear solve; all addresses are made up for the test."""

import re
from collections import Counter

import numpy as np
import pytest

from conftest import data_dir
from mailsift.operators.parse import parse_headers
from mailsift.plans.correspondents import rank_correspondents
from mailsift.sources.tables import read_table

ADDRESS = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")


def mail(sender, to):
    return f"From: {sender}\nTo: {to}\nSubject: made up\n\nTo: body@ignored.org"


ODD = [
    ("1", mail("Ann <Ann@x.org>, b@x.org", "b@x.org, B@X.org,\n c@x.org")), ("1", mail("Ann <Ann@x.org>, b@x.org", "b@x.org, B@X.org,\n c@x.org")),
    ("2", mail("ann@x.org", "b@x.org")), ("3", mail("b@x.org", "b@x.org")), ("4", mail("c@x.org", "ann@x.org d.é@y-z.co.uk")), ("5", mail("nobody", "b@x.org")),
    ("6", mail("e@x.org", "")), ("7", None), ("8", ""), ("9", mail("f@x.org", "f@x.org; c@x.org.")),
]


def ranks_by_hand(export):
    weights = Counter()
    rows = {(r["file"], r["message"], r["from_addr"], r["to_addrs"]) for r in parse_headers(export, mode="strict", keep=("file", "message")).collect()}
    for _, _, sender, to in rows:
        sender = [a.lower() for a in ADDRESS.findall(sender or "")][:1]
        for recipient in {a.lower() for a in ADDRESS.findall(to or "")} - set(sender):
            weights.update([(s, recipient) for s in sender])
    people = sorted({p for pair in weights for p in pair})
    at = {p: i for i, p in enumerate(people)}
    flow = np.zeros((len(people), len(people)))
    for (a, b), w in weights.items():
        flow[at[b], at[a]] = w
    received, sent = flow.sum(axis=1), flow.sum(axis=0)
    chances = np.where(sent > 0, flow / np.maximum(sent, 1), 1 / len(people))
    rank = np.linalg.solve(np.eye(len(people)) - 0.85 * chances, np.full(len(people), 0.15 / len(people)))
    return {p: (received[i], sent[i], rank[i]) for p, i in at.items()}


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_ranks(spark, table):
    export = spark.createDataFrame(ODD, "file string, message string") if table == "odd" else read_table(spark, data_dir(table), "mail_export")
    found = {r["address"]: (r["received"], r["sent"], r["rank"]) for r in rank_correspondents(export).collect()}
    expected = ranks_by_hand(export)
    assert found.keys() == expected.keys()
    for address, (received, sent, rank) in expected.items():
        assert found[address][:2] == (received, sent)
        assert found[address][2] == pytest.approx(rank, rel=1e-4)
    assert sum(r[2] for r in found.values()) == pytest.approx(1)


def test_no_mail(spark):
    assert rank_correspondents(spark.createDataFrame([], "file string, message string")).count() == 0
