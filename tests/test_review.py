"""Explanations, conflicts and sender domains on small made-up mail, with results worked out by hand or in plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from mailsift.operators import models
from mailsift.plans import review, selection, warehouse
from plain_bayes import PlainBayes, is_train


@pytest.fixture(scope="module")
def model(spark):
    rows = [("budget budget trade", "work"), ("trade lunch", "work"), ("lunch party party party", "home"), ("budget", "news")]
    return models.fit_model(spark.createDataFrame(rows, "body string, tag string"))


def test_reasons_by_hand(spark, model):
    # Vocabulary: budget and party 3 times, lunch and trade twice.  work has 5 of these words, home 4, news 1; two of four rows are work.  For party, news (2/7 x 1/5) comes before work (3/7 x 1/9).
    texts = spark.createDataFrame([(1, "Trade, trade budget the lunch"), (2, None), (3, ""), (4, "unknown words"), (5, "party")], "id int, body string")
    found = defaultdict(list)
    for r in review.explain_predictions(model, texts, "id").collect():
        found[r["id"]].append((r["rank"], r["prediction"], r["runner_up"], r["term"], r["n"], r["weight"]))
    weight = {"work": {"budget": 3 / 9, "trade": 3 / 9, "lunch": 2 / 9, "party": 1 / 9}, "home": {"budget": 1 / 8, "trade": 1 / 8, "lunch": 2 / 8, "party": 4 / 8},
              "news": {"budget": 2 / 5, "trade": 1 / 5, "lunch": 1 / 5, "party": 1 / 5}}
    assert set(found) == {1, 5}
    assert found[1] == [(1, "work", "news", "trade", 2, round(2 * math.log(weight["work"]["trade"] / weight["news"]["trade"]), 9)),
                        (2, "work", "news", "lunch", 1, round(math.log(weight["work"]["lunch"] / weight["news"]["lunch"]), 9))]
    assert found[5] == [(1, "home", "news", "party", 1, round(math.log(weight["home"]["party"] / weight["news"]["party"]), 9))]


def test_no_reasons_with_one_class(spark):
    only = models.fit_model(spark.createDataFrame([("a b", "x"), ("b", "x")], "body string, tag string"))
    assert review.explain_predictions(only, spark.createDataFrame([(1, "a b b")], "id int, body string"), "id").count() == 0


def test_thresholds_without_mail(spark):
    scored = spark.createDataFrame([], "tag string, probability array<double>, prediction string")
    assert [tuple(r) for r in review.accuracy_by_threshold(scored).collect()] == [(t, 0, 0, None, None) for t in review.THRESHOLDS]


def test_thresholds_include_their_own_value(spark):
    rows = [("a", [0.5, 0.5], "a"), ("a", [0.1, 0.9], "b"), (None, [0.95, 0.05], "a"), ("b", [0.0, 1.0], "b")]
    scored = spark.createDataFrame(rows, "tag string, probability array<double>, prediction string")
    found = {r["threshold"]: (r["sorted"], r["correct"]) for r in review.accuracy_by_threshold(scored).collect()}
    assert found == {0.0: (4, 2), 0.5: (4, 2), 0.9: (3, 1), 0.99: (1, 1), 0.999: (1, 1), 0.9999: (1, 1)}


def test_conflicts(spark):
    rows = [
        ("f1", "hr", "d", "a", "s", "text"), ("f2", "mail", "d", "a", "s", "text"), ("f3", "mail", "d", "a", "s", "text"),  # three copies, two tags
        ("f4", "hr", None, "a", None, "x"), ("f5", "mail", None, "a", None, "x"),  # NULL equals NULL
        ("f6", "hr", "", "a", None, "x"),  # but not an empty header
        ("f7", "hr", "d", "a", "s", "bad � byte"), ("f8", "mail", "d", "a", "s", "bad ��� byte"),
        ("f9", "hr", "d", "a", "t", "text"), ("f10", "hr", "d", "a", "t", "text"),  # one tag
        ("f11", None, "d", "a", "s", "text"), ("f12", "mail", "d", "a", "s", None), ("f13", "hr", "d", "a", "s", None),
        ("f14", "hr", "d", "as", "", "text"), ("f15", "mail", "d", "a", "s", "ext"),
    ]
    parsed = spark.createDataFrame(rows, "file string, tag string, sent_date string, from_addr string, subject string, body string")
    found = {(r["file"], r["tag"], r["copies"], r["tags"]) for r in review.conflicting_tags(parsed).collect()}
    assert found == {("f1", "hr", 3, 2), ("f2", "mail", 3, 2), ("f3", "mail", 3, 2), ("f4", "hr", 2, 2), ("f5", "mail", 2, 2), ("f7", "hr", 2, 2), ("f8", "mail", 2, 2)}


def test_conflicts_in_the_tables(spark):
    from mailsift.plans.warehouse import ingest_listed_files

    groups = defaultdict(list)
    for r in ingest_listed_files(spark, data_dir("sf0.1")).collect():
        if r["body"] is not None and r["tag"] is not None:
            groups[r["sent_date"], r["from_addr"], r["subject"], r["body"]].append((r["file"], r["tag"]))
    expected = {(f, t, len(g), len({t for _, t in g})) for g in groups.values() if len({t for _, t in g}) > 1 for f, t in g}
    assert expected and {tuple(r) for r in warehouse.conflicting_tags(spark, data_dir("sf0.1")).collect()} == expected


def test_sender_domains(spark):
    domains = {
        '"Ann Lee" <ann@Shop.example>': "shop.example", "bo@mail.shop.example (Bo)": "mail.shop.example", '"a@b"@c.example': "c.example", "Ann Lee": None,
        None: None, "": None, "ann@": None, "ann@ shop": None, "<ann@>": None, "a@b@": None, "x@Y\tz": "y",
    }
    df = spark.createDataFrame([(d,) for d in domains], "sender string").select("sender", review.sender_domain(F.col("sender")).alias("domain"))
    assert {r["sender"]: r["domain"] for r in df.collect()} == domains


def test_least_sure_messages(spark, model):
    # Bodies lie between the letters nsf; two rows share one, and repeating rows changes nothing.
    rows = [(f"m/{i}", f"X-FileName: m.nsf{body}") for i, body in enumerate(["trade trade budget", "trade", "trade", "party party", "party party party"])] + [("m/9", None)]
    export = spark.createDataFrame(rows, "file string, message string")
    plain = PlainBayes([("work", "budget budget trade"), ("work", "trade lunch"), ("home", "lunch party party party"), ("news", "budget")])

    def sure(body):
        return round(max(plain.probabilities(body).values()), 9)

    expected = [("home", 1, "m/3", sure("party party")), ("home", 2, "m/4", sure("party party party")), ("work", 1, "m/1", sure("trade")), ("work", 2, "m/0", sure("trade trade budget"))]
    for given in (export, export.unionByName(export)):
        assert sorted(tuple(r) for r in review.messages_to_tag_next(model, given).collect()) == expected
    assert sorted(tuple(r) for r in review.messages_to_tag_next(model, export, most=1).collect()) == [expected[0], expected[2]]


def test_parsers_are_compared_on_the_same_files(spark):
    modes = {mode: warehouse.ingest_listed_files(spark, data_dir("sf0.01"), mode=mode) for mode in ("compat", "strict")}
    expected = []
    for mode, parsed in modes.items():
        rows = [r for r in parsed.select("file", "tag", "body").collect() if r["tag"] is not None]
        train = [(r["tag"], r["body"]) for r in rows if is_train(r["file"]) and r["body"] is not None]
        test = [r for r in rows if not is_train(r["file"])]
        plain = PlainBayes(train)
        hits = sum(r["body"] is not None and plain.predict(r["body"]) == r["tag"] for r in test)
        expected.append((mode, len(train), len(test), sum(r["body"] is None for r in test), hits, hits / len(test)))
    assert [tuple(r) for r in selection.compare_parsers(modes).collect()] == expected
