"""Cross-validation, backtests and self-training against plain Python, which fits every model on its texts anew."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from mailsift.functions.headers import body_compat
from mailsift.operators import bayes, models
from mailsift.plans import selection, self_training
from plain_bayes import PlainBayes, bucket, is_train


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    if not os.path.isdir(data_dir(request.param)):
        pytest.skip(f"no {request.param} tables")
    return data_dir(request.param)


@pytest.fixture(scope="module")
def parsed(spark, folder):
    return spark.read.parquet(folder + "/parsed_mail.parquet")


@pytest.fixture(scope="module")
def labelled(parsed):
    return [r for r in parsed.select("file", "sent_date", "body", "tag").collect() if r["body"] is not None and r["tag"] is not None]


def test_cross_validation(spark, parsed, labelled, workdir):
    train = [r for r in labelled if is_train(r["file"])]
    expected = {}
    for size in (20, 300):
        for smoothing in (0.1, 5.0):
            hits = 0
            for fold in range(5):
                model = PlainBayes([(r["tag"], r["body"]) for r in train if bucket(r["file"], 101) % 5 != fold], size, smoothing)
                hits += sum(model.predict(r["body"]) == r["tag"] for r in train if bucket(r["file"], 101) % 5 == fold)
            expected[size, smoothing] = hits
    path = workdir + "/model"
    found = selection.cross_validate(parsed, path, (300, 20), (5.0, 0.1)).collect()
    assert {(r["vocabulary_size"], r["smoothing"]): r["correct"] for r in found} == expected
    assert all(r["accuracy"] == r["correct"] / len(train) for r in found)
    best = max(expected, key=lambda k: (expected[k], -k[0], -k[1]))
    assert [(r["vocabulary_size"], r["smoothing"]) for r in found if r["chosen"]] == [best]
    stored, labels = models.load_model(path)
    plain = PlainBayes([(r["tag"], r["body"]) for r in train], *best)
    assert labels == plain.labels
    bodies = spark.createDataFrame([(r["body"],) for r in train[:40]], "body string")
    for r in models.score(stored, bodies).collect():
        assert r["prediction"] == plain.predict(r["body"])
        assert r["probability"] == pytest.approx(list(plain.probabilities(r["body"]).values()), abs=1e-9)


def test_backtest(parsed, labelled):
    dated = [(q, r) for r, q in zip(labelled, _quarters(labelled)) if q]
    quarters = sorted({q for q, _ in dated})
    expected, first = [], None
    for quarter in quarters[1:]:
        older = [(r["tag"], r["body"]) for q, r in dated if q < quarter]
        rows = [r for q, r in dated if q == quarter]
        model = PlainBayes(older, 60)
        first = first or model
        hits, stale = (sum(m.predict(r["body"]) == r["tag"] for r in rows) for m in (model, first))
        expected.append((quarter, len(older), len(rows), hits, stale, hits / len(rows)))
    assert sorted(tuple(r) for r in selection.backtest_by_quarter(parsed, 60).collect()) == expected
    assert expected[0][3] == expected[0][4]


def _quarters(rows):
    from email.utils import parsedate_to_datetime

    for r in rows:
        try:
            text = r["sent_date"]
            time = datetime.datetime.fromisoformat(text) if text[:4].isdigit() else parsedate_to_datetime(text)
            day = time.astimezone(datetime.timezone.utc).date()
            yield datetime.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
        except (TypeError, ValueError):
            yield None


def test_quarters_of_dates(spark):
    dates = {
        "Thu, 31 Dec 2020 17:05:00 -0800 (PST)": "2021-01-01", "1 Jul 2021 01:00:00 +0200": "2021-04-01", "Xyz, 4 Mar 2021 09:05:00 GMT": "2021-01-01",
        "2021-03-31T23:59:59Z": "2021-01-01", "4 Mar 2021 09:05:00 UTC (any note)": "2021-01-01", "2021-03-04": None, "4 Mar 2021": None, "": None, None: None,
        "2021-03-04T17:05:00": None, "4 Mar 2021 09:05:00 PST": None, "31 Foo 2021 09:05:00 +0000": None, "yesterday": None,
    }
    df = spark.createDataFrame([(d,) for d in dates], "sent_date string")
    found = df.select("sent_date", selection.quarter_of(F.col("sent_date")).cast("string").alias("q")).collect()
    assert {r["sent_date"]: r["q"] for r in found} == dates


def test_self_training(spark, folder, parsed, labelled, workdir):
    export = spark.read.parquet(folder + "/mail_export.parquet").select(body_compat(F.col("message")).alias("body"))
    bodies = [r["body"] for r in export.collect() if r["body"] is not None]
    train = [(r["tag"], r["body"]) for r in labelled if is_train(r["file"])]
    test = [r for r in labelled if not is_train(r["file"])]
    model, tags, expected = PlainBayes(train), None, []
    for number in range(4):
        changed = 0
        if number:
            new = [model.predict(b) for b in bodies]
            changed = len(new) if tags is None else sum(a != b for a, b in zip(tags, new))
            tags = new
            model = PlainBayes(train + list(zip(tags, bodies)))
        hits = sum(model.predict(r["body"]) == r["tag"] for r in test)
        expected.append((number, len(bodies) if number else 0, changed, len(test), hits, hits / len(test)))
        if number and not changed:
            break
    path = workdir + "/model"
    found = self_training.self_train(parsed, export, path, most_rounds=3)
    assert [tuple(r) for r in found.collect()] == expected
    assert models.load_model(path)[1] == model.labels


def test_self_training_without_untagged_mail(spark, workdir):
    rows = [(f"f{i}", ["budget meeting", "lunch friday"][i % 2], ["work", "home"][i % 2]) for i in range(40)]
    parsed = spark.createDataFrame(rows, "file string, body string, tag string")
    nothing = spark.createDataFrame([(None,)], "body string")
    found = [tuple(r)[:3] for r in self_training.self_train(parsed, nothing).collect()]
    assert found == [(0, 0, 0), (1, 0, 0)]


def test_counts_of_rows_without_terms(spark):
    """A sample without any word is sorted by how common its classes are."""
    tokens = spark.createDataFrame([("a", []), ("a", []), ("b", [])], "tag string, filtered array<string>")
    rows = bayes.with_features(tokens, ["word"], ["tag"])
    counts = bayes.count_classes(rows, ["word"], ["b", "a"], F.lit(1))[1]
    model = bayes.fit_counts(spark, counts)
    texts = bayes.with_features(spark.createDataFrame([(["word"] * 3,)], "filtered array<string>"), ["word"], [])
    assert model.labels == ["a", "b"] and model.predict(texts, "tag").first()["tag"] == "a"
