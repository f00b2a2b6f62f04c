"""Classifiers: exact naive Bayes on a tiny set, invariants for the other four, storage."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from mailsift.config import STOP_WORDS
from mailsift.operators import features, models
from mailsift.plans import training
from mailsift.sources.tables import read_table

# Made-up mail: classes of unequal size, a repeated row, a row without any term, and below a folder that training never saw.
TRAIN = [
    ("refund parcel refund", "orders"), ("refund parcel refund", "orders"), ("parcel late", "orders"), ("Parcel LOST, late!", "orders"),
    ("lunch in the garden", "private"), ("?!", "private"),
]
HELD_OUT = [("late refund", "orders"), ("garden parcel", "private"), ("passport", "travel")]


def probabilities_by_hand(body):
    """Multinomial naive Bayes with one added to every count."""
    words = {tag: [w for b, t in TRAIN if t == tag for w in re.findall(r"\w+", b.lower()) if w not in STOP_WORDS] for tag in ("orders", "private")}
    known = {w for ws in words.values() for w in ws}
    weight = {}
    for tag, seen in words.items():
        weight[tag] = (sum(t == tag for _, t in TRAIN) + 1) / (len(TRAIN) + 2)
        for w in re.findall(r"\w+", body.lower()):
            if w in known:
                weight[tag] *= (seen.count(w) + 1) / (len(seen) + len(known))
    return [weight[t] / sum(weight.values()) for t in ("orders", "private")]


def test_naive_bayes_by_hand(spark):
    model = models.fit_model(spark.createDataFrame(TRAIN, "body string, tag string"), "NaiveBayes")
    assert models.model_labels(model) == ["orders", "private"]
    held_out = spark.createDataFrame(HELD_OUT, "body string, tag string")
    rows = {r["body"]: r for r in models.score(model, held_out, keep=["tag"]).collect()}
    for body, _ in HELD_OUT:
        assert rows[body]["probability"] == pytest.approx(probabilities_by_hand(body))
    assert rows["passport"]["prediction"] == "orders"


def test_null_and_empty_bodies_are_kept(spark):
    model = models.fit_model(spark.createDataFrame(TRAIN, "body string, tag string"), "NaiveBayes")
    df = spark.createDataFrame([(1, None), (2, "")], "id long, body string")
    rows = {r["id"]: r for r in models.score(model, df, keep=["id"]).collect()}
    assert rows[1]["probability"] is None and rows[1]["prediction"] is None
    assert rows[2]["probability"] == pytest.approx([5 / 8, 3 / 8])


@pytest.mark.parametrize("tags", [["a", "b"], ["a", "a"]])
def test_logistic_regression_is_multinomial(spark, tags):
    train = spark.createDataFrame([("red wine", tags[0]), ("blue sky", tags[1])] * 4, "body string, tag string")
    model = models.fit_model(train, "LogisticRegression")
    assert model.stages[-2].getFamily() == "multinomial"
    assert all(len(r["probability"]) == len(set(tags)) for r in models.score(model, train).collect())


def test_training_mail_without_terms(spark):
    train = spark.createDataFrame([("!", "a"), ("", "a"), ("?", "b")], "body string, tag string")
    row = models.score(models.fit_model(train, "NaiveBayes"), train.limit(1)).first()
    assert row["probability"] == pytest.approx([3 / 5, 2 / 5])


def test_tokens_do_not_depend_on_the_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        words = features.tokenize(spark.createDataFrame([("INVOICE ID",)], "body string")).first()["words"]
    finally:
        locale.setDefault(before)
    assert words == ["invoice", "id"]


def test_unknown_model_type_raises(spark):
    train = spark.createDataFrame(TRAIN, "body string, tag string")
    with pytest.raises(KeyError):
        models.fit_model(train, "Perceptron")


@pytest.mark.parametrize(
    "model_type",
    ["LogisticRegression", "DecisionTreeClassifier", "RandomForestClassifier", "MultilayerPerceptronClassifier"],
)
def test_classifier_invariants(spark, model_type):
    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    model, scored = training.fit_and_score(parsed, model_type)
    labels = models.model_labels(model)
    rows = scored.collect()
    split = training.labelled_split(parsed)
    assert len(rows) == training.test_rows(split).count()
    for r in rows:
        assert len(r["probability"]) == len(labels)
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-6)
        best = max(range(len(labels)), key=lambda i: (r["probability"][i], -i))
        assert r["prediction"] == labels[best]
    tags = [r["tag"] for r in rows]
    majority = max(tags.count(t) for t in set(tags)) / len(tags)
    accuracy = sum(r["tag"] == r["prediction"] for r in rows) / len(rows)
    assert accuracy >= majority


def test_classifier_settings():
    lr = models.make_classifier("LogisticRegression", 500, 7)
    assert (lr.getMaxIter(), lr.getRegParam(), lr.getElasticNetParam()) == (20, 0.3, 0.0)
    rf = models.make_classifier("RandomForestClassifier", 500, 7)
    assert rf.getNumTrees() == 10 and rf.getMaxDepth() == 5
    mlp = models.make_classifier("MultilayerPerceptronClassifier", 500, 7)
    assert mlp.getLayers() == [500, 100, 20, 7] and mlp.getMaxIter() == 10000 and mlp.getSeed() == 1234


def test_stored_model_reloads_identically(spark, workdir):
    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    path = workdir + "/model"
    result = training.train_and_evaluate(parsed, path)
    training.train_and_evaluate(parsed, path)  # a second save replaces the first
    loaded, labels = models.load_model(path)
    assert labels == result.labels
    test = training.test_rows(training.labelled_split(parsed))
    a = sorted((r["file"], tuple(r["probability"]), r["prediction"]) for r in models.score(result.model, test, keep=["file"]).collect())
    b = sorted((r["file"], tuple(r["probability"]), r["prediction"]) for r in models.score(loaded, test, keep=["file"]).collect())
    assert a == b


def test_vocabulary_and_split_do_not_depend_on_partitioning(spark):
    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    results = []
    for n in (1, 3, 7):
        split = training.labelled_split(parsed.repartition(n))
        tokens = features.filtered_tokens(training.train_rows(split))
        vocab = [tuple(r) for r in features.fit_vocabulary(tokens).orderBy("index").collect()]
        sets = sorted(tuple(r) for r in split.select("file", "set").collect())
        results.append((vocab, sets))
    assert results[0] == results[1] == results[2]


def test_regex_tokenizer_matches_sql_expression(spark):
    from mailsift.functions.text import tokenize as token_expr

    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail").where(F.col("body").isNotNull())
    tokens = features.tokenize(parsed.select("body")).select("words", token_expr(F.col("body")).alias("expr"))
    assert tokens.where(F.col("words") != F.col("expr")).count() == 0


def test_compare_classifiers_naive_bayes_row_matches_training(spark):
    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    table = {r["model_type"]: r for r in training.compare_classifiers(parsed, ["NaiveBayes"]).collect()}
    metrics = training.train_and_evaluate(parsed).metrics.first()
    assert table["NaiveBayes"]["correct"] == metrics["correct"]
    assert table["NaiveBayes"]["test_rows"] == metrics["test_rows"]
    with pytest.raises(KeyError):
        training.compare_classifiers(parsed, ["Unknown"])


def test_compare_classifiers_beat_majority_class(spark):
    parsed = read_table(spark, data_dir("sf0.01"), "parsed_mail")
    table = training.compare_classifiers(parsed).collect()
    assert [r["model_type"] for r in table] == ["NaiveBayes", "LogisticRegression", "DecisionTreeClassifier",
                                                "RandomForestClassifier", "MultilayerPerceptronClassifier"]
    test = training.test_rows(training.labelled_split(parsed))
    tags = [r["tag"] for r in test.select("tag").collect()]
    majority = max(tags.count(t) for t in set(tags)) / len(tags)
    for r in table:
        assert r["test_rows"] == len(tags)
        assert r["accuracy"] >= majority


@pytest.mark.parametrize(
    "model_type",
    ["NaiveBayes", "LogisticRegression", "DecisionTreeClassifier", "RandomForestClassifier",
     "MultilayerPerceptronClassifier"],
)
def test_every_model_type_reloads_identically(spark, workdir, model_type):
    parsed = read_table(spark, data_dir("sf0.001"), "parsed_mail")
    split = training.labelled_split(parsed)
    model = models.fit_model(training.train_rows(split), model_type)
    path = workdir + "/" + model_type
    models.save_model(model, path)
    loaded, labels = models.load_model(path)
    assert labels == models.model_labels(model)
    test = training.test_rows(split)

    def rows(m):
        return sorted((r["file"], tuple(r["probability"]), r["prediction"])
                      for r in models.score(m, test, keep=["file"]).collect())

    assert rows(model) == rows(loaded)


def test_remaining_classifier_settings():
    nb = models.make_classifier("NaiveBayes", 500, 7)
    assert nb.getSmoothing() == 1.0 and nb.getModelType() == "multinomial"
    dt = models.make_classifier("DecisionTreeClassifier", 500, 7)
    assert (dt.getMaxDepth(), dt.getMaxBins(), dt.getImpurity()) == (5, 32, "gini")
    rf = models.make_classifier("RandomForestClassifier", 500, 7)
    assert rf.getBootstrap() and rf.getFeatureSubsetStrategy() == "auto" and rf.getImpurity() == "gini"
    mlp = models.make_classifier("MultilayerPerceptronClassifier", 500, 7)
    assert mlp.getTol() == 1e-3 and mlp.getBlockSize() == 128


def test_fitting_without_rows_fails_clearly(spark):
    empty = spark.createDataFrame([], "body string, tag string")
    with pytest.raises(ValueError, match="no labelled training rows"):
        models.fit_model(empty, "NaiveBayes")


def test_large_training_tables_are_spread(spark, monkeypatch):
    """Rows that lie in one read split are fitted by all cores, unless they are few."""
    from pyspark.ml.classification import NaiveBayes

    parts = []

    class Recorder(NaiveBayes):
        def _fit(self, dataset):
            parts.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    monkeypatch.setattr(models, "make_classifier", lambda *args: Recorder())
    mail = spark.range(0, 12000, 1, 1).selectExpr("concat('f', id) AS file", "concat('word', id % 7) AS body", "concat('t', id % 2) AS tag")
    training.fit_and_score(mail)
    training.compare_classifiers(mail, ["MultilayerPerceptronClassifier"])
    training.fit_and_score(mail.limit(1000))
    assert parts == [4, 4, 1]


def test_training_rows_beside_empty_splits_are_spread(spark):
    """A file with one row group is one task's work, however many read splits it has."""
    from mailsift.session import spread_training_rows

    mail = spark.range(0, 12000, 1, 8).where("id < 1500")
    spread = spread_training_rows(mail, 12000)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
