"""Training and evaluation: parsed tagged mail to a stored model and its metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import DEFAULT_MODEL_TYPE, MODEL_TYPES, SPLIT_SEED, TRAIN_PERCENT
from mailsift.operators import evaluate, features, models
from mailsift.operators.split import split_set
from mailsift.session import checkpoint_root, spread_training_rows


@dataclass
class TrainingResult:
    model: PipelineModel
    labels: list[str]
    metrics: DataFrame
    confusion: DataFrame
    scored_test: DataFrame


def labelled_split(parsed: DataFrame, key: str = "file", seed: int = SPLIT_SEED,
                   train_percent: int = TRAIN_PERCENT, extra: Sequence[str] = ()) -> DataFrame:
    """Labelled rows (body and tag present) with their split ``set``; only needed columns."""
    cols = list(dict.fromkeys([key, "body", "tag", *extra]))
    return features.labelled_rows(parsed.select(*cols)).withColumn("set", split_set(F.col(key), seed, train_percent))


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("set") == "train")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("set") == "test")


def fit_and_score(parsed: DataFrame, model_type: str = DEFAULT_MODEL_TYPE,
                  keep: Sequence[str] = ("file", "tag")) -> tuple[PipelineModel, DataFrame]:
    """Fit ``model_type`` on the train rows; return it and its scored test rows."""
    split = labelled_split(parsed, extra=[c for c in keep if c not in ("file", "body", "tag")])
    train = train_rows(split)
    classes = features.class_counts(train)
    model = models.fit_model(train, model_type, classes=classes)
    test = spread_training_rows(test_rows(split), sum(rows for _, rows in classes))
    scored = models.score(model, test, keep=list(keep))
    return model, scored


def train_and_evaluate(parsed: DataFrame, model_path: str | None = None,
                       model_type: str = DEFAULT_MODEL_TYPE) -> TrainingResult:
    """Split, fit on train, score test, compute metrics and store the model.

    Rows with a NULL body or tag are dropped before the split.  A test row is
    correct when the predicted tag name equals its tag, so a tag never seen in
    training is always wrong.  The model fitted on the train rows is the one
    stored (at ``model_path``, replacing any model there).
    """
    split = labelled_split(parsed)
    train = train_rows(split)
    classes = features.class_counts(train)
    model = models.fit_model(train, model_type, classes=classes)
    scored = models.score(model, test_rows(split), keep=["file", "tag"])
    confusion = evaluate.confusion_counts(scored)
    n_train = sum(rows for _, rows in classes)
    metrics = evaluate.overall_metrics(confusion).select(
        F.lit(model_type).alias("model_type"),
        F.lit(n_train).cast("bigint").alias("train_rows"),
        "test_rows", "correct", "precision", "recall", "f1",
    )
    if model_path:
        models.save_model(model, model_path)
    return TrainingResult(model, models.model_labels(model), metrics, confusion, scored)


def compare_classifiers(parsed: DataFrame, model_types: Sequence[str] = MODEL_TYPES) -> DataFrame:
    """Held-out accuracy of several classifiers on one split, vocabulary and class index.

    Features are computed once and checkpointed to the session's checkpoint
    folder (shared storage on a cluster), so every classifier reads the same
    feature rows and a lost executor does not send them back through
    tokenizing.  An unknown model name raises ``KeyError``.
    """
    for name in model_types:
        if name not in MODEL_TYPES:
            raise KeyError(name)
    split = labelled_split(parsed)
    train = train_rows(split).select("body", "tag")
    classes = features.class_counts(train)
    labels, rows = [tag for tag, _ in classes], sum(n for _, n in classes)
    train = spread_training_rows(train, rows)
    tokenizer, remover = features.tokenizer_stage(), features.stop_words_stage()
    tokens = features.filtered_tokens(train)
    terms = features.vocabulary_list(features.fit_vocabulary(tokens))
    featurizer = PipelineModel(stages=[features.lower_case_stage(), tokenizer, remover, features.count_vectorizer_model(terms),
                                       features.string_indexer_model(labels)])
    checkpoint_root(parsed.sparkSession)
    train_features = featurizer.transform(train).select("features", "label").checkpoint(eager=True)
    test = spread_training_rows(test_rows(split).select(F.col("body"), F.col("tag").alias("actual")), rows)
    test_features = featurizer.transform(test).select("features", "actual").checkpoint(eager=True)
    results = []
    for name in model_types:
        clf = models.make_classifier(name, max(len(terms), 1), max(len(labels), 2)).fit(train_features)
        named = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=labels)
        scored = named.transform(clf.transform(test_features))
        row = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.count(F.when(F.col("predicted_tag") == F.col("actual"), 1)).alias("correct"),
        ).first()
        results.append((name, int(row["test_rows"]), int(row["correct"])))
    spark = parsed.sparkSession
    out = spark.createDataFrame(results, "model_type string, test_rows bigint, correct bigint")
    return out.withColumn(
        "accuracy", F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows"))
    )


__all__ = [
    "TrainingResult",
    "compare_classifiers",
    "fit_and_score",
    "labelled_split",
    "train_and_evaluate",
]
