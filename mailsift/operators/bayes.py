"""Naive Bayes models from count tables.

All that the model learns from its training rows is how many rows each class has and how often each term occurs in them.  These counts add up, so training sets
that share rows (folds, growing periods, changing tags) need no second pass over the texts: count each piece once, add or subtract, and fit.

The counts of a class and of the few thousand terms that any of the models may use are small, so they are kept on Spark's driver as arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import IndexToString, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.config import VOCABULARY_SIZE
from mailsift.operators import features
from mailsift.session import scratch_path
from mailsift.sources.sinks import write_parquet_overwrite


def stored_tokens(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``filtered`` (the tokens of ``body`` without stop words), written once so that later passes don't tokenize again."""
    return write_parquet_overwrite(features.filtered_tokens(rows).select(*keep, "filtered"), scratch_path(rows.sparkSession, "tokens"))


def occurrences(tokens: DataFrame, *by: str) -> DataFrame:
    """``(by..., term, n)``: how often each term occurs in the rows of each group."""
    terms = tokens.select(*by, F.explode_outer("filtered").alias("term")).where(F.col("term").isNotNull())
    return terms.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n"))


def frequent_terms(counts: DataFrame, size: int) -> list[str]:
    """Terms that are among the ``size`` most frequent of some ``sample``, from ``(sample, term, n)``; ties go by term.

    Every task first drops what is not among the first ``size`` of its own rows, so a sample's terms are never sorted as a whole.
    """
    order = Window.partitionBy("sample").orderBy(F.desc("n"), "term")
    top = counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= size)
    return sorted(r["term"] for r in top.select("term").distinct().collect())


def with_features(tokens: DataFrame, terms: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``features``, the counts of ``terms`` in each row; written, as several models read them."""
    counted = features.count_vectorizer_model(terms).transform(tokens).select(*keep, "features")
    return write_parquet_overwrite(counted, scratch_path(tokens.sparkSession, "features"))


@dataclass(frozen=True)
class ClassCounts:
    """Rows of each tag, and occurrences of each term in them (one row of ``occurrences`` for each tag)."""

    terms: list[str]
    tags: list[str]
    rows: np.ndarray
    occurrences: np.ndarray

    def plus(self, other: ClassCounts, sign: int = 1) -> ClassCounts:
        """The counts of both sets of rows; with ``sign`` -1, of this set without the other.  Both have the same terms and tags."""
        return replace(self, rows=self.rows + sign * other.rows, occurrences=self.occurrences + sign * other.occurrences)


def count_classes(rows: DataFrame, terms: Sequence[str], tags: Sequence[str], by: Column, tag: Column | None = None) -> dict[object, ClassCounts]:
    """Counts of each group ``by`` of rows with ``features`` over ``terms``; one row for each group and tag leaves the tasks."""
    sums = rows.groupBy(by.alias("by"), (F.col("tag") if tag is None else tag).alias("tag")).agg(
        F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("features")).alias("total"))
    found: dict[object, ClassCounts] = {}
    for r in sums.collect():
        counts = found.setdefault(r["by"], no_counts(terms, tags))
        at = counts.tags.index(r["tag"])
        counts.rows[at] = r["n"]
        counts.occurrences[at] = np.rint(r["total"].toArray())  # Spark derives sums from running means
    return found


def no_counts(terms: Sequence[str], tags: Sequence[str]) -> ClassCounts:
    width = max(len(terms), 1)  # without terms there is one feature that no text has
    return ClassCounts(list(terms), list(tags), np.zeros(len(tags), np.int64), np.zeros((len(tags), width)))


@dataclass(frozen=True)
class BayesModel:
    """A fitted classifier, its classes in label order and its vocabulary."""

    classifier: NaiveBayesModel
    labels: list[str]
    terms: list[str]
    places: list[int]  # of the vocabulary among the counted terms

    def pipeline(self) -> PipelineModel:
        """The model for texts, of the same stages as ``models.fit_model`` gives."""
        return PipelineModel(stages=[
            features.lower_case_stage(), features.tokenizer_stage(), features.stop_words_stage(), features.count_vectorizer_model(self.terms),
            features.string_indexer_model(self.labels), self.classifier, IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=self.labels)])

    def predict(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with the predicted tag in ``column``, from ``features`` over all counted terms."""
        chosen = VectorSlicer(inputCol="features", outputCol=f"{column}_features", indices=self.places).transform(rows)
        classifier = self.classifier.copy({self.classifier.featuresCol: f"{column}_features", self.classifier.predictionCol: f"{column}_label",
                                           self.classifier.rawPredictionCol: "", self.classifier.probabilityCol: ""})
        named = IndexToString(inputCol=f"{column}_label", outputCol=column, labels=self.labels)
        return named.transform(classifier.transform(chosen)).drop(f"{column}_features", f"{column}_label")


def fit_counts(spark: SparkSession, counts: ClassCounts, vocabulary_size: int = VOCABULARY_SIZE, smoothing: float = 1.0) -> BayesModel:
    """The model that fitting on the counted rows would give: vocabulary, class index and classifier.

    Spark's estimator sees two rows for each class: one with all its occurrences, and an empty one that weighs as much as its other rows.
    """
    tags = sorted((k for k in range(len(counts.tags)) if counts.rows[k]), key=lambda k: (-counts.rows[k], counts.tags[k]))
    if not tags:
        raise ValueError("no labelled training rows")
    total = counts.occurrences.sum(axis=0)
    places = sorted((i for i in range(len(counts.terms)) if total[i]), key=lambda i: (-total[i], counts.terms[i]))[:vocabulary_size]
    # Without terms, one that no row of the sample has stands in: it weighs nothing.
    terms, places = ([counts.terms[i] for i in places], places) if places else ([""], [0])
    full = counts.occurrences[np.ix_(tags, places)]
    table = pa.table({"label": np.tile(np.arange(len(tags), dtype=float), 2), "weight": np.concatenate((np.ones(len(tags)), counts.rows[tags] - 1.0)),
                      "counts": [*full, *np.zeros_like(full)]})
    train = spark.createDataFrame(table).select("label", "weight", array_to_vector("counts").alias("features"))
    classifier = NaiveBayes(modelType="multinomial", smoothing=smoothing, weightCol="weight")
    return BayesModel(classifier.fit(train.coalesce(1)), [counts.tags[k] for k in tags], terms, places)
