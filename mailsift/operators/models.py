"""Classifiers over bag-of-words features, as stock Spark ML pipelines.

A fitted model is a ``PipelineModel`` of stock stages only:

    RegexTokenizer -> StopWordsRemover -> CountVectorizerModel ->
    StringIndexerModel -> classifier -> IndexToString

so ``PipelineModel.load`` restores it without this package.  The
``StringIndexerModel`` carries the class names; it is skipped when scoring
(input rows carry no ``tag`` column), so a tag never seen in training cannot
fail a scoring job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import DEFAULT_MODEL_TYPE, VOCABULARY_SIZE
from mailsift.operators import features as feat
from mailsift.session import spread_training_rows

TREE_SEED = 1
MLP_SEED = 1234


def make_classifier(model_type: str, num_features: int, num_classes: int, seed: int = TREE_SEED):
    """The estimator for ``model_type``; an unknown name raises ``KeyError``.

    Settings: naive Bayes multinomial with smoothing 1; logistic regression with
    L2 penalty 0.3 and 20 iterations; one tree and a ten-tree forest with a fixed
    seed (Gini, depth 5, 32 bins); a perceptron with hidden layers 100 and 20,
    whose input and output sizes follow the vocabulary and the classes.
    """
    builders = {
        "NaiveBayes": lambda: NaiveBayes(modelType="multinomial", smoothing=1.0),
        "LogisticRegression": lambda: LogisticRegression(family="multinomial", maxIter=20, regParam=0.3, elasticNetParam=0.0),
        "DecisionTreeClassifier": lambda: DecisionTreeClassifier(seed=seed),
        "RandomForestClassifier": lambda: RandomForestClassifier(numTrees=10, seed=seed),
        "MultilayerPerceptronClassifier": lambda: MultilayerPerceptronClassifier(
            tol=1e-3, maxIter=10000, layers=[num_features, 100, 20, num_classes],
            blockSize=128, seed=MLP_SEED),
    }
    return builders[model_type]()


def fit_model(
    train: DataFrame,
    model_type: str = DEFAULT_MODEL_TYPE,
    vocabulary_size: int = VOCABULARY_SIZE,
    seed: int = TREE_SEED,
    classes: Sequence[tuple[str, int]] | None = None,
) -> PipelineModel:
    """Fit tokens, vocabulary, class index and classifier on ``train`` (body, tag).

    ``train`` must hold no NULL body or tag (see ``features.labelled_rows``).
    ``classes`` are the ``features.class_counts`` of ``train`` when already known.
    """
    if model_type not in ("NaiveBayes", "LogisticRegression", "DecisionTreeClassifier",
                          "RandomForestClassifier", "MultilayerPerceptronClassifier"):
        raise KeyError(model_type)
    train = train.select("body", "tag")
    tokenizer = feat.tokenizer_stage()
    remover = feat.stop_words_stage()
    classes = classes if classes is not None else feat.class_counts(train)
    labels = [tag for tag, _ in classes]
    train = spread_training_rows(train, sum(rows for _, rows in classes))
    tokens = feat.filtered_tokens(train)
    terms = feat.vocabulary_list(feat.fit_vocabulary(tokens, vocabulary_size))
    if not labels:
        raise ValueError("no labelled training rows: every row has a NULL body or tag, or the split left none")
    classifier = make_classifier(model_type, max(len(terms), 1), max(len(labels), 2), seed)
    stages = [
        feat.lower_case_stage(),
        tokenizer,
        remover,
        feat.count_vectorizer_model(terms),
        feat.string_indexer_model(labels),
        classifier,
        IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=labels),
    ]
    return Pipeline(stages=stages).fit(train)


def model_labels(model: PipelineModel) -> list[str]:
    """Class names in label order, from the model's ``StringIndexerModel``."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("model has no StringIndexerModel stage")


def score(model: PipelineModel, df: DataFrame, body_col: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """Score ``df``: ``keep`` columns, ``body``, ``probability`` (array in label order), ``prediction`` (tag name).

    A NULL body yields NULL probability and prediction and the row is kept; an
    empty body is scored (from the priors alone for naive Bayes).  Scoring is a
    projection: no shuffle, no Python.
    """
    keep = [c for c in keep if c != body_col]
    renamed = {c: f"_keep_{i}" for i, c in enumerate(keep)}
    inp = df.select(
        *[F.col(c).alias(renamed[c]) for c in keep],
        F.col(body_col).isNotNull().alias("_has_body"),
        F.col(body_col).alias("_body_in"),
        F.coalesce(F.col(body_col), F.lit("")).alias("body"),
    )
    out = model.transform(inp)
    has = F.col("_has_body")
    return out.select(
        *[F.col(renamed[c]).alias(c) for c in keep],
        F.col("_body_in").alias("body"),
        F.when(has, vector_to_array(F.col("probability"))).alias("probability"),
        F.when(has, F.col("predicted_tag")).alias("prediction"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Store ``model`` at ``path``, replacing any model there.

    Replacing is not atomic: a reader loading ``path`` during the write can fail.
    While a model is in service, write the new one to a new path and point the
    scoring jobs at it.
    """
    model.write().overwrite().save(path)


def load_model(path: str) -> tuple[PipelineModel, list[str]]:
    """Load a stored model and its class names."""
    model = PipelineModel.load(path)
    return model, model_labels(model)


def naive_bayes_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(tag, label, term, log_prior, log_weight)``: one row per class and vocabulary term.

    The parameters are already on the driver inside the fitted model (classes x
    vocabulary terms), so the table is built from them directly.
    """
    nb = next((s for s in model.stages if isinstance(s, NaiveBayesModel)), None)
    if nb is None:
        raise ValueError("model has no NaiveBayesModel stage")
    from pyspark.ml.feature import CountVectorizerModel

    cv = next(s for s in model.stages if isinstance(s, CountVectorizerModel))
    labels = model_labels(model)
    terms = list(cv.vocabulary)
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    rows = [
        (labels[k], float(k), terms[j], float(pi[k]), float(theta[k][j]))
        for k in range(len(labels))
        for j in range(len(terms))
    ]
    schema = "tag string, label double, term string, log_prior double, log_weight double"
    return spark.createDataFrame(rows, schema)
