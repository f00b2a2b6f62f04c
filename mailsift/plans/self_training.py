"""Learning from untagged mail: the model tags it, learns from its own tags, and tags it again until the tags settle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import VOCABULARY_SIZE
from mailsift.operators import bayes, features, models
from mailsift.plans.training import labelled_split

MOST_ROUNDS = 10


def self_train(parsed: DataFrame, untagged: DataFrame, model_path: str | None = None, most_rounds: int = MOST_ROUNDS,
               vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """``(round, untagged_rows, changed, test_rows, correct, accuracy)`` for each round; the last round's model is stored at ``model_path``.

    Round 0 is the model of the train rows of ``parsed``.  Each later round tags the rows of ``untagged`` (with a ``body``) with the model before it and fits on them and
    the train rows.  Rounds end when no tag changes.  Test rows only measure.

    All texts are tokenized and counted once.  The terms of tagged and untagged mail together don't depend on the tags, so there are two vocabularies, and a round is one
    pass over the counts: it applies the last two models to each row and adds the row to the class that the newer one gives.
    """
    spark = parsed.sparkSession
    split = labelled_split(parsed).select("set", "tag", "body")
    unknown = untagged.where(F.col("body").isNotNull()).select(F.lit("untagged").alias("set"), F.lit(None).cast("string").alias("tag"), "body")
    tokens = bayes.stored_tokens(split.unionByName(unknown), ["set", "tag"])
    # Train rows count towards both vocabularies, untagged ones towards the second.
    samples = F.when(F.col("set") == "train", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    counts = bayes.occurrences(tokens.where(F.col("set") != "test"), "set").select(F.explode(samples).alias("sample"), "term", "n")
    terms = bayes.frequent_terms(counts.groupBy("sample", "term").agg(F.sum("n").alias("n")), vocabulary_size)
    tags = [tag for tag, _ in features.class_counts(tokens.where(F.col("set") == "train"))]
    rows = bayes.with_features(tokens, terms, ["set", "tag"])
    test, unknown = rows.where(F.col("set") == "test"), rows.where(F.col("set") == "untagged").select("features")
    nothing = bayes.no_counts(terms, tags)
    train = bayes.count_classes(rows.where(F.col("set") == "train"), terms, tags, F.lit(0)).get(0, nothing)

    fitted = [bayes.fit_counts(spark, train, vocabulary_size)]
    result = [(0, 0, 0, *_hits(fitted[0], test))]
    for number in range(1, most_rounds + 1):
        tagged = fitted[-1].predict(unknown, "new")
        if number > 1:
            tagged = fitted[-2].predict(tagged, "old")
        same = F.col("new") == F.col("old") if number > 1 else F.lit(False)
        groups = bayes.count_classes(tagged, terms, tags, same, F.col("new"))
        guessed = groups.get(True, nothing).plus(groups.get(False, nothing))
        changed = int(groups.get(False, nothing).rows.sum())
        fitted.append(bayes.fit_counts(spark, train.plus(guessed), vocabulary_size))
        result.append((number, int(guessed.rows.sum()), changed, *_hits(fitted[-1], test)))
        if not changed:
            break
    if model_path:
        models.save_model(fitted[-1].pipeline(), model_path)
    return spark.createDataFrame(result, "round int, untagged_rows bigint, changed bigint, test_rows bigint, correct bigint, accuracy double")


def _hits(model: bayes.BayesModel, test: DataFrame) -> tuple[int, int, float | None]:
    n, correct = model.predict(test, "guess").agg(F.count(F.lit(1)), F.count_if(F.col("guess") == F.col("tag"))).first()
    return n, correct, correct / n if n else None
