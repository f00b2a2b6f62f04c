"""Held-out evaluation as tables: confusion counts and micro / per-class metrics.

All metrics derive from the confusion counts, a ``groupBy`` whose output has
at most classes x classes rows, so everything after it is tiny.  Every scored
row counts, including rows whose tag never occurs in training (always wrong).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, actual_col: str = "tag", predicted_col: str = "prediction") -> DataFrame:
    """``(actual, predicted, n)`` for every pair that occurs."""
    return scored.groupBy(F.col(actual_col).alias("actual"), F.col(predicted_col).alias("predicted")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def _ratio(num, den):
    return F.when(den > 0, num / den)


def overall_metrics(confusion: DataFrame) -> DataFrame:
    """One row: ``test_rows``, ``correct`` and the micro precision, recall and F1.

    With one label per row, micro precision, recall and F1 all equal accuracy.
    """
    agg = confusion.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("correct"),
    )
    acc = _ratio(F.col("correct").cast("double"), F.col("test_rows"))
    return agg.select("test_rows", "correct", acc.alias("precision"), acc.alias("recall"), acc.alias("f1"))


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Per tag: support, predicted, true positives, precision, recall and F1."""
    both = F.struct(
        F.col("actual").alias("tag"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
        F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).cast("bigint").alias("true_pos"),
    )
    pred = F.struct(
        F.col("predicted").alias("tag"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("predicted"),
        F.lit(0).cast("bigint").alias("true_pos"),
    )
    sums = (
        confusion.select(F.explode(F.array(both, pred)).alias("r"))
        .select("r.*")
        .groupBy("tag")
        .agg(F.sum("support").cast("bigint").alias("support"), F.sum("predicted").cast("bigint").alias("predicted"),
             F.sum("true_pos").cast("bigint").alias("true_pos"))
    )
    precision = _ratio(F.col("true_pos").cast("double"), F.col("predicted"))
    recall = _ratio(F.col("true_pos").cast("double"), F.col("support"))
    with_pr = sums.select("tag", "support", "predicted", "true_pos", precision.alias("precision"),
                          recall.alias("recall"))
    f1 = (
        F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None).cast("double"))
        .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    )
    return with_pr.withColumn("f1", f1)


def misclassified(scored: DataFrame, labels: Sequence[str], keep: Sequence[str] = ("file", "subject")) -> DataFrame:
    """Scored rows whose prediction differs from the tag, with the model's confidence.

    ``actual_probability`` is the probability given to the true tag, NULL when
    that tag has no class.
    """
    # A filter on the prediction moves below the model and scores every row a second time; it cannot pass an explode.
    row = F.struct(*dict.fromkeys([*keep, "tag", "prediction", "probability"]))
    once = scored.select(F.explode_outer(F.array(row)).alias("row")).select("row.*")
    position = F.array_position(F.array(*[F.lit(t) for t in labels]), F.col("tag"))
    return once.where(~F.col("prediction").eqNullSafe(F.col("tag"))).select(
        *keep,
        "tag",
        "prediction",
        F.array_max("probability").alias("confidence"),
        F.when(position > 0, F.element_at(F.col("probability"), position.cast("int"))).alias("actual_probability"),
    )
