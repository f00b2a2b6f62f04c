"""Keeping a model in service: retrain with new mail, and switch only to a better model.

A service folder holds one folder for each model and ``in-service``, a table with a row for each switch.  The newest row names the model in use.  A model is complete before its row is
written, and a row appears with its file in one step, so readers find the old model or the new one, never part of one.  If a run stops half way, the old model stays in service and the next run
starts over.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import features, models
from mailsift.plans.training import labelled_split, test_rows, train_rows
from mailsift.sources.sinks import write_parquet_overwrite
from mailsift.sources.tables import read_if_written

SWITCHES = "number bigint, model string, train_rows bigint"


def model_in_service(spark: SparkSession, service: str) -> Row | None:
    """``number``, ``model`` (its path) and ``train_rows`` of the newest switch; None before the first."""
    switches = read_if_written(spark, service.rstrip("/") + "/in-service", SWITCHES)
    if switches is None:
        return None
    return switches.orderBy(F.desc("number"), F.desc("model")).first()


def put_in_service(spark: SparkSession, service: str, model: PipelineModel, n_train: int) -> str:
    """Store ``model`` in a new folder, then name it as the one in use; returns its path."""
    path = f"{service.rstrip('/')}/model-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    current = model_in_service(spark, service)
    switch = spark.createDataFrame([(current["number"] + 1 if current else 1, path, n_train)], SWITCHES)
    switch.coalesce(1).write.mode("append").parquet(service.rstrip("/") + "/in-service")
    return path


def start_service(parsed: DataFrame, service: str) -> str:
    """Train the configured model on ``parsed`` and put it in service."""
    train = train_rows(labelled_split(parsed))
    classes = features.class_counts(train)
    return put_in_service(parsed.sparkSession, service, models.fit_model(train, classes=classes), sum(n for _, n in classes))


def retrain(old: DataFrame, new: DataFrame, service: str, table_path: str) -> DataFrame:
    """Fit a candidate on old and new mail, and put it in service if it sorts held-out new mail better than the model in service.

    ``old`` and ``new`` are parsed tagged tables; where both hold a file, the new rows count.  Together they are written to ``table_path``, which must not be where ``old`` is read from.  Returns
    ``(model, train_rows, test_rows, correct, accuracy, in_service)`` for ``stored`` and ``candidate``.
    """
    spark = old.sparkSession
    current = model_in_service(spark, service)
    if current is None:
        raise ValueError(f"no model is in service at {service}")
    kept = old.join(new.select("file").distinct(), "file", "left_anti").select(*old.columns)
    table = write_parquet_overwrite(kept.unionByName(new), table_path)
    train, test = train_rows(labelled_split(table)), test_rows(labelled_split(new))
    classes = features.class_counts(train)
    candidate = models.fit_model(train, classes=classes)
    n_train = sum(n for _, n in classes)
    tested = []
    for name, rows, model in (("stored", current["train_rows"], PipelineModel.load(current["model"])), ("candidate", n_train, candidate)):
        scored = models.score(model, test, keep=["tag"])
        n, correct = scored.agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == F.col("tag"))).first()
        tested.append((name, rows, n, correct, correct / n if n else None))
    better = tested[1][3] > tested[0][3]
    if better:
        put_in_service(spark, service, candidate, n_train)
    return spark.createDataFrame([(*row, (row[0] == "candidate") == better) for row in tested],
                                 "model string, train_rows bigint, test_rows bigint, correct bigint, accuracy double, in_service boolean")
