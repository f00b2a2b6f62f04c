"""Retraining and switching models."""

import pytest

from conftest import data_dir
from mailsift.operators import models
from mailsift.plans import deployment
from mailsift.plans.warehouse import ingest_listed_files
from plain_bayes import PlainBayes, is_train


def test_candidate_against_stored_model(spark, workdir):
    old = spark.read.parquet(data_dir("sf0.01") + "/parsed_mail.parquet")
    new = ingest_listed_files(spark, data_dir("sf0.01"))
    # One file is in both tables; its old row, with another tag, must not count.
    shared = new.where("body is not null and tag is not null").first()
    old = old.unionByName(spark.createDataFrame([{**shared.asDict(), "tag": "tagged/hr"}], new.schema))
    service = workdir + "/service"
    deployment.start_service(old, service)
    found = {r["model"]: tuple(r)[1:] for r in deployment.retrain(old, new, service, workdir + "/table").collect()}

    def labelled(df):
        return [r for r in df.select("file", "tag", "body").collect() if r["tag"] is not None and r["body"] is not None]

    old_rows, new_rows = labelled(old), labelled(new)
    files = {r["file"] for r in new.select("file").collect()}
    first = [(r["tag"], r["body"]) for r in old_rows if is_train(r["file"])]
    both = [(r["tag"], r["body"]) for r in [*(r for r in old_rows if r["file"] not in files), *new_rows] if is_train(r["file"])]
    test = [r for r in new_rows if not is_train(r["file"])]
    hits = [sum(m.predict(r["body"]) == r["tag"] for r in test) for m in (PlainBayes(first), PlainBayes(both))]
    better = hits[1] > hits[0]
    assert found == {"stored": (len(first), len(test), hits[0], hits[0] / len(test), not better), "candidate": (len(both), len(test), hits[1], hits[1] / len(test), better)}
    assert deployment.model_in_service(spark, service)["train_rows"] == (len(both) if better else len(first))
    table = spark.read.parquet(workdir + "/table")
    assert table.columns == old.columns and table.count() == new.count() + old.join(new, "file", "left_anti").count()


def small(spark, pairs):
    rows = [(f"{i}", body, tag) for i in range(30) for body, tag in pairs]
    return spark.createDataFrame(rows, "file string, body string, tag string")


def test_interrupted_switch_keeps_the_old_model(spark, workdir, monkeypatch):
    service = workdir + "/service"
    with pytest.raises(ValueError):
        deployment.retrain(small(spark, [("a", "x")]), small(spark, [("a", "x")]), service, workdir + "/t")
    old = small(spark, [("apple", "fruit"), ("car", "other")])
    new = small(spark, [("apple pie", "cake"), ("car wash", "other")])
    first = deployment.start_service(old, service)
    look_up = deployment.model_in_service
    looks = []

    def dies_after_the_first_look(*given):
        looks.append(given)
        if len(looks) > 1:
            raise RuntimeError("the run ends here, with the new model written but not yet named")
        return look_up(*given)

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(deployment, "model_in_service", dies_after_the_first_look)
        deployment.retrain(old, new, service, workdir + "/table")
    assert deployment.model_in_service(spark, service)["model"] == first
    assert models.load_model(first)[1] == ["fruit", "other"]
    found = deployment.retrain(old, new, service, workdir + "/table").collect()
    assert [r["in_service"] for r in found] == [False, True]
    current = deployment.model_in_service(spark, service)
    assert current["number"] == 2 and models.load_model(current["model"])[1] == ["cake", "other"]
    # As good is not better.
    assert [r["in_service"] for r in deployment.retrain(old, new, service, workdir + "/table").collect()] == [True, False]
    assert deployment.model_in_service(spark, service) == current
