"""The command line runs the train and predict stages end to end."""

import os
import subprocess
import sys

from conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_train_then_predict(workdir, spark):
    model, out = os.path.join(workdir, "model"), os.path.join(workdir, "responses")
    env = dict(os.environ, PYTHONPATH=REPO, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    folder = data_dir("sf0.001")
    train = subprocess.run([sys.executable, "-m", "mailsift", "train", "--parsed", folder + "/parsed_mail.parquet",
                            "--model", model], env=env, capture_output=True, text=True, timeout=600)
    assert train.returncode == 0, train.stderr[-2000:]
    assert "NaiveBayes" in train.stdout
    predict = subprocess.run([sys.executable, "-m", "mailsift", "predict", "--requests",
                              folder + "/predict_requests.parquet", "--model", model, "--out", out],
                             env=env, capture_output=True, text=True, timeout=600)
    assert predict.returncode == 0, predict.stderr[-2000:]
    from mailsift.sources.sinks import read_json_responses

    responses = read_json_responses(spark, out)
    requests = spark.read.parquet(folder + "/predict_requests.parquet")
    assert responses.count() == requests.select("request_id").distinct().count()


def test_preprocess(workdir, spark):
    export, tree = os.path.join(workdir, "export"), os.path.join(workdir, "tree")
    os.makedirs(export)
    # Invented export records and message files.
    with open(os.path.join(export, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write('"file","message"\n"box/inbox/1.","From: a\nX-FileName: a.nsf\n\nhello ""there"""\n')
        fh.write('"box/inbox/2.","From: b\nX-FileName: b.pst\n\nbye"\n')
    for rel, data in [("tagged/hr/1.txt", b"From: c\r\nX-FileName: c.nsf\r\n\r\nnew policy"),
                      ("tagged/misc/2.txt", b"From: d\r\nX-FileName: d.nsf\r\n\r\nother")]:
        path = os.path.join(tree, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    untagged, tagged = os.path.join(workdir, "untagged"), os.path.join(workdir, "tagged")
    env = dict(os.environ, PYTHONPATH=REPO, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    run = subprocess.run([sys.executable, "-m", "mailsift", "preprocess", "--export", export, "--tree", tree,
                          "--untagged-out", untagged, "--tagged-out", tagged, "--category", "tagged/hr"],
                         env=env, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    rows = {r["from_addr"]: r for r in spark.read.parquet(untagged).collect()}
    assert rows["a"]["body"] == '\n\nhello "there"' and rows["a"]["tag"] == ""
    assert rows["b"]["body"] is None
    tags = {r["from_addr"]: r["tag"] for r in spark.read.parquet(tagged).collect()}
    assert tags == {"c": "tagged/hr", "d": None}


def test_preprocess_strict_then_classify(workdir, spark):
    export, tree = os.path.join(workdir, "export"), os.path.join(workdir, "tree")
    os.makedirs(export)
    # Made-up export records and message files.
    with open(os.path.join(export, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write('"file","message"\n"box/inbox/1.","from: a\nX-FileName: a.nsf\n\ninvoice due"\n"box/inbox/2.","from: b"\n')
    for rel, text in [("tagged/bills/1.txt", "from: c\n\ninvoice overdue"), ("tagged/fun/2.txt", "from: d\n\nparty tonight")]:
        os.makedirs(os.path.dirname(os.path.join(tree, rel)), exist_ok=True)
        with open(os.path.join(tree, rel), "w", encoding="utf-8") as fh:
            fh.write(text)
    untagged, tagged, model, out = (os.path.join(workdir, n) for n in ("untagged", "tagged", "model", "sorted"))
    env = dict(os.environ, PYTHONPATH=REPO, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")

    def run(*args):
        done = subprocess.run([sys.executable, "-m", "mailsift", *args], env=env, capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]

    run("preprocess", "--export", export, "--tree", tree, "--untagged-out", untagged, "--tagged-out", tagged, "--mode", "strict",
        "--category", "tagged/bills", "--category", "tagged/fun")
    parsed = {r["from_addr"]: (r["body"], r["tag"]) for r in spark.read.parquet(tagged).collect()}
    assert parsed == {"c": ("invoice overdue", "tagged/bills"), "d": ("party tonight", "tagged/fun")}

    from mailsift.operators import models

    models.save_model(models.fit_model(spark.read.parquet(tagged)), model)
    run("classify", "--export", export, "--model", model, "--out", out)
    folders = {r["file"]: r["prediction"] for r in spark.read.parquet(out).collect()}
    assert folders == {"box/inbox/1.": "tagged/bills", "box/inbox/2.": None}
