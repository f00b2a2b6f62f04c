"""Streaming jobs equal their batch counterparts and survive restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mailsift import streaming as live
from mailsift.plans.ingest import parse_tagged, parse_untagged, tagged_messages
from mailsift.operators import models
from mailsift.sources.file_tree import list_file_tree
from mailsift.plans.scoring import score_requests
from mailsift.streaming import predict

# Invented training rows.
TRAIN = [("invoice due now", "tagged/billing"), ("invoice paid", "tagged/billing"),
         ("party tonight", "tagged/social"), ("party photos", "tagged/social")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_export_stream_restarts_without_loss_or_repeats(spark, workdir):
    watch, out, ckpt = (os.path.join(workdir, n) for n in ("in", "out", "ckpt"))
    batches = [[("b/1.", "From: a\nX-FileName: a.nsf\n\nhi"), ("b/2.", None)],
               [("b/3.", "From: c\nX-FileName: c.nsf\n\nyo\nthere")]]
    for rows in batches:
        df = spark.createDataFrame(rows, "file string, message string")
        df.coalesce(1).write.mode("append").options(header=True, quoteAll=True, escape='"').csv(watch)
        live.ingest_export_stream(spark, watch, out, ckpt).awaitTermination()
    live.ingest_export_stream(spark, watch, out, ckpt).awaitTermination()
    everything = spark.createDataFrame(batches[0] + batches[1], "file string, message string")
    assert _rows(spark.read.parquet(out)) == _rows(parse_untagged(everything))


def test_tagged_stream_reads_late_files_once(spark, workdir):
    root, out, ckpt = (os.path.join(workdir, n) for n in ("tree", "out", "ckpt"))
    first = os.path.join(root, "tagged/billing/1.txt")
    late = os.path.join(root, "tagged/social/2.txt")
    os.makedirs(os.path.dirname(first))
    with open(first, "wb") as fh:
        fh.write(b"From: a\r\nX-FileName: a.nsf\r\n\r\nnew")
    live.ingest_tagged_stream(spark, root, ["tagged/billing", "tagged/social"], out, ckpt).awaitTermination()
    os.makedirs(os.path.dirname(late))
    with open(late, "wb") as fh:
        fh.write(b"From: b\r\nX-FileName: b.nsf\r\n\r\nold")
    old = (dt.datetime.now() - dt.timedelta(days=400)).timestamp()
    os.utime(late, (old, old))
    live.ingest_tagged_stream(spark, root, ["tagged/billing", "tagged/social"], out, ckpt).awaitTermination()
    live.ingest_tagged_stream(spark, root, ["tagged/billing", "tagged/social"], out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    expected = parse_tagged(tagged_messages(list_file_tree(spark, root)), ["tagged/billing", "tagged/social"])
    assert _rows(got) == _rows(expected)
    assert got.where(F.col("tag") == "tagged/social").count() == 1


def _requests(spark, rows):
    schema = "request_id long, sent_at timestamp, received_at timestamp, client string, payload string"
    return spark.createDataFrame(rows, schema)


def test_request_stream_dedups_across_batches_and_equals_batch(spark, workdir):
    model_path, watch, out, ckpt = (os.path.join(workdir, n) for n in ("model", "in", "out", "ckpt"))
    models.save_model(models.fit_model(spark.createDataFrame(TRAIN, "body string, tag string")), model_path)
    t0 = dt.datetime(2020, 1, 1, 10)
    h = dt.timedelta(hours=1)
    # Invented requests: a redelivery in a later batch, a malformed one, a late one.
    first = [(1, t0, t0, "a", '{"Body": "invoice"}'), (2, t0, t0 + h, "b", '{"Body": "party"')]
    second = [(3, t0 - 60 * h, t0 + 2 * h, "a", '{"Body": "party time"}'), (1, t0, t0, "a", '{"Body": "invoice"}')]
    for rows in (first, second):
        _requests(spark, rows).write.mode("append").parquet(watch)
        stream = spark.readStream.schema(_requests(spark, first).schema).parquet(watch)
        live.predict_request_stream(spark, stream, model_path, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    model, _ = models.load_model(model_path)
    assert _rows(got) == _rows(score_requests(model, _requests(spark, first + second)))
    assert got.where(F.col("request_id") == 2).first()["prediction"] is None


def test_hourly_counts_stream_counts_late_requests_in_their_hour(spark, workdir):
    model_path, watch, out, ckpt = (os.path.join(workdir, n) for n in ("model", "in", "out", "ckpt"))
    models.save_model(models.fit_model(spark.createDataFrame(TRAIN, "body string, tag string")), model_path)
    t0 = dt.datetime(2020, 1, 1, 10)
    h = dt.timedelta(hours=1)
    batches = [
        [(1, t0, t0, "a", '{"Body": "invoice"}'), (2, t0 + 5 * h, t0 + 5 * h, "a", '{"Body": "party"}')],
        [(3, t0 + 70 * h, t0 + 70 * h, "b", '{"Body": "invoice"}'), (1, t0, t0, "a", '{"Body": "invoice"}')],
        [(4, t0 + 1 * h, t0 + 71 * h, "b", '{"Body": "invoice paid"}'), (5, None, t0 + 71 * h, "b", '{"Body": "x"}')],
    ]
    for rows in batches:
        _requests(spark, rows).write.mode("append").parquet(watch)
        stream = spark.readStream.schema(_requests(spark, batches[0]).schema).parquet(watch)
        live.hourly_folder_counts_stream(spark, stream, model_path, out, ckpt).awaitTermination()
    got = {(r["hour"], r["prediction"]): r["requests"] for r in live.read_hourly_counts(spark, out).collect()}
    assert got == {
        (t0, "tagged/billing"): 1,
        (t0 + h, "tagged/billing"): 1,
        (t0 + 5 * h, "tagged/social"): 1,
        (t0 + 70 * h, "tagged/billing"): 1,
    }


def test_hourly_counts_survive_a_failed_snapshot(spark, workdir, monkeypatch):
    """A run that dies while it writes a snapshot repeats the micro-batch after the restart, and the counts stay right."""
    model_path, watch, out, ckpt = (os.path.join(workdir, n) for n in ("model", "in", "out", "ckpt"))
    models.save_model(models.fit_model(spark.createDataFrame(TRAIN, "body string, tag string")), model_path)
    t0 = dt.datetime(2020, 1, 1, 10)

    def run():
        stream = spark.readStream.schema(_requests(spark, [(0, t0, t0, "a", "")]).schema).parquet(watch)
        live.hourly_folder_counts_stream(spark, stream, model_path, out, ckpt, span=1).awaitTermination()

    def dies(*given):
        raise RuntimeError("the run ends before the snapshot is written")

    for i in range(5):
        _requests(spark, [(i, t0, t0, "a", '{"Body": "invoice"}')]).write.mode("append").parquet(watch)
        if i == 3:
            with monkeypatch.context() as broken, pytest.raises(Exception, match="before the snapshot"):
                broken.setattr(predict, "_newest_counts", dies)
                run()
            assert [r["requests"] for r in live.read_hourly_counts(spark, out).collect()] == [4]
        run()
        assert [r["requests"] for r in live.read_hourly_counts(spark, out).collect()] == [i + 1]
    spans = [r["span"] for r in spark.read.parquet(out + "/snapshots").select("span").distinct().collect()]
    assert max(spans) >= 1
    # Readers skip the parts of the log that the last snapshot holds.
    plan = predict._newest_counts(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert f"> {max(spans)})" in plan.split("PartitionFilters", 1)[1]


def test_request_stream_with_bounded_dedup_state(spark, workdir):
    model_path, watch, out, ckpt = (os.path.join(workdir, n) for n in ("model", "in", "out", "ckpt"))
    models.save_model(models.fit_model(spark.createDataFrame(TRAIN, "body string, tag string")), model_path)
    t0 = dt.datetime(2020, 1, 1, 10)
    h = dt.timedelta(hours=1)
    # Invented requests: request 1 is delivered again two hours later, within the one-day horizon.
    batches = [[(1, t0, t0, "a", '{"Body": "invoice"}'), (2, t0, t0, "a", '{"Body": "party"}')],
               [(1, t0, t0 + 2 * h, "a", '{"Body": "invoice"}'), (3, t0, t0 + 3 * h, "b", '{"Body": "party"}')]]
    for rows in batches:
        _requests(spark, rows).write.mode("append").parquet(watch)
        stream = spark.readStream.schema(_requests(spark, rows).schema).parquet(watch)
        live.predict_request_stream(spark, stream, model_path, out, ckpt, dedup_horizon="1 day").awaitTermination()
    ids = sorted(r["request_id"] for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3]


def test_export_stream_stopped_midway_resumes_exactly(spark, workdir):
    import time

    watch, out, ckpt = (os.path.join(workdir, n) for n in ("in", "out", "ckpt"))
    # Invented records, one small file each.
    rows = [(f"b/{i}.", f"From: u{i}\nX-FileName: u.nsf\n\nmessage {i}") for i in range(6)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], "file string, message string").coalesce(1).write.mode("append") \
            .options(header=True, quoteAll=True, escape='"').csv(watch)
    query = live.ingest_export_stream(spark, watch, out, ckpt, trigger={"processingTime": "0 seconds"},
                                      max_files_per_trigger=1)
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["numInputRows"] == 0) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    live.ingest_export_stream(spark, watch, out, ckpt).awaitTermination()
    everything = spark.createDataFrame(rows, "file string, message string")
    assert _rows(spark.read.parquet(out)) == _rows(parse_untagged(everything))
