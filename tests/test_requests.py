"""Prediction requests: all payloads are made up for the test."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mailsift.functions.dates import parse_mail_date
from mailsift.functions.requests import request_body, request_is_valid
from mailsift.operators import models, sketches
from mailsift.sources.export_csv import CSV_OPTIONS, read_export_csv
from mailsift.sources.sinks import read_json_responses, write_json_lines
from mailsift.streaming import hourly_folder_counts_stream, read_hourly_counts

DEEP = '{"Body": "a", "x": ' + "[" * 3000 + "]" * 3000 + "}"
CASES = [
    ('{"Body": "a\\u00e9"}', True, "aé"), ('{"Body":"a"} trailing', False, None), ('{"Body":"a"}}', False, None), ('{"Body":"a"}{"Body":"b"}', False, None),
    ('{"Body":"a","Body":"b"}', True, "b"), ('{"body":"a"}', True, None), ('{"Body":null}', True, None), ('{"Body":5}', True, None), ('[{"Body":"a"}]', False, None),
    ('{"Body":"a"', False, None), ("", False, None), (None, False, None), ('{"Body":NaN}', False, None), ('{"n":' + "9" * 5000 + ',"Body":"a"}', True, "a"), (DEEP, True, "a"),
]


def test_request_payloads(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, payload string")
    rows = df.select("i", request_is_valid(F.col("payload")).alias("valid"), request_body(F.col("payload")).alias("body")).collect()
    assert {r["i"]: (r["valid"], r["body"]) for r in rows} == {i: c[1:] for i, c in enumerate(CASES)}


def test_very_long_body_survives_to_the_responses(spark, workdir):
    size = 21_000_000
    df = spark.createDataFrame([(1, json.dumps({"Body": "x" * size}))], "request_id bigint, payload string")
    write_json_lines(df.select("request_id", request_body(F.col("payload")).alias("body")), workdir + "/responses")
    assert read_json_responses(spark, workdir + "/responses").select(F.length("body")).first()[0] == size


@pytest.mark.parametrize("late", [timedelta(0), timedelta(days=3)])
def test_future_clock_loses_no_request(spark, workdir, late):
    """One request dated ten days ahead does not push others, however late, out of the hourly counts."""
    train = spark.createDataFrame([("red wine", "a"), ("blue sky", "b")], "body string, tag string")
    models.save_model(models.fit_model(train, "NaiveBayes"), workdir + "/model")
    now = datetime(2021, 5, 4, 12, 30)
    batches = [[(1, now, now), (2, now + timedelta(days=10), now)], [(3, now + timedelta(hours=1) - late, now + timedelta(hours=1))], [(4, now - late, now)]]
    schema = "request_id bigint, sent_at timestamp, received_at timestamp, client string, payload string"
    for batch in batches:
        rows = [(*r, "c", '{"Body": "red"}') for r in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(workdir + "/inbox")
        stream = spark.readStream.schema(schema).parquet(workdir + "/inbox")
        hourly_folder_counts_stream(spark, stream, workdir + "/model", workdir + "/log", workdir + "/checkpoint").awaitTermination()
    assert read_hourly_counts(spark, workdir + "/log").agg(F.sum("requests")).first()[0] == 4


def test_mail_dates(spark):
    values = {"Tue, 4 May 2021 12:30:00 GMT": "2021-05-04 12:30:00", "4 May 2021 12:30:00 +0200 (CEST)": "2021-05-04 10:30:00", "12:30:00": None, "2021-05-04T12:30:00Z": "2021-05-04 12:30:00"}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_mail_date(F.col("v")).cast("string").alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == values


def test_csv_tells_empty_from_null(spark, workdir):
    rows = [("a", ""), ("b", None), ("c", 'x "quoted"\nline')]
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")} | {"quoteAll": "true"}
    spark.createDataFrame(rows, "file string, message string").write.options(**options).csv(workdir + "/csv")
    assert sorted(map(tuple, read_export_csv(spark, workdir + "/csv").collect())) == rows


def test_distinct_senders_of_small_and_large_groups(spark):
    small = spark.range(60_000).select((F.col("id") % 5000).alias("box"), F.col("id").cast("string").alias("sender"))
    large = spark.range(400_000).select(F.lit(-1).cast("bigint").alias("box"), F.col("id").cast("string").alias("sender"))
    found = sketches.approx_distinct_by_group(small.union(large), "box", "sender")
    assert found.where("box >= 0 AND senders != 12").count() == 0
    assert abs(found.where("box < 0").first()["senders"] - 400_000) < 20_000
