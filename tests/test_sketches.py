"""Sketch results stay within their stated error of exact answers."""

from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from mailsift.plans import warehouse
from mailsift.operators import features, parse
from mailsift.plans import training
from mailsift.sources.tables import read_table


def test_approx_vocabulary_error_bound(spark):
    folder = data_dir("sf0.1")
    approx = {r["term"]: r["occurrences"] for r in warehouse.approx_vocabulary(spark, folder).collect()}
    split = training.labelled_split(read_table(spark, folder, "parsed_mail"))
    tokens = features.filtered_tokens(training.train_rows(split))
    exact = Counter({r["term"]: r["occurrences"] for r in features.term_counts(tokens).collect()})
    total = sum(exact.values())
    assert len(approx) <= 500
    for term, est in approx.items():
        assert abs(est - exact[term]) <= 0.001 * total
    c500 = sorted(exact.values(), reverse=True)[499]
    for term, count in exact.items():
        if count > c500 + 0.002 * total:
            assert term in approx


def test_approx_distinct_senders_within_five_percent(spark):
    folder = data_dir("sf0.1")
    got = {r["mailbox"]: r for r in warehouse.approx_distinct_senders_by_mailbox(spark, folder).collect()}
    headers = parse.parse_headers(read_table(spark, folder, "mail_export"), eol="\n")
    exact = headers.groupBy(F.substring_index("file", "/", 1).alias("mailbox")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("from_addr").alias("senders")
    )
    for r in exact.collect():
        assert got[r["mailbox"]]["messages"] == r["messages"]
        assert abs(got[r["mailbox"]]["senders"] - r["senders"]) <= 0.05 * r["senders"]


def test_body_length_quantiles_rank_error(spark):
    folder = data_dir("sf0.1")
    got = {r["tag"]: r for r in warehouse.body_length_quantiles_by_folder(spark, folder).collect()}
    parsed = read_table(spark, folder, "parsed_mail").where(F.col("body").isNotNull())
    lengths = {}
    for r in parsed.select("tag", F.char_length("body").alias("n")).collect():
        lengths.setdefault(r["tag"], []).append(r["n"])
    for tag, values in lengths.items():
        values.sort()
        row = got[tag]
        assert row["rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in values
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_request_latency_rank_error(spark):
    folder = data_dir("sf0.1")
    got = {r["client"]: r for r in warehouse.request_latency_by_client(spark, folder).collect()}
    rows = read_table(spark, folder, "predict_requests").dropDuplicates(["request_id"]).collect()
    delays = {}
    for r in rows:
        if r["sent_at"] is not None and r["received_at"] is not None:
            delays.setdefault(r["client"], []).append((r["received_at"] - r["sent_at"]).total_seconds())
    assert set(got) == set(delays)
    for client, values in delays.items():
        values.sort()
        row = got[client]
        assert row["requests"] == len(values)
        assert abs(row["max_seconds"] - values[-1]) < 1e-6
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            v = row[col]
            assert any(abs(v - x) < 1e-6 for x in values)
            lo = sum(x < v - 1e-6 for x in values) + 1
            hi = sum(x <= v + 1e-6 for x in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1
