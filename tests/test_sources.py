"""Readers and writers round-trip files the tests write themselves."""

import os

import pytest

from mailsift.plans.ingest import tagged_messages
from mailsift.sources.export_csv import NULL_MARKER, read_export_csv
from mailsift.sources.file_tree import list_file_tree, union_depth_scans
from mailsift.sources.sinks import RESPONSE_SCHEMA, read_json_responses, write_json_lines, write_parquet_overwrite

# Invented export records with the awkward cases a CSV export holds.
RECORDS = [
    ("box-a/inbox/1.", 'Subject: "quoted", with comma\nline two\n'),
    ("box-a/inbox/2.", "Subject: crlf\r\n\r\nbody\r\n"),
    ("box-b/sent/3.", "   leading and trailing   "),
    ("box-b/sent/4.", "Привет, naïve 😀 \"x\""),
    ("box-c/x/5.", None),
    ("box-c/x/6.", ""),
]


def test_csv_export_round_trip(spark, workdir):
    folder = os.path.join(workdir, "export")
    df = spark.createDataFrame(RECORDS, "file string, message string")
    df.repartition(3).write.options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
                                    ignoreTrailingWhiteSpace=False, nullValue=NULL_MARKER, emptyValue="").csv(folder)
    with open(os.path.join(folder, "_ignored.csv"), "w") as fh:
        fh.write('"file","message"\n"hidden","should not be read"\n')
    back = read_export_csv(spark, folder)
    assert back.columns == ["file", "message"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(RECORDS, key=str)


def _write(root, rel, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_file_tree_listing(spark, workdir):
    root = os.path.join(workdir, "tree")
    _write(root, "tagged/business/a.txt", b"From: a\r\n")
    _write(root, "tagged/business/d2/d3/d4/d5/deep.txt", b"deep")
    _write(root, "tagged/my folder/älter/b.txt", b"ok")
    _write(root, "tagged/bad/c.txt", b"ok\xff\xfeend")
    _write(root, "tagged/_sent/s.txt", b"sent")
    _write(root, "tagged/x/.hidden.txt", b"hidden")
    _write(root, "tagged/x/empty.txt", b"")
    rows = {r["file"]: r["message"] for r in tagged_messages(list_file_tree(spark, root)).collect()}
    names = sorted(p.split(root, 1)[1] for p in rows)
    assert names == ["/tagged/bad/c.txt", "/tagged/business/a.txt", "/tagged/business/d2/d3/d4/d5/deep.txt",
                     "/tagged/my folder/älter/b.txt"]
    bad = next(m for p, m in rows.items() if p.endswith("c.txt"))
    assert bad.startswith("ok�") and bad.endswith("end")
    crlf = next(m for p, m in rows.items() if p.endswith("a.txt"))
    assert crlf == "From: a\r\n"
    # A hidden folder passed as its own root is listed, but ingest still skips it.
    assert list_file_tree(spark, os.path.join(root, "tagged/_sent")).count() == 1
    assert tagged_messages(list_file_tree(spark, os.path.join(root, "tagged/_sent"))).count() == 0


def test_union_depth_scans_repeats_files_by_depth(spark, workdir):
    root = os.path.join(workdir, "tree")
    for depth in range(1, 6):
        _write(root, "/".join(["d"] * (depth - 1) + [f"f{depth}.txt"]), b"x")
    scans = union_depth_scans(list_file_tree(spark, root), "file:" + root)
    copies = {r["file"].rsplit("/", 1)[1]: r["n"] for r in scans.groupBy("file").count().withColumnRenamed("count", "n").collect()}
    assert copies == {"f1.txt": 1, "f2.txt": 2, "f3.txt": 2, "f4.txt": 2, "f5.txt": 1}


def test_parquet_overwrite_replaces(spark, workdir):
    path = os.path.join(workdir, "table")
    df = spark.createDataFrame([("a\r\nb", ""), (None, "ü")], "x string, y string")
    write_parquet_overwrite(df, path)
    back = write_parquet_overwrite(df, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_json_responses_round_trip(spark, workdir):
    path = os.path.join(workdir, "responses")
    rows = [(1, "line\nbreak \u0001 ü 😀 \"q\"", [1e-300, 1.0 - 1e-12], "tagged/hr"), (2, None, None, None)]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    write_json_lines(df, path)
    back = {r["request_id"]: r for r in read_json_responses(spark, path).collect()}
    assert back[1]["body"] == rows[0][1]
    assert back[1]["probability"] == pytest.approx(rows[0][2], rel=1e-12)
    assert back[2]["body"] is None and back[2]["prediction"] is None


def test_request_decoding(spark):
    from mailsift.plans.scoring import scan_requests

    # Invented payloads covering the malformed cases.
    payloads = ['{"Body": "a\\u00e9"}', '{"body": "x"}', '{"Body": null}', '{"Body": "cut', '[{"Body": "z"}]',
                '{"Body": 5}', '{"Body": "", "Subject": "s"}', "not json"]
    df = spark.createDataFrame(list(enumerate(payloads)), "request_id long, payload string")
    got = [(r["body"], r["valid"]) for r in scan_requests(df).orderBy("request_id").collect()]
    assert got == [("aé", True), (None, True), (None, True), (None, False), (None, False), (None, True),
                   ("", True), (None, False)]


def test_undecodable_files_match_python_decoder(spark):
    from conftest import data_dir
    from mailsift.plans import warehouse
    from mailsift.sources.file_tree import listing_from_table, readable_files
    from mailsift.sources.tables import read_table

    folder = data_dir("sf0.1")
    got = {(r["path"], r["length"]) for r in warehouse.undecodable_files(spark, folder).collect()}
    expected = set()
    for r in readable_files(listing_from_table(read_table(spark, folder, "tagged_files"))).collect():
        try:
            bytes(r["content"]).decode("utf-8")
        except UnicodeDecodeError:
            expected.add((r["path"], r["length"]))
    assert got == expected and expected


@pytest.mark.parametrize("data", [b"\xc0\xaf", b"\xed\xa0\x80", b"ab\xe2\x82", b"\xf4\x90\x80\x80", b"ok"])
def test_utf8_validity_edge_cases(spark, data):
    from mailsift.operators.profiling import undecodable_files

    df = spark.createDataFrame([("p", len(data), bytearray(data))], "path string, length long, content binary")
    flagged = undecodable_files(df).count() == 1
    try:
        data.decode("utf-8")
        valid = True
    except UnicodeDecodeError:
        valid = False
    assert flagged == (not valid)
