"""Header and body parsing in both modes, on small messages built here."""

import pytest
from pyspark.sql import functions as F

from mailsift.functions.headers import body_compat, body_strict, header_compat, header_strict, parse_message

# A made-up message whose first line names the mailbox file; quoted lines below hold other names.
FILE_NAME_FIRST = "X-FileName: mara.nsf\nplease transfer the list\n> From: old@site.example Subject: list\nX-To: crew\nDate:\n"


def _one(spark, message, expr):
    df = spark.createDataFrame([(message,)], "message string")
    return df.select(expr(F.col("message")).alias("v")).first()["v"]


def test_first_match_takes_names_anywhere(spark):
    df = spark.createDataFrame([(FILE_NAME_FIRST,)], "message string")
    row = df.select(*parse_message(F.col("message"))).first().asDict()
    assert row["from_addr"] == "old@site.example Subject: list" and row["subject"] == "list"
    assert row["to_addrs"] == "crew" and row["x_to"] == "crew"
    assert row["sent_date"] == "" and row["message_id"] is None
    assert row["x_filename"] == "mara.nsf"
    assert row["body"] == "\nplease tra"


@pytest.mark.parametrize(
    "message,eol,name,expected",
    [
        ("From: a\n", "\n", "Subject", None),
        ("X-cc: \n", "\n", "X-cc", ""),
        ("X-To: Bo\n", "\n", "To", "Bo"),
        ("subject: x\n", "\n", "Subject", None),
        ("From: a\n\nSubject: quoted\n", "\n", "Subject", "quoted"),
        ("To: a,\n\tb\n", "\n", "To", "a,"),
        ("Subject: Re Subject: x\n", "\n", "Subject", "Re"),
        ("From: a\r\nTo: b\r\n", "\n", "From", "a\r"),
        ("From: a\nTo: b\n", "\r", "From", "a\nTo: b\n"),
        ("From: a\r\nTo: b\r\n", "\r\n", "From", "a"),
        ("From: a\r\nFrom: b", "\r\n", "From", "a"),
        ("From:", "\n", "From", ""),
        (None, "\n", "From", None),
    ],
)
def test_header_compat_edge_cases(spark, message, eol, name, expected):
    assert _one(spark, message, lambda c: header_compat(c, name, eol)) == expected


@pytest.mark.parametrize(
    "message,expected",
    [
        ("X-FileName: u.nsf\n\nhello", "\n\nhello"),
        ("X-FileName: u.nsf", ""),
        ("X-FileName: u.nsf\n\nwire transfer done", "\n\nwire tra"),
        ("X-FileName: u.nsf\n\na X-FileName: b", "\n\na "),
        ("X-FileName: u.pst\n\nhello", None),
        ("X-FileName: u.pst\n\nwire transfer done", "er done"),
        ("no file name here", None),
        (None, None),
    ],
)
def test_body_compat_edge_cases(spark, message, expected):
    assert _one(spark, message, body_compat) == expected


@pytest.mark.parametrize(
    "message,name,expected",
    [
        ("From: a\nTo: b\n\nSubject: in body\n", "Subject", None),
        ("from: a\n\nbody", "From", "a"),
        ("To: a,\n\tb\nSubject: s\n\n", "To", "a,\tb"),
        ("To: a,\r\n b\r\nX-To: c\r\n\r\nbody", "To", "a, b"),
        ("X-To: c\n\nbody", "To", None),
        ("  \n\nFrom:  x  \n\nbody", "From", "x"),
        ("X-cc:\n\n", "X-cc", ""),
        ("Subject: one\nSubject: two\n\n", "Subject", "one"),
        (None, "From", None),
    ],
)
def test_header_strict(spark, message, name, expected):
    assert _one(spark, message, lambda c: header_strict(c, name)) == expected


@pytest.mark.parametrize(
    "message,expected",
    [
        ("From: a\n\nwire transfer done\n", "wire transfer done\n"),
        ("From: a\r\n\r\nline\r\nX-FileName: b\r\n", "line\r\nX-FileName: b\r\n"),
        ("From: a\n", ""),
        ("\n\nFrom: a\n\nbody  ", "body  "),
        (None, None),
    ],
)
def test_body_strict(spark, message, expected):
    assert _one(spark, message, body_strict) == expected


def test_unknown_mode_raises():
    with pytest.raises(ValueError):
        parse_message(F.col("message"), mode="loose")


def test_mail_dates(spark):
    import datetime as dt

    from mailsift.functions.dates import parse_mail_date

    values = ["Sat, 5 Jan 2019 07:47:52 -0800 (PST)\r", "2019-01-05T04:29:07Z", "Mon, 31 Dec 2018 20:54:41 -0500",
              "soon", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_mail_date(F.col("d"))).collect()]
    assert got == [dt.datetime(2019, 1, 5, 15, 47, 52), dt.datetime(2019, 1, 5, 4, 29, 7),
                   dt.datetime(2019, 1, 1, 1, 54, 41), None, None]
