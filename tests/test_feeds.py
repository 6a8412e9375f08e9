"""Feed parsing and feed reports, checked against the plain-Python model."""

from __future__ import annotations

import datetime as dt

import pytest
from newswire.session import read_table
from newswire.sources import feeds as src

from . import model
from .conftest import tables_dir

SCALES = ["sf0.01", "odd"]


def _docs(spark, scale):
    return [r.asDict() for r in read_table(spark, tables_dir(scale), "feed_documents").collect()]


def test_parse_edge_documents(spark):
    # Invented feed documents for the test.
    bodies = [
        (1, '<rss><channel><item><title> A &amp; B </title><guid isPermaLink="false">007</guid>'
            '<description><![CDATA[<p>x &amp; y</p>]]></description><link></link></item></channel></rss>'),
        (2, "<rss version='2.0'><channel><title>t</title></channel></rss>"),
        (3, "<rss><channel><item><guid>b</guid></item><item><guid>c</gu"),
        (4, "<feed><channel><item><guid>q</guid></item></channel></feed>"),
        (5, "   "),
        (6, None),
        (7, "﻿<?xml version='1.0'?><rss><channel><item><guid>z</guid></item></channel></rss>"),
        (8, "<rss><channel><item><guid>a</guid></item></channel></rss><rss/>"),
    ]
    docs = spark.createDataFrame([(i, 1, 200, b) for i, b in bodies], "fetch_id long, feed_id long, status int, body string")
    parsed = {r.fetch_id: (r.parse_status, r.items) for r in src.parse_documents(docs).collect()}
    assert parsed[1][0] == "ok"
    item = parsed[1][1][0]
    assert (item.guid, item.title, item.link, item.description, item.pubDate) == ("007", "A & B", "", "<p>x &amp; y</p>", None)
    assert parsed[2] == ("ok", [])
    assert parsed[3][0] == "malformed" and parsed[4][0] == "malformed" and parsed[8][0] == "malformed"
    assert parsed[5][0] == "no_body" and parsed[6][0] == "no_body"
    assert parsed[7][0] == "ok" and parsed[7][1][0].guid == "z"
    counts = {r.fetch_id: r.entries for r in src.entry_count(docs).collect()}
    assert counts[2] == 0 and counts[3] is None


def test_fetch_reports_errors_as_rows(spark):
    # Invented feed list: addresses that cannot be reached from a test.
    feeds_df = spark.createDataFrame(
        [(1, None), (2, "n/a"), (3, "http://127.0.0.1:9/rss"), (4, "ftp://x.test/rss")], "feed_id long, url string")
    rows = {r.feed_id: r for r in src.feed_fetch(feeds_df, timeout=2).collect()}
    assert len(rows) == 4
    for r in rows.values():
        assert r.body is None and r.error and r.fetched_at is not None


def test_bom_only_body_is_malformed_not_empty(spark):
    # Made-up broken bodies for the test: a lone byte-order mark and blanks.
    docs = spark.createDataFrame([(1, 1, 200, "﻿"), (2, 1, 200, " \n\t")],
                                 "fetch_id long, feed_id long, status int, body string")
    got = {r.fetch_id: r.reason for r in src.corrupt_documents(docs).collect()}
    assert got == {1: "malformed", 2: "no_body"}


def test_every_well_formed_rss_document_is_read(spark):
    item = lambda i: f"<item><guid>{i}</guid></item>"
    rss = f"<rss version='2.0'><channel>{item(1)}</channel></rss>"
    good = {
        "stylesheet": '<?xml version="1.0"?>\n<?xml-stylesheet href="a.xsl"?>\n' + rss,
        "comment after the doctype": "<!DOCTYPE rss><!-- note -->" + rss,
        "internal subset": "<!DOCTYPE rss [<!ENTITY a 'b>'>]>" + rss,
        "instruction at the end": rss + "\n<?done now?>\n",
    }
    bad = {"cut off": rss[:-4], "text after the end": rss + "more", "other root": "<html></html>" + rss}
    rows = [(name, body) for name, body in (good | bad).items()]
    rows.append(("two channels", f"<rss><channel>{item(1)}</channel><channel>{item(2)}</channel></rss>"))
    parsed = src.parse_documents(spark.createDataFrame(rows, "name string, body string")).collect()
    got = {r.name: None if r["items"] is None else [i.guid for i in r["items"]] for r in parsed}
    assert got == dict.fromkeys(good, ["1"]) | dict.fromkeys(bad) | {"two channels": ["1", "2"]}


def test_a_large_body_is_fetched_whole_in_its_declared_encoding(monkeypatch):
    """The response is made up for this test."""
    import email.message
    import io
    import urllib.request

    import pandas as pd

    body = '<?xml version="1.0" encoding="ISO-8859-1"?><rss>é' + "x" * (20 << 20) + "</rss>"

    class Response(io.BytesIO):
        status, headers = 200, email.message.Message()

    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: Response(body.encode("latin-1")))
    (row,) = src._fetcher(60.0)([pd.DataFrame({"feed_id": [1], "url": ["http://feed.test/"]})])
    assert row.body[0] == body and row.error[0] is None
