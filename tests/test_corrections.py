"""Jobs that correct stored data, and loads that may be repeated, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.request
from email.message import Message

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newswire.functions.codec import json_decode
from newswire.operators.messages import decode_messages, valid_records
from newswire.plans import entries, jobs, messages
from newswire.session import read_table, work_dir
from newswire.sources import feeds as src
from newswire.sources.cursors import CursorStore
from newswire.sources.tables import ParquetTarget, key_borders
from newswire.streaming.consumer import InsertIfAbsent, consume, read_progress

from . import model
from .conftest import plain, rows_of, tables_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def _table(spark, scale, name):
    return [r.asDict() for r in read_table(spark, tables_dir(scale), name).collect()]


@SCALES
def test_cursor_repairs_match_model(spark, scale):
    old, new = {}, {}
    for r in _table(spark, scale, "feed_cursors"):
        feed, day = r["feed_id"], r["last_processed"]
        old.setdefault(feed, []).append(day)
        new.setdefault(feed, []).append(None if day and day > r["written_at"].date() else day)
    highest = lambda days: max((d for d in days if d), default=None)
    old, new = ({k: highest(v) for k, v in side.items()} for side in (old, new))
    freed = {}
    for d in _table(spark, scale, "feed_documents"):
        feed = d["feed_id"]
        if not old.get(feed) or old[feed] == new[feed]:
            continue
        for item in model.parse_document(d["body"])[1] or []:
            at = model.rfc822_utc(item["published"])
            if item["id"] is not None and at and at.date() <= old[feed] and (not new[feed] or at.date() > new[feed]):
                freed.setdefault(feed, set()).add(item["id"])
    want = [(feed, old[feed], new[feed], len(freed.get(feed, ()))) for feed in old]
    assert rows_of(entries.repair_cursors(spark, tables_dir(scale))) == sorted(want, key=repr)


def test_repaired_history_gives_the_true_cursors(spark):
    day = lambda n: dt.date(2026, 10, n)
    rows = [(1, day(5), dt.datetime(2026, 10, 6)), (1, day(20), dt.datetime(2026, 10, 7)), (2, day(9), dt.datetime(2026, 10, 8)),
            (3, None, dt.datetime(2026, 10, 8)), (3, day(8), dt.datetime(2026, 10, 8, 23))]
    store = CursorStore.create(spark, work_dir(spark, "repair"), spark.createDataFrame(rows, "feed_id long, last_processed date, written_at timestamp"))
    for _ in range(2):
        assert rows_of(store.repair().select("feed_id", "last_processed")) == [(1, day(20)), (2, day(9))]
        assert rows_of(store.current()) == [(1, day(5)), (3, day(8))]
        assert store.generations() == [0, 1]


@SCALES
def test_added_column_matches_model(spark, scale):
    log = read_table(spark, tables_dir(scale), "topic_messages")
    valid = valid_records(decode_messages(log, carry=("timestamp", "topic", "partition", "offset", "value")))
    first = {}
    for r in sorted(valid.collect(), key=lambda r: (r.timestamp, r.topic.encode(), r.partition, r.offset)):
        author = json.loads(bytes(r.value)).get("author")
        if author is not None:
            first.setdefault(r.id, author if isinstance(author, str) else json.dumps(author, ensure_ascii=False, separators=(",", ":")))
    want = [(*r.values(), first.get(r["id"])) for r in _table(spark, scale, "stored_articles")]
    assert any(row[-1] for row in want)
    assert rows_of(messages.add_target_column(spark, tables_dir(scale))) == sorted(want, key=repr)


def _message(offset, **fields):
    return (None, bytearray(json.dumps(fields).encode()), "t", 0, offset, dt.datetime(2026, 10, 1, 0, 0, offset), 0)


ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_consumer_stores_an_added_field(spark):
    # Made-up articles.
    log = spark.createDataFrame([_message(1, id="a", author="Ann"), _message(2, id="b", author="Bo")], ENVELOPE)
    target = ParquetTarget(spark, f"{work_dir(spark, 'author')}/target").ensure()
    target.append(spark.createDataFrame([("a", "t", None, None, None)], target.schema))
    for _ in range(2):
        messages.add_field(target, log, "author")
        assert [(r.id, r.title, r.author) for r in target.scan().collect()] == [("a", "t", "Ann")]
    InsertIfAbsent(target)(log, 0)
    assert {(r.id, r.author) for r in target.scan().collect()} == {("a", "Ann"), ("b", "Bo")}


def test_a_repeated_batch_changes_nothing(spark):
    work = work_dir(spark, "repeat")
    log = spark.createDataFrame([_message(1, id="a"), _message(2, title="no id"), _message(3, id="b")], ENVELOPE)
    target = ParquetTarget(spark, f"{work}/target").ensure()
    stored = []
    for _ in range(2):
        InsertIfAbsent(target, f"{work}/rejects", f"{work}/progress")(log, 7)
        stored.append([rows_of(df) for df in (target.scan(), spark.read.parquet(f"{work}/rejects"), read_progress(spark, f"{work}/progress"))])
    assert stored[0] == stored[1]
    assert stored[0][2] == [(7, 3, 1, 2)] and len(stored[0][1]) == 1


def test_a_batch_reads_only_the_parts_its_keys_can_be_in(spark):
    target = ParquetTarget(spark, f"{work_dir(spark, 'parts')}/target", parts=64).ensure()
    target.append(read_table(spark, tables_dir("sf0.001"), "stored_articles"))
    ids = [r.id for r in target.scan().limit(2).collect()]
    found = target.keys(spark.createDataFrame([(i,) for i in [*ids, None]], "id string"))
    assert set(ids) <= {r.id for r in found.collect()}
    assert len(found.inputFiles()) > 3 and found.count() < target.keys().count() / 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [_part" in plan and "ReadSchema: struct<id:string>" in plan


def test_a_failed_replacement_leaves_the_table_in_force(spark):
    target = ParquetTarget(spark, f"{work_dir(spark, 'replace')}/target").ensure()
    target.append(spark.createDataFrame([("a", "old", None, None, None)], target.schema))
    with pytest.raises(Exception):
        target.replace(target.scan().withColumn("title", F.raise_error(F.lit("stopped")).cast("string")))
    assert [r.title for r in target.scan().collect()] == ["old"]
    target.replace(target.scan().withColumn("title", F.lit("new")))
    assert [r.title for r in target.scan().collect()] == ["new"]


def test_streams_and_reports_parse_each_document_once(spark):
    docs = read_table(spark, tables_dir("sf0.001"), "feed_documents")
    plan = src.fetch_summaries(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") + plan.count("XmlToStructs") == 1
    work = work_dir(spark, "parse-step")
    step = jobs.parse_step(f"{work}/entries", f"{work}/corrupt")
    for _ in range(2):
        step(docs, 3)
    read = lambda name: rows_of(spark.read.parquet(f"{work}/{name}").drop("batch_id"))
    assert read("entries") == rows_of(src.feed_parse(docs)) and read("corrupt") == rows_of(src.corrupt_documents(docs))


def test_key_borders_give_slices_of_similar_size(spark):
    keys = read_table(spark, tables_dir("sf0.1"), "stored_articles").select("id")
    borders = key_borders(keys, 8)
    slot = sum(F.when(F.col("id") >= b, 1).otherwise(0) for b in borders)
    sizes = [r["count"] for r in keys.groupBy(slot.alias("slot")).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)
    assert key_borders(keys.limit(0)) == []


NUMBERS = ["0.12345678901234567890123", "1e3", "-0", "1.50", "-2.5E-7", "7", "123456789012345678901234567890.5"]


def test_numbers_keep_their_digits(spark):
    rows = [(f'{{"id": {n}, "title": "1.5, \\"2.50\\": 3.0 ", "link": {{"a": [{n}, {n} ], "b": "\\\\"}}, "published":[{n}]}}',) for n in NUMBERS]
    found = spark.createDataFrame(rows, "value string").select(json_decode(F.col("value").cast("binary")).alias("r")).select("r.*")
    assert [tuple(r) for r in found.collect()] == [
        (n, '1.5, "2.50": 3.0 ', f'{{"a":[{n},{n}],"b":"\\\\"}}', f"[{n}]", None) for n in NUMBERS
    ]
    bad = [('{"id": 1.2.3}',), ('{"id": 01.5}',), ('{"id": .5, "title": 1.5}',), ('{"id": 1.5x}',), ('{"id": 1.5 2.5}',), ('{"id": +1.5}',)]
    found = spark.createDataFrame(bad, "value string").select(json_decode(F.col("value").cast("binary")).alias("r"))
    assert all(r.r.id is None and r.r.title is None for r in found.collect())


class _Response:
    """A made-up server answer."""

    status = 200

    def __init__(self, raw, content_type):
        self.headers, self.parts = Message(), [raw, b""]
        self.headers["Content-Type"] = content_type

    def read1(self, _):
        return self.parts.pop(0)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return False


TEXT = '<?xml version="1.0" encoding="{}"?><rss>é</rss>'
ANSWERS = [
    (TEXT.format("utf-8").encode(), "text/xml; charset=utf8mb4", "utf-8"),
    (TEXT.format("no-such").encode(), "text/xml", "no-such"),
    (TEXT.format("iso-8859-1").encode("iso-8859-1"), "text/xml", "iso-8859-1"),
    (TEXT.format("utf-16").encode("utf-16"), "text/xml", "utf-16"),
    (TEXT.format("utf-16").encode("utf-16-be"), "text/xml", "utf-16"),
    (TEXT.format("iso-8859-1").encode("utf-8-sig"), "text/xml; charset=iso-8859-1", "iso-8859-1"),
    (TEXT.format("utf-8").encode("windows-1252"), "text/xml; charset=windows-1252", "utf-8"),
]


def test_slow_feeds_are_fetched_side_by_side_in_their_own_charsets(monkeypatch):
    def slow(request, timeout):
        time.sleep(0.3)
        return _Response(*ANSWERS[int(request.full_url.rpartition("/")[2])][:2])

    monkeypatch.setattr(urllib.request, "urlopen", slow)
    numbers = list(range(len(ANSWERS))) * 3
    urls = pd.DataFrame({"feed_id": numbers, "url": [f"http://feed.test/{n}" for n in numbers]})
    begin = time.monotonic()
    found = pd.concat(src._fetcher(5, 7)(iter([urls])))
    assert time.monotonic() - begin < 0.3 * len(numbers) / 3
    assert sorted(found["feed_id"]) == sorted(numbers)
    for row in found.itertuples():
        assert row.error is None and row.body == TEXT.format(ANSWERS[row.feed_id][2])


def test_consumer_runs_of_two_checkpoints_keep_their_own_progress(spark):
    work = work_dir(spark, "two-runs")
    log = spark.createDataFrame([_message(1, id="a")], ENVELOPE)
    log.write.parquet(f"{work}/log")
    target = ParquetTarget(spark, f"{work}/target")
    for name in ("one", "two"):
        stream = spark.readStream.schema(log.schema).parquet(f"{work}/log")
        consume(stream, target, f"{work}/{name}", progress_path=f"{work}/progress")
    assert rows_of(read_progress(spark, f"{work}/progress")) == [(0, 1, 0, 0), (0, 1, 0, 1)]
