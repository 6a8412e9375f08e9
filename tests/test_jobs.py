"""End-to-end jobs, checked against the plain-Python model and by round trips."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from newswire.operators import messages as message_ops
from newswire.operators.cursor import cursors_in_force
from newswire.plans import entries, jobs, messages
from newswire.plans.produce import parse_poll, produce, produce_entries
from newswire.session import read_table, work_dir
from newswire.sources.cursors import CursorStore
from newswire.sources.topics import FileTopics
from newswire.spec import RECORD_FIELDS

from . import model
from .conftest import plain, rows_of, tables_dir

SCALES = ["sf0.01", "odd"]


def _rows(spark, scale, name):
    return [r.asDict() for r in read_table(spark, tables_dir(scale), name).collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_produce_matches_model(spark, scale):
    want, _ = model.produce(_rows(spark, scale, "feed_documents"), _rows(spark, scale, "feed_cursors"))
    assert rows_of(jobs.produce(spark, tables_dir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_ingest_adds_new_non_null_ids(spark, scale):
    published, _ = model.produce(_rows(spark, scale, "feed_documents"), _rows(spark, scale, "feed_cursors"))
    stored = [tuple(r[c] for c in RECORD_FIELDS) for r in _rows(spark, scale, "stored_articles")]
    stored_ids = {r[0] for r in stored}
    want = stored + [r for r in published if r[0] is not None and r[0] not in stored_ids]
    assert rows_of(jobs.daily_ingest(spark, tables_dir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_replay_polls_in_order_matches_day_by_day_model(spark, scale):
    docs = _rows(spark, scale, "feed_documents")
    history = _rows(spark, scale, "feed_cursors")
    stored = {r["id"]: tuple(r[c] for c in RECORD_FIELDS) for r in _rows(spark, scale, "stored_articles")}
    for day in sorted({d["fetched_at"].date() for d in docs}):
        published, new = model.produce([d for d in docs if d["fetched_at"].date() == day], history)
        history = history + [{"feed_id": f, "last_processed": c} for f, c in new.items()]
        for row in published:
            if row[0] is not None and row[0] not in stored:
                stored[row[0]] = row
    assert rows_of(jobs.replay_polls_in_order(spark, tables_dir(scale))) == sorted(stored.values(), key=repr)


def test_replay_publishes_the_texts_of_all_days_together(spark, monkeypatch):
    sent, publish = [], FileTopics.publish
    monkeypatch.setattr(FileTopics, "publish", lambda self, *args: sent.append(publish(self, *args)) or sent[-1])
    assert jobs.replay_polls_in_order(spark, tables_dir("odd")).count() > 0
    assert len(sent) == 1 and sent[0].messages > 0


def test_cursors_in_force_are_those_of_earlier_days(spark):
    date = lambda d: d and dt.date(2024, 1, d)
    cursors = lambda rows, names: spark.createDataFrame([(f, *map(date, d)) for f, *d in rows], names)
    before = cursors([(1, 3), (1, 2), (2, None), (None, 9)], "feed_id long, last_processed date")
    appended = cursors([(1, 10, 8), (1, 11, 7), (3, 10, 9)], "feed_id long, _day date, last_processed date")
    polls = cursors([(1, 10), (1, 11), (1, 12), (2, 10), (3, 10), (3, 11), (None, 10)], "feed_id long, _day date")
    got = {(r.feed_id, r._day.day): r.last_processed and r.last_processed.day for r in cursors_in_force(polls, before, appended).collect()}
    assert got == {(1, 10): 3, (1, 11): 8, (1, 12): 8, (2, 10): None, (3, 10): None, (3, 11): 9}


def test_produce_writes_cursors_only_after_publish(spark):
    folder = tables_dir("sf0.01")
    work = work_dir(spark, "test-produce-fail")
    store = CursorStore.create(spark, f"{work}/cursors", read_table(spark, folder, "feed_cursors"))
    before = rows_of(store.history())
    entries_df, _ = parse_poll(read_table(spark, folder, "feed_documents"))

    class Broken(FileTopics):
        def publish(self, rows, topic=None):
            raise OSError("broker unavailable")

    with pytest.raises(OSError):
        produce_entries(entries_df, store, Broken(spark, f"{work}/topics"), "t")
    assert rows_of(store.history()) == before


def test_topic_publish_round_trip(spark):
    folder = tables_dir("sf0.01")
    out = jobs.topic_publish(spark, folder).collect()
    src = read_table(spark, folder, "raw_entries").collect()
    assert len(out) == len(src)
    got = sorted((tuple(json.loads(bytes(r.value).decode()).values()) for r in out), key=repr)
    assert got == sorted((tuple(r[c] for c in RECORD_FIELDS) for r in src), key=repr)
    keys = {}
    for r in out:
        assert list(json.loads(bytes(r.value).decode())) == list(RECORD_FIELDS)
        if r.key is not None:
            keys.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in keys.values())
    assert len({(r.partition, r.offset) for r in out}) == len(out)


def test_topic_scan_and_drain_return_the_log(spark):
    folder = tables_dir("sf0.01")
    log = read_table(spark, folder, "topic_messages")
    assert rows_of(jobs.topic_scan(spark, folder)) == rows_of(log.where(F.col("topic") == "feed_latest"))
    assert rows_of(jobs.stream_drain(spark, folder)) == rows_of(log)


def test_cursor_write_appends_high_water_marks(spark):
    folder = tables_dir("sf0.01")
    got = {(r.feed_id, r.last_processed) for r in entries.cursor_write(spark, folder).collect()}
    want = {(r.feed_id, r.last_processed) for r in entries.high_water_mark(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_ids_within_bound(spark, scale):
    raw = read_table(spark, tables_dir(scale), "raw_entries")
    exact = {r.feed_id: r.n for r in raw.groupBy("feed_id").agg(F.count_distinct("id").alias("n")).collect()}
    for r in entries.approx_distinct_ids_per_feed(spark, tables_dir(scale)).collect():
        assert abs(r.approx_ids - exact[r.feed_id]) <= max(2, 0.05 * exact[r.feed_id])


@pytest.mark.parametrize("scale", SCALES)
def test_prefilter_keeps_every_new_message(spark, scale):
    folder = tables_dir(scale)
    kept = {(r.partition, r.offset) for r in messages.approx_new_rows_prefilter(spark, folder).collect()}
    stored = {r.id for r in read_table(spark, folder, "stored_articles").collect()}
    latest = read_table(spark, folder, "topic_messages").where(F.col("topic") == "feed_latest")
    valid = message_ops.valid_records(message_ops.decode_messages(latest)).collect()
    new = {(r.partition, r.offset) for r in valid if r.id not in stored}
    old = [(r.partition, r.offset) for r in valid if r.id in stored]
    assert new <= kept
    assert sum(1 for k in old if k in kept) <= 0.01 * max(1, len(old))


def test_consume_progress_counts_add_up(spark):
    folder = tables_dir("sf0.01")
    progress = jobs.consume_progress(spark, folder).collect()
    business = read_table(spark, folder, "topic_messages").where(F.col("topic") == "feed_business").count()
    assert sum(r.rows_read for r in progress) == business
    loaded = rows_of(jobs.consume(spark, folder))
    assert sum(r.inserted for r in progress) == len(loaded) - read_table(spark, folder, "stored_articles").count()


def test_stream_insert_if_absent_equals_one_batch_up_to_partition_choice(spark):
    folder = tables_dir("sf0.01")
    streamed = {r.id: plain(r) for r in jobs.stream_insert_if_absent(spark, folder).collect()}
    batch = {r.id: plain(r) for r in messages.batch_load_topic(spark, folder).collect()}
    assert set(streamed) == set(batch)
    latest = read_table(spark, folder, "topic_messages").where(F.col("topic") == "feed_latest")
    valid = message_ops.valid_records(message_ops.decode_messages(latest)).collect()
    candidates = {}
    for r in valid:
        candidates.setdefault(r.id, set()).add(tuple(r[c] for c in RECORD_FIELDS))
    for key, row in streamed.items():
        assert row == batch[key] or row in candidates[key]


def test_cursor_compaction_keeps_every_cursor(spark):
    folder = tables_dir("odd")
    compacted = {r.feed_id: r.last_processed for r in entries.cursor_compaction(spark, folder).collect()}
    current = {}
    for r in read_table(spark, folder, "feed_cursors").collect():
        if r.last_processed is not None:
            current[r.feed_id] = max(current.get(r.feed_id, r.last_processed), r.last_processed)
        else:
            current.setdefault(r.feed_id, None)
    assert compacted == current


def test_produce_stream_publishes_new_entries(spark):
    folder = tables_dir("sf0.01")
    # All documents arrive in one micro-batch here, so the stream is one poll.
    streamed = sorted((tuple(r)[3:] for r in jobs.produce_stream(spark, folder).collect()), key=repr)
    assert streamed == rows_of(jobs.produce(spark, folder))


def test_a_failed_producer_run_repeats_in_the_same_folder(spark, tmp_path):
    folder, topics = tables_dir("sf0.01"), FileTopics(spark, f"{tmp_path}/topics")
    cursors = CursorStore.create(spark, f"{tmp_path}/cursors", read_table(spark, folder, "feed_cursors"))
    documents = read_table(spark, folder, "feed_documents")

    def fail(_report):
        raise RuntimeError("publish log unreachable")

    with pytest.raises(RuntimeError):
        produce(documents, cursors, topics, "feed_entries", f"{tmp_path}/run", after_publish=fail)
    again = produce(documents, cursors, topics, "feed_entries", f"{tmp_path}/run")
    assert topics.scan(["feed_entries"]).count() == 2 * again.messages > 0


def test_a_growing_topic_stores_the_lowest_offset_of_each_id(spark):
    folder = tables_dir("sf0.01")
    log = read_table(spark, folder, "topic_messages").where("topic = 'feed_latest'")
    first = {}
    for m in message_ops.valid_records(message_ops.decode_messages(log)).orderBy("partition", "offset").collect():
        first.setdefault(m.id, {}).setdefault(m.partition, m[3:])
    stored = {r.id for r in read_table(spark, folder, "stored_articles").collect()}
    loaded = {r.id: tuple(r) for r in jobs.stream_insert_if_absent(spark, folder).collect() if r.id not in stored}
    assert loaded.keys() == first.keys() - stored
    assert all(row in first[i].values() for i, row in loaded.items())
