"""Targets, topics and the cursor store."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from newswire.session import read_table, work_dir
from newswire.sources.cursors import CursorStore
from newswire.sources.tables import JdbcTarget, ParquetTarget
from newswire.sources.topics import FileTopics

from .conftest import rows_of, tables_dir


def test_jdbc_slices_cover_every_row_once(spark):
    target = JdbcTarget(spark, "jdbc:none", "articles")
    ids = [r.id for r in read_table(spark, tables_dir("odd"), "stored_articles").select("id").collect()]
    ids += [None, "", " ", "0", "~", "Z", "ä"]
    con = duckdb.connect()
    con.execute('CREATE TABLE articles ("id" VARCHAR)')
    con.executemany("INSERT INTO articles VALUES (?)", [[i] for i in ids])
    hits = [r[0] for p in target.slice_predicates() for r in con.execute(f"SELECT count(*) FROM articles WHERE {p}").fetchall()]
    assert sum(hits) == len(ids)
    assert "PRIMARY KEY" in target.create_table_sql()


def test_parquet_target_ensure_twice_keeps_rows(spark):
    target = ParquetTarget(spark, f"{work_dir(spark, 'ensure')}/target").ensure()
    target.append(read_table(spark, tables_dir("sf0.001"), "stored_articles"))
    before = rows_of(target.scan())
    target.ensure()
    assert rows_of(target.scan()) == before and len(before) > 0


def test_cursor_store_switches_only_to_committed_generations(spark):
    root = work_dir(spark, "cursor-gen")
    rows = [(1, dt.date(2026, 10, 1), dt.datetime(2026, 10, 2)), (1, None, dt.datetime(2026, 10, 3)),
            (2, dt.date(2026, 9, 1), dt.datetime(2026, 9, 2))]
    store = CursorStore.create(spark, root, spark.createDataFrame(rows, "feed_id long, last_processed date, written_at timestamp"))
    before = rows_of(store.current())
    # An interrupted compaction leaves a folder without a commit marker.
    os.makedirs(f"{root}/gen=000001")
    assert rows_of(store.current()) == before
    compacted = CursorStore(spark, f"{root}-2")
    CursorStore.create(spark, f"{root}-2", store.history())
    compacted.compact()
    assert compacted.generations() == [0, 1]
    assert rows_of(compacted.current()) == before
    assert compacted.history().count() == 2


def test_cursor_append_skips_empty_poll_and_never_decreases(spark):
    store = CursorStore.create(spark, work_dir(spark, "cursor-append"))
    empty = spark.createDataFrame([], "feed_id long, last_processed date")
    assert store.append(empty) == 0
    store.append(spark.createDataFrame([(1, dt.date(2026, 10, 5))], "feed_id long, last_processed date"))
    store.append(spark.createDataFrame([(1, dt.date(2026, 10, 1))], "feed_id long, last_processed date"))
    assert [tuple(r) for r in store.current().collect()] == [(1, dt.date(2026, 10, 5))]


def test_file_topic_offsets_grow_across_publishes(spark):
    topics = FileTopics(spark, f"{work_dir(spark, 'offsets')}/topics", partitions=4)
    rows = spark.range(50).select(F.col("id").cast("string").cast("binary").alias("key"),
                                  F.col("id").cast("string").cast("binary").alias("value"))
    first = topics.publish(rows, "t")
    again = FileTopics(spark, topics.root, partitions=4)
    second = again.publish(rows, "t")
    assert (first.messages, second.messages) == (50, 50)
    log = topics.scan(["t"]).collect()
    per_key = {}
    for r in log:
        per_key.setdefault(bytes(r.key), []).append((r.partition, r.offset, r.timestamp))
    assert all(len({p for p, _, _ in v}) == 1 for v in per_key.values())
    assert len({(r.partition, r.offset) for r in log}) == 100
    first_max = max(r.offset for r in log if r.timestamp == min(x.timestamp for x in log))
    assert first_max < min(r.offset for r in log if r.timestamp == max(x.timestamp for x in log))


def test_first_stored_message_wins_in_one_batch_or_two(spark):
    from newswire.streaming.consumer import InsertIfAbsent

    # Invented messages for the test: one id sent twice with different titles.
    def msg(offset, title):
        body = ('{"id":"q","title":"%s","link":null,"published":null,"description":null}' % title).encode()
        return (b"q", body, "t", 0, offset, dt.datetime(2026, 10, 1), 0)

    ddl = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    one = ParquetTarget(spark, f"{work_dir(spark, 'one-batch')}/target").ensure()
    InsertIfAbsent(one)(spark.createDataFrame([msg(0, "v0"), msg(1, "v1")], ddl), 0)
    two = ParquetTarget(spark, f"{work_dir(spark, 'two-batches')}/target").ensure()
    step = InsertIfAbsent(two)
    step(spark.createDataFrame([msg(0, "v0")], ddl), 0)
    step(spark.createDataFrame([msg(1, "v1")], ddl), 1)
    step(spark.createDataFrame([msg(0, "v0"), msg(1, "v1")], ddl), 2)
    for target in (one, two):
        assert [(r.id, r.title) for r in target.scan().collect()] == [("q", "v0")]
    assert [row[3] for row in step.history] == [1, 0, 0]


def test_kafka_reader_options():
    from newswire.sources.topics import KafkaTopics

    class Recorder:
        def __init__(self):
            self.options_seen = {}
            self.fmt = None

        def format(self, fmt):
            self.fmt = fmt
            return self

        def option(self, key, value):
            self.options_seen[key] = value
            return self

        def options(self, **kwargs):
            self.options_seen.update(kwargs)
            return self

    topics = KafkaTopics(None, "broker1:9092,broker2:9094")
    one = topics._reader(Recorder(), ["feed_business", "feed_latest"])
    assert one.fmt == "kafka"
    assert one.options_seen == {
        "kafka.bootstrap.servers": "broker1:9092,broker2:9094",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "subscribe": "feed_business,feed_latest",
    }
    assert topics._reader(Recorder(), None).options_seen["subscribePattern"] == ".*"


def test_consume_into_a_target_that_does_not_exist_yet(spark):
    from newswire.streaming.consumer import consume

    folder = tables_dir("sf0.001")
    work = work_dir(spark, "fresh-target")
    topics = FileTopics(spark, f"{work}/topics")
    topics.load_log(read_table(spark, folder, "topic_messages").where(F.col("topic") == "feed_latest"))
    target = ParquetTarget(spark, f"{work}/target")
    step = consume(topics.stream(["feed_latest"]), target, f"{work}/checkpoint", reject_path=f"{work}/rejects")
    stored = target.scan()
    assert stored.count() == sum(row[3] for row in step.history) > 0
    assert stored.select("id").distinct().count() == stored.count()
