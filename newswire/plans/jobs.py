"""End-to-end jobs over the given tables: producer, consumer and scheduled runs.

Every job works in a fresh folder under the session's checkpoint root: the
topic log, the target table, the cursor history and the streaming checkpoints
are copies seeded from the given tables, so the inputs are never modified and
each run can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.functions.codec import json_encode, utf8_key
from newswire.functions.timestamps import utc_date
from newswire.operators import messages as msg
from newswire.operators.cursor import cursors_in_force, high_water_mark, incremental_filter_per_feed
from newswire.operators.dedup import dedup_last_wins, keep_one_per_key
from newswire.operators.shape import transform_entries
from newswire.plans.produce import DELIVERY_ORDER, parse_poll_parsed
from newswire.plans.produce import produce as run_produce
from newswire.session import read_table, work_dir
from newswire.sources import feeds as src
from newswire.sources.cursors import CursorStore
from newswire.sources.generations import write_once
from newswire.sources.tables import ParquetTarget
from newswire.sources.topics import FileTopics
from newswire.spec import DEFAULT_ROLES, RECORD_FIELDS
from newswire.streaming import consumer

# Topic the producer publishes entries to.
ENTRY_TOPIC = "feed_entries"


def target_copy(spark: SparkSession, tables_dir: str, work: str) -> ParquetTarget:
    """A Parquet target under ``work`` that starts as a copy of the stored articles."""
    target = ParquetTarget(spark, f"{work}/target")
    target.append(read_table(spark, tables_dir, "stored_articles"))
    return target


def _topics_with_log(spark: SparkSession, tables_dir: str, work: str, topics: list[str] | None) -> FileTopics:
    store = FileTopics(spark, f"{work}/topics")
    log = read_table(spark, tables_dir, "topic_messages")
    store.load_log(log if topics is None else log.where(F.col("topic").isin(topics)))
    return store


def produce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily producer over all fetched documents; returns the published records.

    The result is read back from the topic and decoded, so it is exactly
    what was sent.
    """
    work = work_dir(spark, "produce")
    store = CursorStore.create(spark, f"{work}/cursors", read_table(spark, tables_dir, "feed_cursors"))
    topics = FileTopics(spark, f"{work}/topics")
    run_produce(read_table(spark, tables_dir, "feed_documents"), store, topics, ENTRY_TOPIC, f"{work}/run")
    published = msg.decode_messages(topics.scan([ENTRY_TOPIC]))
    return published.select(*RECORD_FIELDS)


def consume_topics(spark: SparkSession, tables_dir: str, name: str, topics: list[str] | None) -> ParquetTarget:
    """Stream the given topics of the log into a target seeded with stored articles."""
    work = work_dir(spark, name)
    store = _topics_with_log(spark, tables_dir, work, topics)
    target = target_copy(spark, tables_dir, work)
    consumer.consume(store.stream(topics), target, f"{work}/checkpoint", reject_path=f"{work}/rejects")
    return target


def consume_as_it_grows(spark: SparkSession, tables_dir: str, name: str, topic: str, slices: int = 4) -> tuple[ParquetTarget, str]:
    """Load a topic that grows by ``slices`` ranges of rising offset, draining it after each.

    Returns the target and the folder of the progress rows.
    """
    work = work_dir(spark, name)
    log = read_table(spark, tables_dir, "topic_messages").where(F.col("topic") == topic)
    low, high = log.agg(F.min("offset"), F.max("offset")).first()
    store, target = FileTopics(spark, f"{work}/topics"), target_copy(spark, tables_dir, work)
    if low is None:
        raise ValueError(f"topic {topic} has no messages")
    edges = [low + (high + 1 - low) * k // slices for k in range(slices + 1)]
    for begin, end in zip(edges, edges[1:]):
        store.load_log(log.where((F.col("offset") >= begin) & (F.col("offset") < end)))
        consumer.consume(store.stream([topic]), target, f"{work}/checkpoint",
                         reject_path=f"{work}/rejects", progress_path=f"{work}/progress")
    return target, f"{work}/progress"


def consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming consumer of topic feed_business; returns the target afterwards."""
    return consume_topics(spark, tables_dir, "consume", ["feed_business"]).scan()


def consume_all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One consumer subscribed to every topic, loading one shared target."""
    return consume_topics(spark, tables_dir, "consume-all", None).scan()


def stream_insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch insert-if-absent load over topic feed_latest, in several batches."""
    target, _ = consume_as_it_grows(spark, tables_dir, "insert-if-absent", "feed_latest")
    return target.scan()


def consume_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch counts of the consumer: rows read, rejected, inserted."""
    _, progress = consume_as_it_grows(spark, tables_dir, "consume-progress", "feed_business")
    return consumer.read_progress(spark, progress)


def parquet_insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer into a Parquet folder, run again with the same and a new checkpoint."""
    work = work_dir(spark, "parquet-target")
    store = _topics_with_log(spark, tables_dir, work, ["feed_business"])
    target = target_copy(spark, tables_dir, work)
    for checkpoint in (f"{work}/checkpoint", f"{work}/checkpoint", f"{work}/checkpoint-new"):
        consumer.consume(store.stream(["feed_business"]), target, checkpoint, reject_path=f"{work}/rejects")
    return target.scan()


def daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Produce into a fresh topic, then consume it into the target."""
    work = work_dir(spark, "daily-ingest")
    cursors = CursorStore.create(spark, f"{work}/cursors", read_table(spark, tables_dir, "feed_cursors"))
    topics = FileTopics(spark, f"{work}/topics")
    target = target_copy(spark, tables_dir, work)
    run_produce(read_table(spark, tables_dir, "feed_documents"), cursors, topics, ENTRY_TOPIC, f"{work}/run")
    consumer.consume(topics.stream([ENTRY_TOPIC]), target, f"{work}/checkpoint", reject_path=f"{work}/rejects")
    return target.scan()


def replay_polls_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up: produce one UTC fetch day at a time, then load the topic.

    Each day is filtered with the cursors left by the days before it, and its
    cursor rows are appended before the next day starts. A day's step reads only the
    columns that decide its cursors. The texts of all days are published afterwards,
    in the order of the days, by the cursors that were in force on each. Messages
    with one id share a partition and later days get higher offsets, so loading the
    topic by earliest (partition, offset) per id stores, for each id, the row of
    the first day that published it, as inserting after every day would.
    The loop runs over days (a bounded, ordered list), never over rows.
    """
    work = work_dir(spark, "replay")
    parsed = src.parse_documents(read_table(spark, tables_dir, "feed_documents"))
    entries, corrupt = parse_poll_parsed(src.materialize(parsed, f"{work}/parsed"))
    corrupt.write.parquet(f"{work}/corrupt")
    entries.withColumn("_day", utc_date("fetched_at")).write.partitionBy("_day").parquet(f"{work}/entries")
    by_day = spark.read.parquet(f"{work}/entries")
    days = [r[0] for r in by_day.select("_day").distinct().orderBy("_day").collect()]
    before = read_table(spark, tables_dir, "feed_cursors")
    cursors = CursorStore.create(spark, f"{work}/cursors", before)
    topics = FileTopics(spark, f"{work}/topics")
    target = target_copy(spark, tables_dir, work)
    # Copies that tie in delivery have one feed and date, so each choice among them leaves the same cursors.
    order = (*DELIVERY_ORDER, "feed_id", "published")
    written = []
    for day in days:
        polled = by_day.where(F.col("_day") == F.lit(day)).select("id", *order)
        kept = dedup_last_wins(incremental_filter_per_feed(polled, cursors.current()), order=order)
        written.append((day, dt.datetime.now(dt.timezone.utc)))
        cursors.append(high_water_mark(kept), written_at=written[-1][1])
    appended = cursors.history().join(spark.createDataFrame(written, "_day date, written_at timestamp"), "written_at")
    in_force = cursors_in_force(by_day.select("feed_id", "_day").distinct(), before, appended)
    poll = F.struct("feed_id", "_day").alias("_poll")
    passing = incremental_filter_per_feed(by_day.select("*", poll), in_force.select(poll, "last_processed"), feed="_poll")
    kept = keep_one_per_key(passing, ["_day", "id"], order, last=True).orderBy("_day", *order)
    record = transform_entries(kept, DEFAULT_ROLES)
    topics.publish(record.select(utf8_key("id").alias("key"), json_encode(record.columns).alias("value")), ENTRY_TOPIC)
    consumer.consume(topics.stream([ENTRY_TOPIC]), target, f"{work}/checkpoint", reject_path=f"{work}/rejects")
    return target.scan()


def batch_documents_stream(spark: SparkSession, tables_dir: str, work: str):
    """feed_documents as a stream of rows (the table's files read as they arrive)."""
    schema = read_table(spark, tables_dir, "feed_documents").schema
    inbox = f"{work}/inbox"
    read_table(spark, tables_dir, "feed_documents").write.parquet(inbox)
    return spark.readStream.schema(schema).parquet(inbox)


def parse_step(entries_path: str, corrupt_path: str):
    """The per-batch step of a stream of documents: parse each once, store entries and corrupt documents.

    Each batch has folders of its own, so a repeated batch adds nothing.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = src.parse_documents(batch).persist()
        try:
            entries, corrupt = parse_poll_parsed(parsed)
            write_once(entries.drop("fetched_at"), f"{entries_path}/batch_id={batch_id}")
            write_once(corrupt, f"{corrupt_path}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return step


def feed_parse_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse documents arriving as a stream; corrupt ones go to a report."""
    work = work_dir(spark, "parse-stream")
    stream = batch_documents_stream(spark, tables_dir, work)
    consumer.run_to_completion(stream, parse_step(f"{work}/entries", f"{work}/corrupt"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/entries").drop("batch_id")


def produce_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming producer: each micro-batch of documents is one producer poll."""
    work = work_dir(spark, "produce-stream")
    cursors = CursorStore.create(spark, f"{work}/cursors", read_table(spark, tables_dir, "feed_cursors"))
    topics = FileTopics(spark, f"{work}/topics")
    stream = batch_documents_stream(spark, tables_dir, work)

    def each_poll(batch: DataFrame, batch_id: int) -> None:
        run_produce(batch, cursors, topics, ENTRY_TOPIC, f"{work}/run-{batch_id:08d}")

    consumer.run_to_completion(stream, each_poll, f"{work}/checkpoint")
    decoded = msg.decode_messages(topics.scan([ENTRY_TOPIC]))
    return decoded.select("topic", "partition", "offset", *RECORD_FIELDS)


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every entry as a keyed JSON message to feed_entries; read it back."""
    topics = FileTopics(spark, f"{work_dir(spark, 'publish')}/topics")
    rows = read_table(spark, tables_dir, "raw_entries").select(
        utf8_key("id").alias("key"), json_encode(RECORD_FIELDS).alias("value")
    )
    topics.publish(rows, "feed_entries")
    return topics.scan(["feed_entries"]).select("key", "value", "topic", "partition", "offset")


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to feed_latest from the earliest offset; the messages as read."""
    work = work_dir(spark, "topic-scan")
    store = _topics_with_log(spark, tables_dir, work, ["feed_latest"])
    consumer.drain_to_parquet(store.stream(["feed_latest"]), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def stream_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain every topic to a sink and stop; the sink afterwards."""
    work = work_dir(spark, "drain")
    store = _topics_with_log(spark, tables_dir, work, None)
    for _ in range(2):
        consumer.drain_to_parquet(store.stream(None), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")
