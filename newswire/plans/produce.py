"""The producer job: fetched documents -> new entries -> topic, then cursors.

Order of effects matters for recovery:

1. parse every document once (corrupt ones go to a report, never fail);
2. keep entries dated after their feed's cursor (undated ones pass);
3. keep the last copy per id by (fetch time, fetch id, item position);
4. materialize the parse (every document is parsed once) and persist the
   survivors, so publish and cursors see the same rows;
5. publish one keyed JSON message per survivor, failing on any error;
6. only then append the new cursors (newest surviving date minus one day).

If publishing fails the cursors are untouched and the job can be re-run; if
the job dies between 5 and 6, a re-run publishes the rows again (the consumer
stores each id once) and writes the same cursors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.functions.codec import json_encode, utf8_key
from newswire.operators.cursor import high_water_mark, incremental_filter_per_feed
from newswire.operators.dedup import dedup_last_wins
from newswire.operators.shape import transform_entries
from newswire.sources.cursors import CursorStore
from newswire.sources.feeds import PARSE_OK, explode_items, parse_documents
from newswire.spec import DEFAULT_ROLES, ColumnRoles

# Order in which copies of an entry were delivered; the last one wins.
DELIVERY_ORDER = ("fetched_at", "fetch_id", "pos")


@dataclass
class ProduceResult:
    """What a producer run did."""

    published: DataFrame
    cursors_written: DataFrame
    corrupt: DataFrame | None
    messages: int
    cursor_rows: int


def parse_poll(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entries, corrupt report) of one poll's fetched documents.

    Entries carry ``fetch_id``, ``feed_id``, ``fetched_at``, ``pos`` and the
    item fields, in document order.
    """
    return parse_poll_parsed(parse_documents(documents))


def parse_poll_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entries, corrupt report) from documents already run through ``parse_documents``."""
    corrupt = parsed.where(F.col("parse_status") != PARSE_OK).select(
        "fetch_id", "feed_id", "status", F.col("parse_status").alias("reason")
    )
    return explode_items(parsed, keep=("fetch_id", "feed_id", "fetched_at")), corrupt


def select_new_entries(entries: DataFrame, cursors: DataFrame, key: str = "id") -> DataFrame:
    """One row per id among entries newer than their feed's cursor: the last delivered copy."""
    passing = incremental_filter_per_feed(entries, cursors)
    return dedup_last_wins(passing, key=key, order=DELIVERY_ORDER)


def produce_entries(entries: DataFrame, cursor_store: CursorStore, topics, topic: str,
                    roles: ColumnRoles = DEFAULT_ROLES,
                    after_publish: Callable[[object], None] | None = None) -> ProduceResult:
    """Publish the new entries of one poll, then advance the cursors.

    The survivors are persisted for their two uses (messages and cursors);
    they are a deterministic function of immutable inputs, so partitions
    lost with an executor are recomputed to the same rows.
    ``after_publish`` is called with the publish report before cursors are
    written (for audit logs); if it raises, no cursor is written and the run
    can be repeated.
    """
    kept = select_new_entries(entries, cursor_store.current(), roles.key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        record = transform_entries(kept, roles)
        messages = record.select(utf8_key(roles.key).alias("key"), json_encode(record.columns).alias("value"))
        report = topics.publish(messages, topic)
        if after_publish is not None:
            after_publish(report)
        new_cursors = high_water_mark(kept, feed="feed_id", published="published")
        written = cursor_store.append(new_cursors)
    finally:
        kept.unpersist()
    return ProduceResult(published=record, cursors_written=new_cursors, corrupt=None,
                         messages=report.messages, cursor_rows=written)


def produce(documents: DataFrame, cursor_store: CursorStore, topics, topic: str, work: str,
            roles: ColumnRoles = DEFAULT_ROLES,
            after_publish: Callable[[object], None] | None = None) -> ProduceResult:
    """Run the producer once over ``documents`` (one poll).

    Every document is parsed once, into a new folder under ``work``; corrupt documents
    are reported from that copy (``result.corrupt``) and never fail the run. A run that
    failed can be repeated with the same ``work``.
    """
    spark = documents.sparkSession
    parsed = f"{work}/parsed-{uuid4().hex[:12]}"
    parse_documents(documents).write.parquet(parsed)
    entries, corrupt = parse_poll_parsed(spark.read.parquet(parsed))
    result = produce_entries(entries, cursor_store, topics, topic, roles, after_publish)
    result.corrupt = corrupt
    return result
