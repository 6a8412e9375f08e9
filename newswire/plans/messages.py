"""Queries over the topic's message log (``topic_messages``) and the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.functions.codec import payload_to_string as payload_text
from newswire.operators import dedup, messages, reports
from newswire.session import read_table, work_dir
from newswire.sources.tables import ParquetTarget
from newswire.spec import RECORD_FIELDS
from newswire.streaming.consumer import load_batch

ENVELOPE_ID = ("topic", "partition", "offset")


def _messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "topic_messages")
    return df if topic is None else df.where(F.col("topic") == topic)


def seeded_target(spark: SparkSession, tables_dir: str, name: str) -> ParquetTarget:
    """A fresh Parquet target in the work folder holding the stored articles."""
    target = ParquetTarget(spark, f"{work_dir(spark, name)}/target")
    target.append(read_table(spark, tables_dir, "stored_articles"))
    return target


def payload_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as UTF-8 text, with its topic, partition and offset."""
    return _messages(spark, tables_dir).select(*ENVELOPE_ID, payload_text("value").alias("value"))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message with its five decoded record fields (null when malformed)."""
    decoded = messages.decode_messages(_messages(spark, tables_dir))
    return decoded.select(*ENVELOPE_ID, *RECORD_FIELDS)


def reject_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine feed_latest's unstorable messages to a reject folder; return it.

    Each reject keeps its topic, partition, offset, the reason and the
    payload bytes unchanged.
    """
    rejects = f"{work_dir(spark, 'rejects')}/rejected"
    messages.reject_bad_messages(_messages(spark, tables_dir, "feed_latest")).write.parquet(rejects)
    return spark.read.parquet(rejects)


def earliest_message_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id, the valid feed_latest message with the lowest (partition, offset)."""
    valid = messages.valid_records(messages.decode_messages(_messages(spark, tables_dir, "feed_latest")))
    return dedup.earliest_per_key(valid, "id", ("partition", "offset"))


def delivery_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, null payloads and bytes per topic."""
    return reports.delivery_metrics(_messages(spark, tables_dir))


def new_rows_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages whose id is null or not yet stored."""
    decoded = messages.decode_messages(_messages(spark, tables_dir)).select(*ENVELOPE_ID, *RECORD_FIELDS)
    stored = read_table(spark, tables_dir, "stored_articles")
    return dedup.new_rows_anti_join(decoded, stored, "id").select(*ENVELOPE_ID, *RECORD_FIELDS)


def unstored_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ids whose later messages carry different text."""
    decoded = messages.decode_messages(_messages(spark, tables_dir), carry=ENVELOPE_ID + ("timestamp",))
    stored = read_table(spark, tables_dir, "stored_articles")
    return reports.unstored_edits(decoded, stored).select("id", "versions", "messages", "first_seen")


def approx_new_rows_prefilter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed_latest messages that may carry a new id.

    Compares 96-bit fingerprints of ids instead of the ids themselves; a new id is lost
    only when both of its hashes equal those of one stored id.
    """
    valid = messages.valid_records(messages.decode_messages(_messages(spark, tables_dir, "feed_latest")))
    return dedup.fingerprint_prefilter(valid.select(*ENVELOPE_ID, "id"),
                                       read_table(spark, tables_dir, "stored_articles"), "id")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages per topic and reason, for the consumer's daily log."""
    return reports.reject_summary(messages.decode_messages(_messages(spark, tables_dir)))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: payloads sent more than once and the extra copies."""
    return reports.repeated_payloads(_messages(spark, tables_dir))


def target_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target table read in full (file splits read in parallel)."""
    return seeded_target(spark, tables_dir, "target-scan").scan()


def table_ensure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the target, fill it and ensure it again, which leaves its rows alone."""
    target = ParquetTarget(spark, f"{work_dir(spark, 'table-ensure')}/target").ensure()
    target.append(read_table(spark, tables_dir, "stored_articles"))
    return target.ensure().scan()


def edited_article_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text version of the stored articles on each topic, at its first offset."""
    decoded = messages.decode_messages(_messages(spark, tables_dir))
    return reports.article_versions(decoded, read_table(spark, tables_dir, "stored_articles"))


def refresh_edited_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after a correction run that gave each article its latest text."""
    target = seeded_target(spark, tables_dir, "refresh")
    order = ("timestamp", *ENVELOPE_ID)
    valid = messages.valid_records(messages.decode_messages(_messages(spark, tables_dir), carry=order))
    return target.replace(dedup.latest_texts(target.scan(), valid, order)).scan()


def add_field(target: ParquetTarget, log: DataFrame, name: str) -> ParquetTarget:
    """Add a text field to a filled target, with values from the messages that carried it.

    Each row takes the field of its id's earliest valid message that has one; a value that is stored
    already stays. The target is replaced as a whole, and consumers that load it store the field from then on.
    """
    schema = target.schema if name in target.schema.names else T.StructType([*target.schema.fields, T.StructField(name, T.StringType())])
    order = ("timestamp", *ENVELOPE_ID)
    valid = messages.valid_records(messages.decode_messages(log, carry=order, fields=("id", name)))
    stored = target.scan()
    return target.replace(dedup.fill_from_earliest(stored, valid, name, order), schema)


def add_target_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after the field ``author`` was added to it."""
    return add_field(seeded_target(spark, tables_dir, "add-column"), _messages(spark, tables_dir), "author").scan()


def target_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append feed_metro's new ids (earliest message each) to the target."""
    target = seeded_target(spark, tables_dir, "target-append")
    decoded = messages.decode_messages(_messages(spark, tables_dir, "feed_metro"))
    fresh = dedup.new_rows_anti_join(decoded.where(F.col("id").isNotNull()), target.keys(), "id")
    batch = dedup.earliest_per_key(fresh, "id", ("partition", "offset"))
    target.append(batch.select(*RECORD_FIELDS))
    return target.scan()


def batch_load_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: the whole feed_latest topic loaded in one batch."""
    target = seeded_target(spark, tables_dir, "batch-load")
    load_batch(_messages(spark, tables_dir, "feed_latest"), target,
               reject_path=f"{target.path}-rejects")
    return target.scan()


# ---------------------------------------------------------------- DuckDB SQL
# Reference SQL for DuckDB over the same tables, used by the tests.

# Decoded messages: a payload counts only as valid UTF-8 holding one JSON object.
DECODED_MESSAGES_CTE = """
m AS (SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS s FROM topic_messages),
v AS (SELECT *, CASE WHEN coalesce(json_valid(s), false) THEN s ELSE 'null' END AS vs FROM m),
d AS (SELECT *, json_type(vs) = 'OBJECT' AS is_obj FROM v),
j AS (SELECT *, CASE WHEN is_obj THEN vs ELSE '{}' END AS obj FROM d),
x AS (SELECT topic, "partition", "offset", "timestamp", value, is_obj,
        obj->>'$.id' AS id, obj->>'$.title' AS title, obj->>'$.link' AS link,
        obj->>'$.published' AS published, obj->>'$.description' AS description
      FROM j)
"""

DECODED_FIELDS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, "partition", "offset", id, title, link, published, description FROM x
"""

REJECTED_LATEST_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, "partition", "offset",
       CASE WHEN NOT is_obj THEN 'malformed' ELSE 'no_id' END AS reason, value
FROM x WHERE topic = 'feed_latest' AND (NOT is_obj OR id IS NULL)
"""

EARLIEST_VALID_LATEST_PER_ID_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, "partition", "offset", id, title, link, published, description FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") AS rn
  FROM x WHERE topic = 'feed_latest' AND id IS NOT NULL
) WHERE rn = 1
"""

DELIVERY_PER_TOPIC_SQL = """
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS bytes
FROM topic_messages GROUP BY topic
"""

UNSTORED_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, "partition", "offset", id, title, link, published, description FROM x
WHERE id IS NULL OR NOT EXISTS (SELECT 1 FROM stored_articles s WHERE s.id = x.id)
"""

STORED_ARTICLES_SQL = "SELECT id, title, link, published, description FROM stored_articles"


def topic_load_sql(where: str) -> str:
    """Stored rows plus, per new id, its valid message with the lowest (partition, offset)."""
    return f"""
WITH {DECODED_MESSAGES_CTE},
firsts AS (
  SELECT id, title, link, published, description FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") AS rn
    FROM x WHERE {where} AND id IS NOT NULL
  ) WHERE rn = 1)
SELECT id, title, link, published, description FROM stored_articles
UNION ALL
SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM stored_articles s WHERE s.id = f.id)
"""


LATEST_TOPIC_LOADED_SQL = topic_load_sql("topic = 'feed_latest'")
METRO_TOPIC_APPENDED_SQL = topic_load_sql("topic = 'feed_metro'")
BUSINESS_TOPIC_LOADED_SQL = topic_load_sql("topic = 'feed_business'")

UNSTORED_EDITS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
e AS (SELECT x.* FROM x JOIN stored_articles s ON x.id = s.id
      WHERE x.id IS NOT NULL AND NOT (x.title IS NOT DISTINCT FROM s.title AND x.link IS NOT DISTINCT FROM s.link
        AND x.published IS NOT DISTINCT FROM s.published AND x.description IS NOT DISTINCT FROM s.description))
SELECT id, count(DISTINCT (title, link, published, description)) AS versions, count(*) AS messages,
       min("timestamp") AS first_seen
FROM e GROUP BY id
"""

REJECTS_PER_TOPIC_AND_REASON_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, CASE WHEN NOT is_obj THEN 'malformed' ELSE 'no_id' END AS reason, count(*) AS messages
FROM x WHERE NOT is_obj OR id IS NULL GROUP BY ALL
"""

REPEATED_PAYLOADS_SQL = """
WITH p AS (SELECT topic, value, count(*) AS n FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, value)
SELECT topic, count(*) AS payloads, sum(n - 1) AS repeats FROM p WHERE n > 1 GROUP BY topic
"""

ARTICLE_VERSIONS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY topic, id, title, link, published, description
                                   ORDER BY "partition", "offset") AS rn FROM x WHERE id IS NOT NULL)
SELECT n.topic, n."partition", n."offset", n.id, n.title, n.link, n.published, n.description,
       n.title IS NOT DISTINCT FROM s.title AND n.link IS NOT DISTINCT FROM s.link
         AND n.published IS NOT DISTINCT FROM s.published AND n.description IS NOT DISTINCT FROM s.description AS is_stored
FROM n JOIN stored_articles s ON n.id = s.id WHERE rn = 1
"""

LATEST_TEXTS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
      FROM x WHERE id IS NOT NULL)
SELECT s.id, CASE WHEN n.id IS NULL THEN s.title ELSE n.title END, CASE WHEN n.id IS NULL THEN s.link ELSE n.link END,
       CASE WHEN n.id IS NULL THEN s.published ELSE n.published END,
       CASE WHEN n.id IS NULL THEN s.description ELSE n.description END
FROM stored_articles s LEFT JOIN n ON n.id = s.id AND n.rn = 1
"""
