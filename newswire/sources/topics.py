"""Topics: publish entry rows as keyed JSON messages and read them back.

Two interchangeable back ends expose the same calls:

- ``KafkaTopics``: Spark's Kafka connector (``format("kafka")``), for a
  cluster with brokers and the connector on the classpath.
- ``FileTopics``: a shared folder holding each topic's log as Parquet files
  with Kafka's envelope columns, partitioned by topic. It needs no broker, so
  batch and streaming jobs can run and be tested anywhere. Reading a topic is
  a scan of its own sub-folder; streaming uses the file source, whose
  checkpoint remembers the files already read, as Kafka's remembers offsets.

Publishing assigns a partition from the key's hash (messages with one key
share a partition) and offsets above every offset already in that partition,
without any global sort: ``monotonically_increasing_id`` is unique per task,
and the next free offset is kept from the previous publish's metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newswire.spec import ENVELOPE_SCHEMA

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


@dataclass
class PublishReport:
    """What one publish sent: message and payload byte counts."""

    messages: int
    bytes: int


def _partition_of(partitions: int):
    # Keyed messages go to the key's partition; keyless ones spread by payload.
    h = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("value"))
    return F.pmod(h, F.lit(partitions)).cast("int")


class FileTopics:
    """Topics stored as Parquet under ``root/topic=<name>/``."""

    def __init__(self, spark: SparkSession, root: str, partitions: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitions = partitions
        self._next_offset: dict[str, int] = {}

    def _path(self, topic: str) -> str:
        return f"{self.root}/topic={topic}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p))

    def load_log(self, messages: DataFrame) -> None:
        """Store an existing message log (envelope columns) as-is, offsets kept.

        Every task writes what it reads; nothing is shuffled. To read a log in several
        micro-batches, load it in slices of rising offset and drain the stream after each.
        """
        self._next_offset.clear()
        messages.select(*ENVELOPE_COLUMNS).write.mode("append").partitionBy("topic").parquet(self.root)

    def publish(self, rows: DataFrame, topic: str | None = None) -> PublishReport:
        """Append ``key``/``value`` rows (and ``topic`` unless given) as messages.

        Returns counts observed while writing, so a publish that raises never
        reports success and the caller can fail the job before moving cursors.
        """
        if topic is None:
            return self._publish_many(rows)
        base = self._next_offset.get(topic)
        if base is None:
            base = self._first_free_offset(topic)
        out = rows.select(
            "key", "value", F.lit(topic).alias("topic"), _partition_of(self.partitions).alias("partition"),
            (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        obs = Observation("publish")
        observed = out.observe(
            obs, F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"),
            F.max("offset").alias("last_offset"),
        )
        observed.write.mode("append").partitionBy("topic").parquet(self.root)
        m = obs.get
        last = m["last_offset"]
        self._next_offset[topic] = base if last is None else int(last) + 1
        return PublishReport(int(m["messages"]), int(m["bytes"]))

    def _publish_many(self, rows: DataFrame) -> PublishReport:
        """Publish rows that name their own topic, one topic at a time."""
        total = PublishReport(0, 0)
        for t in [r[0] for r in rows.select("topic").distinct().collect()]:
            one = self.publish(rows.where(F.col("topic") == t).drop("topic"), t)
            total = PublishReport(total.messages + one.messages, total.bytes + one.bytes)
        return total

    def _first_free_offset(self, topic: str) -> int:
        """One above the highest offset in any partition of the topic (0 when new).

        Offsets of a new publish start above every partition's last offset, so
        each partition's offsets keep increasing (with gaps, as Kafka allows).
        """
        if not self._exists(self._path(topic)):
            return 0
        top = self.scan([topic]).agg(F.max("offset")).first()[0]
        return 0 if top is None else int(top) + 1

    def scan(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Batch read of the given topics (all topics when None), envelope columns."""
        reader = self.spark.read.schema(ENVELOPE_SCHEMA).option("basePath", self.root)
        if topics is None:
            return reader.parquet(self.root).select(*ENVELOPE_COLUMNS)
        return reader.parquet(*[self._path(t) for t in topics]).select(*ENVELOPE_COLUMNS)

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Streaming read from the earliest message; new files arrive as batches."""
        reader = self.spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
        if topics is not None and len(topics) == 1:
            df = reader.load(self._path(topics[0])).drop("topic").withColumn("topic", F.lit(topics[0]))
            return df.select(*ENVELOPE_COLUMNS)
        df = reader.load(self.root).select(*ENVELOPE_COLUMNS)
        return df if topics is None else df.where(F.col("topic").isin(list(topics)))


class KafkaTopics:
    """Topics on Kafka brokers through Spark's Kafka connector.

    ``bootstrap`` may list several brokers ("host1:9092,host2:9094"), so a
    second address serves when the first is down.
    """

    def __init__(self, spark: SparkSession, bootstrap: str, options: dict | None = None):
        self.spark = spark
        self.bootstrap = bootstrap
        self.options = dict(options or {})

    def publish(self, rows: DataFrame, topic: str | None = None) -> PublishReport:
        obs = Observation("publish")
        out = rows.select("key", "value", *([] if topic else ["topic"])).observe(
            obs, F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"),
        )
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap)
        if topic:
            writer = writer.option("topic", topic)
        writer.options(**self.options).save()
        m = obs.get
        return PublishReport(int(m["messages"]), int(m["bytes"]))

    def _reader(self, reader, topics: Sequence[str] | None):
        r = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
            .options(**self.options)
        )
        if topics is None:
            return r.option("subscribePattern", ".*")
        return r.option("subscribe", ",".join(topics))

    def scan(self, topics: Sequence[str] | None = None) -> DataFrame:
        return self._reader(self.spark.read, topics).load().select(*ENVELOPE_COLUMNS)

    def stream(self, topics: Sequence[str] | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
        r = self._reader(self.spark.readStream, topics)
        if max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return r.load().select(*ENVELOPE_COLUMNS)
