"""Structured Streaming consumer: topic -> decoded records -> insert-if-absent.

Each micro-batch (``foreachBatch``):

1. decodes every payload once;
2. writes malformed and id-less messages to a reject folder;
3. keeps the earliest valid message per id, by (topic, partition, offset);
4. drops ids already in the target, reading the parts of it that they can be in;
5. appends the rest.

Stored rows are never updated, so replaying messages (a new checkpoint, or a
batch retried after a failure) adds nothing. The checkpoint makes a re-run
with the same location start no new batch. ``availableNow`` drains what is
present and stops; the caller blocks until then.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.operators.dedup import earliest_per_key, new_rows_by_lookup
from newswire.operators.messages import decode_messages, valid_records
from newswire.sources.generations import write_once

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rejected", T.LongType(), False),
        T.StructField("inserted", T.LongType(), False),
    ]
)


@dataclass
class InsertIfAbsent:
    """The per-batch load step; usable from ``foreachBatch`` or on a batch DataFrame.

    It stores the fields that the target has. Rejects and progress of batch ``n`` go to folders named by
    ``run`` and ``n``. A batch that is repeated finds what its first attempt completed and leaves that alone.
    """

    target: object
    reject_path: str | None = None
    progress_path: str | None = None
    key: str = "id"
    order: tuple[str, ...] = ("topic", "partition", "offset")
    run: str = "0"
    history: list = field(default_factory=list)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fields = self.target.schema.names
        own = f"run={self.run}/batch_id={batch_id}"
        decoded = decode_messages(batch, carry=self.order + ("value",), fields=fields, key=self.key).persist()
        first = earliest_per_key(valid_records(decoded).drop("value"), self.key, self.order)
        new = new_rows_by_lookup(first, self.target.keys(decoded), self.key).select(*fields).persist()
        try:
            bad = F.col("reject_reason").isNotNull()
            read, rejected = decoded.agg(F.count("*"), F.count_if(bad)).first()
            if self.reject_path:
                write_once(decoded.where(bad).select(*self.order, "value", "reject_reason"), f"{self.reject_path}/{own}")
            row = (int(batch_id), read, rejected, new.count())
            if self.progress_path:
                # Written before the rows: a repeated batch no longer finds them new.
                progress = spark.createDataFrame([row], PROGRESS_SCHEMA).drop("batch_id")
                write_once(progress, f"{self.progress_path}/{own}")
            self.target.append(new)
            self.history.append(row)
        finally:
            decoded.unpersist()
            new.unpersist()


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """The progress rows that consumers stored under ``path``."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).select(*PROGRESS_SCHEMA.names)


def run_to_completion(stream: DataFrame, handler, checkpoint: str, name: str | None = None):
    """Run ``handler`` on every micro-batch until the source is drained, then stop.

    A checkpoint location is required: it is what makes a re-run skip
    batches that were already committed.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def consume(stream: DataFrame, target, checkpoint: str, reject_path: str | None = None,
            progress_path: str | None = None) -> InsertIfAbsent:
    """Load a message stream into an insert-only target; returns the step with its history.

    The target is created first when it does not exist yet.
    """
    target.ensure()
    # Batches are numbered per checkpoint, which a restart keeps.
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    step = InsertIfAbsent(target, reject_path=reject_path, progress_path=progress_path, run=run)
    run_to_completion(stream, step, checkpoint)
    return step


def drain_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Copy a stream to a Parquet folder until drained (file sink, exactly once)."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def load_batch(messages: DataFrame, target, reject_path: str | None = None) -> InsertIfAbsent:
    """The consumer's rules applied to one batch DataFrame (a backfill)."""
    target.ensure()
    step = InsertIfAbsent(target, reject_path=reject_path)
    step(messages, 0)
    return step
