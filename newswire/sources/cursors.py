"""The cursor store: an append-only history of per-feed cursors.

Rows ``(feed_id, last_processed, written_at)`` are only ever appended, and a
feed's cursor is read as the maximum of its rows, so a repeated or partial run
can never move a cursor backwards. Compaction writes the one-row-per-feed
summary as a new generation folder; readers switch to it only once Spark has
committed it, so a failed compaction leaves the old history in force.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.operators.cursor import compact_cursors, current_cursors, is_false_cursor
from newswire.sources.generations import Generations, path_exists, write_once

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("last_processed", T.DateType(), True),
        T.StructField("written_at", T.TimestampType(), True),
    ]
)


class CursorStore:
    """Cursor history kept as Parquet generations under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._kept = Generations(spark, root)

    def generations(self) -> list[int]:
        """Committed generation numbers, oldest first."""
        return self._kept.complete()

    @classmethod
    def create(cls, spark: SparkSession, root: str, initial: DataFrame | None = None) -> "CursorStore":
        """A new store, seeded with an existing history when given."""
        store = cls(spark, root)
        rows = initial if initial is not None else spark.createDataFrame([], CURSOR_SCHEMA)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in CURSOR_SCHEMA.fields]).write.mode(
            "errorifexists"
        ).parquet(store._kept.path(0))
        return store

    def history(self) -> DataFrame:
        latest = self._kept.latest()
        if latest is None:
            return self.spark.createDataFrame([], CURSOR_SCHEMA)
        return self.spark.read.schema(CURSOR_SCHEMA).parquet(latest)

    def current(self) -> DataFrame:
        """One row per feed with its latest processed date."""
        return current_cursors(self.history())

    def append(self, cursors: DataFrame, written_at: _dt.datetime | None = None) -> int:
        """Append new cursor rows ``(feed_id, last_processed)``; returns the row count.

        Rows with a null date are not written, so an empty poll writes nothing.
        """
        target = self._kept.latest() or self._kept.next()
        at = F.lit(written_at).cast("timestamp") if written_at else F.current_timestamp()
        rows = cursors.where(F.col("last_processed").isNotNull()).select(
            F.col("feed_id").cast("long"), F.col("last_processed").cast("date"), at.alias("written_at")
        )
        obs = Observation("cursor_append")
        rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(target)
        return int(obs.get["n"])

    def compact(self) -> DataFrame:
        """Replace the history by one row per feed, keeping every feed's cursor."""
        summary = compact_cursors(self.history())
        summary.select("feed_id", "last_processed", "written_at").write.mode("errorifexists").parquet(self._kept.next())
        return summary

    def repair(self) -> DataFrame:
        """Replace the history by its rows that can be true; returns the others, kept under ``root/false-rows``.

        A second run finds no false row and changes nothing.
        """
        history = self.history()
        kept = f"{self.root}/false-rows"
        false = history.where(is_false_cursor())
        if not false.isEmpty():
            # Stored before they leave the history, so that none is lost if the run ends here.
            generation = self._kept.next()
            write_once(false, f"{kept}/from_{generation.rpartition('=')[2]}")
            history.where(~is_false_cursor()).write.mode("errorifexists").parquet(generation)
        if not path_exists(self.spark, kept):
            return self.spark.createDataFrame([], CURSOR_SCHEMA)
        return self.spark.read.schema(CURSOR_SCHEMA).option("recursiveFileLookup", "true").parquet(kept)
