"""Duplicate rules and the insert-if-absent join.

Two opposite rules meet in this pipeline: within a poll the *last* copy of an
entry wins (the producer), while across runs the *first* stored row wins (the
consumer). Both keep one whole row per key with ``row_number`` over a window;
Spark plans ``row_number() == 1`` as a partial ``WindowGroupLimit`` before the
shuffle, so a hot key is cut down to one row per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank_in_key"


def _orders(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return [c.desc() if descending else c.asc() for c in cols]


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     last: bool) -> DataFrame:
    """One whole row per key: the last (``last=True``) or first by ``order``.

    A null key forms one group of its own, as any value does.
    """
    w = Window.partitionBy(*keys).orderBy(*_orders(order, descending=last))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dedup_last_wins(df: DataFrame, key: str = "id", order: Sequence[str | Column] = ("seq",)) -> DataFrame:
    """One row per key, the last delivered copy winning as a whole row."""
    return keep_one_per_key(df, [key], order, last=True)


def dedup_within_poll(df: DataFrame, poll: str = "poll_id", key: str = "id", pos: str = "pos") -> DataFrame:
    """One row per (poll, key): the last in document order."""
    return keep_one_per_key(df, [poll, key], [pos], last=True)


def earliest_per_key(df: DataFrame, key: str = "id",
                     order: Sequence[str | Column] = ("partition", "offset")) -> DataFrame:
    """One row per key: the earliest message, so the key stays unique on insert."""
    return keep_one_per_key(df, [key], order, last=False)


def new_rows_anti_join(batch: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows whose key is absent from the target, by plain equality.

    Only the key column of the target is read. Null keys and repeated keys of
    the batch pass through; nothing is deduplicated here. The target is never
    forced into a broadcast: it grows with every load, so the planner (and
    AQE at run time, from measured sizes) chooses the strategy.
    """
    return batch.join(target.select(key), on=key, how="left_anti")


def fingerprint_prefilter(batch: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Cheap pre-filter before the exact anti-join, on 96-bit key fingerprints.

    Rows whose key's fingerprint matches no stored key's are kept; rows whose key is stored
    are all removed. A new key is lost only if two independent hashes of it, of 64 and 32 bits, equal
    those of one stored key. Only the hashes are shuffled or broadcast.
    """
    prints = {"_key_print_64": F.xxhash64(key), "_key_print_32": F.hash(key)}
    stored = target.where(F.col(key).isNotNull()).select(*(v.alias(k) for k, v in prints.items())).distinct()
    return batch.withColumns(prints).join(stored, list(prints), "left_anti").drop(*prints)


def new_rows_by_lookup(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``new_rows_anti_join`` for a batch that is usually far smaller than the target.

    The batch's keys are looked up in the target first, and the keys found are then removed from the
    batch. No side is forced into a broadcast: the planner decides from sizes in bytes.
    When the batch is small, the target is read once, column-pruned, and never shuffled.
    """
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    return batch.join(target.select(key).join(batch_keys, key, "left_semi"), key, "left_anti")


def latest_texts(target: DataFrame, records: DataFrame, order: Sequence[str | Column], key: str = "id") -> DataFrame:
    """``target`` with each row replaced by the last record of its key, if there is one.

    A record counts as a whole: its nulls replace stored text too. No row is added or removed.
    """
    values = [c for c in target.columns if c != key]
    last = dedup_last_wins(records, key, order).select(key, F.struct(*values).alias("_last"))
    chosen = lambda c: F.when(F.col("_last").isNull(), F.col(c)).otherwise(F.col("_last").getField(c)).alias(c)
    return target.join(last, key, "left").select(*(key if c == key else chosen(c) for c in target.columns))


def fill_from_earliest(target: DataFrame, records: DataFrame, field: str, order: Sequence[str], key: str = "id") -> DataFrame:
    """``target`` with ``field``: its own value, else that of the key's earliest record that has one.

    The field is added where the target lacks it. No row is added or removed.
    """
    found = records.where(F.col(field).isNotNull()).groupBy(key).agg(F.min_by(field, F.struct(*order)).alias("_found"))
    own = F.col(field) if field in target.columns else F.lit(None).cast("string")
    return target.join(found, key, "left").withColumn(field, F.coalesce(own, "_found")).drop("_found")
