"""Incremental cursors: which entries are new, and where the next run starts.

A feed's cursor is the latest processed publication date. Entries dated
strictly after it are new; entries whose date cannot be read pass, so they are
never silently lost. After a poll the next cursor is the newest surviving date
minus one day, so the next run re-reads that day and the insert-if-absent load
absorbs the repeats. The cursor history is append-only and read as a maximum,
so it never moves backwards and a failed run can simply be repeated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newswire.functions.columns import with_computed
from newswire.functions.timestamps import parse_feed_timestamp, prior_day, utc_date


def _date_col(df: DataFrame, published: str, date_col: str | None) -> Column:
    if date_col and date_col in df.columns:
        return F.col(date_col)
    return utc_date(parse_feed_timestamp(F.col(published)))


def current_cursors(history: DataFrame, feed: str = "feed_id") -> DataFrame:
    """Latest non-null cursor per feed in an append-only history.

    Feeds whose rows are all null get a null cursor (no lower bound).
    Repeated rows and the order of writing do not matter.
    """
    return history.groupBy(feed).agg(F.max("last_processed").alias("last_processed"))


def cursors_in_force(polls: DataFrame, before: DataFrame, appended: DataFrame, feed: str = "feed_id", day: str = "_day") -> DataFrame:
    """The cursor that each poll (a feed and a day) started with, as ``last_processed``.

    It is the latest of the history ``before`` the first day and of the rows ``appended`` on earlier
    days. Polls without one have a null cursor; those without a feed are left out.
    """
    number = F.unix_date(day).alias("_number")
    none = F.lit(None).cast("date")
    rows = (
        current_cursors(before, feed).select(feed, F.lit(-(10**9)).alias("_number"), none.alias(day), "last_processed")
        .union(appended.select(feed, number, none, "last_processed"))
        .union(polls.select(feed, number, day, none))
    )
    earlier = Window.partitionBy(feed).orderBy("_number").rangeBetween(Window.unboundedPreceding, -1)
    started = rows.where(F.col(feed).isNotNull()).withColumn("last_processed", F.max("last_processed").over(earlier))
    return started.where(F.col(day).isNotNull()).select(feed, day, "last_processed")


def is_false_cursor() -> Column:
    """True for a row of the history whose date lies after the UTC day it was written on.

    No such day can have been processed by then. The row blocks its feed until that day has passed.
    """
    return F.coalesce(F.col("last_processed") > utc_date("written_at"), F.lit(False))


def cursor_repairs(history: DataFrame, entries: DataFrame, feed: str = "feed_id") -> DataFrame:
    """Per feed of the history: its cursor, the one without false rows, and how many ids that frees.

    ``entries`` has the feed, ``id`` and ``published`` of everything fetched. An id is regained when an entry
    with it is dated up to the old cursor and after the new one; no new cursor means no lower bound.
    """
    true_date = F.when(~is_false_cursor(), F.col("last_processed"))
    cursors = history.groupBy(feed).agg(F.max("last_processed").alias("old_cursor"), F.max(true_date).alias("new_cursor"))
    moved = cursors.where(F.col("old_cursor").isNotNull() & ~F.col("old_cursor").eqNullSafe(F.col("new_cursor")))
    # Only entries of feeds whose cursor moves have their date parsed.
    blocked = with_computed(entries.where("id is not null").join(moved, feed), "_date", _date_col(entries, "published", None))
    freed = blocked.where((F.col("_date") <= F.col("old_cursor")) & F.coalesce(F.col("_date") > F.col("new_cursor"), F.lit(True)))
    regained = freed.select(feed, "id").distinct().groupBy(feed).agg(F.count("*").alias("regained"))
    return cursors.join(regained, feed, "left").withColumn("regained", F.coalesce("regained", F.lit(0).cast("long")))


def incremental_filter(df: DataFrame, cursor: _dt.date | str | None, published: str = "published",
                       date_col: str | None = None) -> DataFrame:
    """Entries dated strictly after one cursor date; undated entries pass."""
    if cursor is None:
        return df
    d = _date_col(df, published, date_col)
    # A null comparison (undated entry) counts as passing; the date is parsed once.
    return df.where(F.coalesce(d > F.lit(cursor).cast("date"), F.lit(True)))


def incremental_filter_per_feed(df: DataFrame, cursors: DataFrame, feed: str = "feed_id",
                                published: str = "published", date_col: str | None = None) -> DataFrame:
    """Entries dated after their own feed's cursor; feeds without one pass whole.

    ``cursors`` has one row per feed (see ``current_cursors``), so its size is
    bounded by the number of feeds; the planner broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    c = cursors.select(F.col(feed), F.col("last_processed").alias("_cursor"))
    joined = df.join(c, on=feed, how="left")
    d = _date_col(joined, published, date_col)
    # Null when the feed has no cursor or the entry no date: both pass.
    return joined.where(F.coalesce(d > F.col("_cursor"), F.lit(True))).select(*df.columns)


def late_entries(df: DataFrame, cursors: DataFrame, feed: str = "feed_id",
                 published: str = "published") -> DataFrame:
    """The rows the per-feed cursor removes, with how many days late they are."""
    c = cursors.where(F.col("last_processed").isNotNull()).select(
        F.col(feed), F.col("last_processed").alias("cursor")
    )
    dated = with_computed(df.join(c, on=feed, how="inner"), "pub_date", _date_col(df, published, None))
    late = dated.where(F.col("pub_date") <= F.col("cursor"))
    return late.withColumn("days_late", F.datediff("cursor", "pub_date").cast("int"))


def high_water_mark(df: DataFrame, feed: str = "feed_id", published: str = "published",
                    date_col: str | None = None, not_after: str | None = None) -> DataFrame:
    """Next cursor per feed: the newest publication date minus one day.

    Undated entries are ignored; feeds without a dated entry give no row. With
    ``not_after`` (a timestamp column such as the fetch time), entries dated
    after it do not count, so one future date cannot push a cursor past real
    data.
    """
    cols = [feed, published] + ([not_after] if not_after else [])
    dated = with_computed(df.select(*cols), "_ts", parse_feed_timestamp(F.col(published)))
    ts = F.col("_ts")
    counted = F.when(ts <= F.col(not_after), ts) if not_after else ts
    # max ignores nulls, so undated (and too new) entries drop out.
    per_feed = dated.groupBy(feed).agg(prior_day(F.max(utc_date(counted))).alias("last_processed"))
    return per_feed.where(F.col("last_processed").isNotNull())


def compact_cursors(history: DataFrame, feed: str = "feed_id") -> DataFrame:
    """One row per feed: its current cursor, latest write time and row count."""
    return history.groupBy(feed).agg(
        F.max("last_processed").alias("last_processed"),
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("rows"),
    )
