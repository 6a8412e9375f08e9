"""Queries over the entries a feed parser delivers (``raw_entries``) and cursors.

Each function takes a session and the folder holding the tables and returns a
DataFrame; none collects anything to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.functions.codec import json_encode as encode_record
from newswire.functions.timestamps import iso_date_text, prior_day, utc_date
from newswire.functions.timestamps import parse_feed_timestamp as parse_rfc822
from newswire.functions.transliterate import LATIN_TEXT_PATTERN, ascii_any, ascii_latin
from newswire.operators import cursor as cur
from newswire.operators import dedup, reports, shape
from newswire.session import read_table, work_dir
from newswire.sources.cursors import CursorStore
from newswire.sources.feeds import feed_parse
from newswire.spec import RECORD_FIELDS, ColumnRoles

# A fixed cursor date for the single-cursor filter report.
REPORT_CURSOR = _dt.date(2026, 10, 15)


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_entries")


def keep_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq plus the keep list, values unchanged, every row kept."""
    return shape.keep_columns(_entries(spark, tables_dir), RECORD_FIELDS, carry=("seq",))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """title and description blanked when empty and transliterated to ASCII."""
    df = _entries(spark, tables_dir).select("seq", "id", "title", "description")
    return shape.normalize_columns(df, ("title", "description"))


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq plus the leaves of ``meta`` as top-level columns."""
    return shape.flatten_struct(_entries(spark, tables_dir), "meta", carry=("seq",))


def expand_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column, then the leaves of ``meta`` next to it."""
    return shape.expand_columns(_entries(spark, tables_dir), ("meta",))


def transform_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the record fields, normalize title, expand meta, in one projection."""
    roles = ColumnRoles(keep=RECORD_FIELDS, normalize=("title",), expand=("meta",))
    return shape.transform_entries(_entries(spark, tables_dir), roles, carry=("seq",))


def incremental_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries dated after the report cursor, plus undated ones."""
    return cur.incremental_filter(_entries(spark, tables_dir), REPORT_CURSOR)


def incremental_filter_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries dated after their own feed's stored cursor."""
    cursors = cur.current_cursors(read_table(spark, tables_dir, "feed_cursors"))
    return cur.incremental_filter_per_feed(_entries(spark, tables_dir), cursors)


def late_entries_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries the per-feed cursor drops, with how late they are."""
    cursors = cur.current_cursors(read_table(spark, tables_dir, "feed_cursors"))
    late = cur.late_entries(_entries(spark, tables_dir), cursors)
    return late.select("seq", "feed_id", "id", "published", "pub_date", "cursor", "days_late")


def dedup_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id, the last delivered copy (largest seq)."""
    return dedup.dedup_last_wins(_entries(spark, tables_dir), "id", ("seq",))


def dedup_within_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (poll, id), the last in document order."""
    return dedup.dedup_within_poll(_entries(spark, tables_dir))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next cursor per feed: newest publication date minus one day."""
    return cur.high_water_mark(_entries(spark, tables_dir))


def high_water_mark_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next cursor per feed, ignoring entries dated after their fetch."""
    return cur.high_water_mark(_entries(spark, tables_dir), not_after="fetched_at")


def id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that differ only by surrounding white space or case."""
    return reports.id_variants(_entries(spark, tables_dir))


def approx_distinct_ids_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null ids per feed (HyperLogLog++, 1% target error)."""
    return reports.approx_distinct_ids(_entries(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq and the record's UTF-8 JSON bytes, nulls written out."""
    return _entries(spark, tables_dir).select("seq", encode_record(RECORD_FIELDS).alias("value"))


def transliterate_latin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct Latin-only titles and their ASCII spelling (JVM only)."""
    titles = _entries(spark, tables_dir).select("title").where(F.col("title").isNotNull()).distinct()
    latin = titles.where(F.col("title").rlike(LATIN_TEXT_PATTERN))
    return latin.select("title", ascii_latin("title").alias("ascii_title"))


def transliterate_any_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles of any script and their ASCII spelling."""
    titles = _entries(spark, tables_dir).select("title").where(F.col("title").isNotNull()).distinct()
    return titles.select("title", ascii_any(spark, "title").alias("ascii_title"))


def parse_feed_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct publication texts with their UTC instant and date."""
    texts = _entries(spark, tables_dir).select("published").where(F.col("published").isNotNull()).distinct()
    ts = parse_rfc822("published")
    return texts.select("published", ts.alias("ts"), utc_date(ts).alias("pub_date"))



def cursor_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored cursor dates, the day before, and that day as ISO text."""
    dates = read_table(spark, tables_dir, "feed_cursors").select("last_processed")
    dates = dates.where(F.col("last_processed").isNotNull()).distinct()
    return dates.select(
        "last_processed",
        prior_day("last_processed").alias("prior_day"),
        iso_date_text(prior_day("last_processed")).alias("prior_day_text"),
    )


def cursor_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cursor of every configured feed (null when it has none)."""
    feeds = read_table(spark, tables_dir, "feed_sources").select("feed_id")
    cursors = cur.current_cursors(read_table(spark, tables_dir, "feed_cursors"))
    return feeds.join(cursors, "feed_id", "left").select("feed_id", "last_processed")


def cursor_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the poll's new cursors to a copy of the history; return the rows appended."""
    store = CursorStore.create(spark, work_dir(spark, "cursor-write"), read_table(spark, tables_dir, "feed_cursors"))
    written_at = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    store.append(cur.high_water_mark(_entries(spark, tables_dir)), written_at=written_at)
    history = store.history()
    return history.where(F.col("written_at") == F.lit(written_at).cast("timestamp"))


def repair_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take cursors that lie ahead of their time out of the history; per feed, what that gives back."""
    history = read_table(spark, tables_dir, "feed_cursors")
    store = CursorStore.create(spark, f"{work_dir(spark, 'repair-cursors')}/cursors", history)
    entries = feed_parse(read_table(spark, tables_dir, "feed_documents"), keep=("feed_id",))
    repairs = cur.cursor_repairs(store.history(), entries)
    store.repair()
    return repairs


def cursor_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact a copy of the cursor history to one row per feed."""
    store = CursorStore.create(spark, work_dir(spark, "cursor-compact"), read_table(spark, tables_dir, "feed_cursors"))
    summary = store.compact()
    return summary.select("feed_id", "last_processed", "written_at", "rows")


# ---------------------------------------------------------------- DuckDB SQL
# Reference SQL for DuckDB over the same tables (registered as views under
# their names), used by the tests to check the queries above.


def rfc822_utc_sql(text: str) -> str:
    """DuckDB expression: UTC TIMESTAMP of an RFC 822 text, null if it does not parse."""
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    pattern = (
        r"'^(?:[A-Za-z]+,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+"
        r"(?:([+-]\d{2}):?(\d{2})|Z|GMT|UTC)$'"
    )
    g = f"regexp_extract({t}, {pattern}, ['d','mon','y','hh','mi','ss','oh','om'])"
    canon = (
        f"({g}).d || ' ' || ({g}).mon || ' ' || ({g}).y || ' ' || ({g}).hh || ':' || ({g}).mi || ':' || ({g}).ss"
        f" || ' ' || CASE WHEN ({g}).oh = '' THEN '+0000' ELSE ({g}).oh || ({g}).om END"
    )
    return f"timezone('UTC', try_strptime({canon}, '%d %b %Y %H:%M:%S %z'))"


PUB_TS = rfc822_utc_sql("published")

KEEP_COLUMNS_SQL = "SELECT seq, id, title, link, published, description FROM raw_entries"

FLATTEN_META_SQL = """
SELECT seq, meta.lang AS meta_lang, meta.source AS meta_source,
       meta.stats.words AS meta_stats_words, meta.stats.images AS meta_stats_images
FROM raw_entries
"""

LAST_COPY_PER_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM raw_entries
) WHERE rn = 1
"""

LAST_COPY_PER_POLL_AND_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id, id ORDER BY pos DESC) AS rn FROM raw_entries
) WHERE rn = 1
"""

ENTRIES_AFTER_REPORT_CURSOR_SQL = f"""
SELECT * FROM raw_entries
WHERE CAST({PUB_TS} AS DATE) > DATE '2026-10-15' OR {PUB_TS} IS NULL
"""

ENTRIES_AFTER_FEED_CURSOR_SQL = f"""
WITH c AS (SELECT feed_id, max(last_processed) AS cur FROM feed_cursors GROUP BY feed_id)
SELECT r.* FROM raw_entries r LEFT JOIN c USING (feed_id)
WHERE c.cur IS NULL OR {PUB_TS} IS NULL OR CAST({PUB_TS} AS DATE) > c.cur
"""

LATE_ENTRIES_SQL = f"""
WITH c AS (SELECT feed_id, max(last_processed) AS cur FROM feed_cursors GROUP BY feed_id),
d AS (SELECT r.seq, r.feed_id, r.id, r.published, CAST({PUB_TS} AS DATE) AS pub_date, c.cur AS cursor
      FROM raw_entries r JOIN c USING (feed_id) WHERE c.cur IS NOT NULL)
SELECT seq, feed_id, id, published, pub_date, cursor, CAST(cursor - pub_date AS INTEGER) AS days_late
FROM d WHERE pub_date <= cursor
"""

NEXT_CURSOR_PER_FEED_SQL = f"""
SELECT feed_id, CAST(max(CAST({PUB_TS} AS DATE)) - INTERVAL 1 DAY AS DATE) AS last_processed
FROM raw_entries WHERE {PUB_TS} IS NOT NULL GROUP BY feed_id
"""

NEXT_CURSOR_NOT_AFTER_FETCH_SQL = f"""
SELECT feed_id, CAST(max(CAST({PUB_TS} AS DATE)) - INTERVAL 1 DAY AS DATE) AS last_processed
FROM raw_entries
WHERE {PUB_TS} IS NOT NULL AND {PUB_TS} <= timezone('UTC', fetched_at)
GROUP BY feed_id
"""

ID_VARIANTS_SQL = r"""
WITH n AS (SELECT id, lower(regexp_replace(id, '^\s+|\s+$', '', 'g')) AS norm_id FROM raw_entries WHERE id IS NOT NULL)
SELECT norm_id, count(DISTINCT id) AS variants, count(*) AS rows FROM n
GROUP BY norm_id HAVING count(DISTINCT id) >= 2
"""

PUBLICATION_TIMES_SQL = f"""
SELECT published, {PUB_TS} AS ts, CAST({PUB_TS} AS DATE) AS pub_date
FROM (SELECT DISTINCT published FROM raw_entries WHERE published IS NOT NULL)
"""

CURSOR_PRIOR_DAY_SQL = """
SELECT last_processed, CAST(last_processed - INTERVAL 1 DAY AS DATE) AS prior_day,
       strftime(last_processed - INTERVAL 1 DAY, '%Y-%m-%d') AS prior_day_text
FROM (SELECT DISTINCT last_processed FROM feed_cursors WHERE last_processed IS NOT NULL)
"""

CURRENT_CURSOR_PER_FEED_SQL = """
SELECT s.feed_id, max(c.last_processed) AS last_processed
FROM feed_sources s LEFT JOIN feed_cursors c USING (feed_id) GROUP BY s.feed_id
"""

COMPACTED_CURSORS_SQL = """
SELECT feed_id, max(last_processed) AS last_processed, max(written_at) AS written_at, count(*) AS rows
FROM feed_cursors GROUP BY feed_id
"""

LATIN_TITLES_ASCII_SQL = r"""
SELECT title,
  replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
  replace(replace(replace(replace(replace(strip_accents(title),
  'ß','ss'),'æ','ae'),'Æ','AE'),'œ','oe'),'Œ','OE'),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),
  'đ','d'),'ð','d'),'Đ','D'),'Ð','D'),'ı','i'),'þ','th'),'Þ','Th'),'—','--') AS ascii_title
FROM (SELECT DISTINCT title FROM raw_entries WHERE title IS NOT NULL)
WHERE regexp_full_match(title, '[\x00-\x7F\x{00C0}-\x{024F}\x{1E00}-\x{1EFF}\x{2014}]*')
"""
