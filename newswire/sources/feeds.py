"""Feeds as tables: fetch RSS documents, parse them into entries, report bad ones.

Parsing uses Spark's built-in ``from_xml`` with a declared item schema, so no
type is inferred and a lone ``<category>`` cannot change a column's type. Each
document is parsed once; ``posexplode`` keeps the item's position, which is
the document order that dedup relies on.

Only the download itself runs in Python: a ``mapInPandas`` over the feed list,
spread across tasks, with a timeout per request and errors returned as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.functions.columns import with_computed
from newswire.functions.timestamps import parse_feed_timestamp, utc_date

# RSS item fields returned as entry columns: (element, column).
ITEM_FIELDS = (
    ("guid", "id"),
    ("title", "title"),
    ("link", "link"),
    ("pubDate", "published"),
    ("description", "description"),
)

_CORRUPT = "_corrupt_document"

ITEM_SCHEMA = T.StructType(
    [
        T.StructField(
            "channel",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "item",
                            T.ArrayType(
                                T.StructType([T.StructField(e, T.StringType(), True) for e, _ in ITEM_FIELDS])
                            ),
                            True,
                        )
                    ]
                )
            ),
            True,
        ),
        T.StructField(_CORRUPT, T.StringType(), True),
    ]
)

_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

# The root element must be <rss>. A byte-order mark, the XML declaration,
# processing instructions, comments and a doctype (with or without an internal
# subset) may precede it. Only comments, processing instructions and white
# space may follow its end tag.
_RSS_ROOT = (
    r"^\x{FEFF}?(?:\s++|<\?(?s:.*?)\?>|<!--(?s:.*?)-->|<!DOCTYPE[^>\[]*(?:\[(?s:.*?)\]\s*)?>)*+<rss[\s>]"
)
# The end test runs on the reversed body, so it is anchored and stops early
# instead of scanning the whole document: what may follow the end tag, then
# the reversed end tag "</rss>".
_RSS_END_REVERSED = r"^\s*(?:(?:>--(?s:.*?)--!<|>\?(?s:.*?)\?<)\s*)*>\s*ssr/<"

PARSE_OK, NO_BODY, MALFORMED = "ok", "no_body", "malformed"


def _body_status(body: Column, parsed: Column) -> Column:
    return (
        F.when(body.isNull() | body.rlike(r"^\s*$"), F.lit(NO_BODY))
        .when(
            parsed[_CORRUPT].isNotNull()
            | parsed["channel"].isNull()
            | ~body.rlike(_RSS_ROOT)
            | ~F.reverse(body).rlike(_RSS_END_REVERSED),
            F.lit(MALFORMED),
        )
        .otherwise(F.lit(PARSE_OK))
    )


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``items`` (array of item structs, null unless parsed) and ``parse_status``.

    ``parse_status`` is ``ok`` for a well-formed RSS document (a channel with
    no items included), ``no_body`` for a null or blank body and ``malformed``
    otherwise. The body column itself is dropped once parsed.

    The parse and the status are each computed once per document
    (``with_computed``), so filters on the status never repeat the parse.
    """
    staged = with_computed(docs, "_parsed", F.from_xml(F.col(body), ITEM_SCHEMA, _XML_OPTIONS))
    staged = with_computed(staged, "parse_status", _body_status(F.col(body), F.col("_parsed")))
    items = F.when(F.col("parse_status") == PARSE_OK, F.flatten(F.filter(F.col("_parsed.channel.item"), lambda items: items.isNotNull())))
    return staged.select(
        *[c for c in docs.columns if c != body],
        items.alias("items"),
        "parse_status",
    )


def explode_items(parsed: DataFrame, keep: tuple[str, ...] = ("fetch_id", "feed_id")) -> DataFrame:
    """One row per item of each parsed document, with its 0-based ``pos``.

    ``items`` is null for documents that did not parse, so they yield no row.
    """
    exploded = parsed.select(*keep, F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("item")[e].alias(c) for e, c in ITEM_FIELDS],
    )


def feed_parse(docs: DataFrame, keep: tuple[str, ...] = ("fetch_id", "feed_id")) -> DataFrame:
    """Entries of every well-formed document, in document order.

    Columns: the ``keep`` columns, ``pos``, ``id`` (guid), ``title``, ``link``,
    ``published`` (pubDate) and ``description``. Entities are decoded, CDATA is
    taken raw, surrounding white space is trimmed; a missing element is null
    and an empty one ''.
    """
    return explode_items(parse_documents(docs), keep)


def corrupt_documents(docs: DataFrame) -> DataFrame:
    """Fetched documents that yield no parse, with the reason."""
    return (
        parse_documents(docs)
        .where(F.col("parse_status") != PARSE_OK)
        .select("fetch_id", "feed_id", "status", F.col("parse_status").alias("reason"))
    )


def entry_count(docs: DataFrame) -> DataFrame:
    """Items per document: 0 for an empty channel, null for a corrupt document."""
    return parse_documents(docs).select(
        "fetch_id", "feed_id", F.size("items").cast("long").alias("entries")
    ).withColumn("entries", F.when(F.col("entries") >= 0, F.col("entries")))


def fetch_summaries(docs: DataFrame) -> DataFrame:
    """Per fetch, what comparisons between fetches need, so that these don't parse documents again.

    ``has_item``, ``own_head`` (publication instant of the first item, null when it has none that can
    be read) and ``ids``, the distinct item ids that are neither null nor empty (null for a corrupt document).
    """
    items = F.col("items")
    return parse_documents(docs).select(
        "fetch_id", "feed_id", "fetched_at",
        F.coalesce(F.size(items) > 0, F.lit(False)).alias("has_item"),
        parse_feed_timestamp(F.get(items, 0)["pubDate"]).alias("own_head"),
        F.array_distinct(F.filter(items["guid"], lambda i: i != "")).alias("ids"),
    )


def with_latest(fetches: DataFrame, value: Column, name: str, before: bool = False) -> DataFrame:
    """Add the latest non-null ``value`` among a feed's fetches up to each one, or strictly ``before`` it.

    Fetches are ordered by time and number. The search is split by UTC day so that a busy feed
    is never scanned in one task: a running window finds the latest value of the same day, and a
    window over one row per feed and day supplies the one carried in from earlier days.
    """
    fetches = fetches.withColumns({"_day": utc_date("fetched_at"), "_value": value})
    same_day = Window.partitionBy("feed_id", "_day").orderBy("fetched_at", "fetch_id").rowsBetween(
        Window.unboundedPreceding, -1 if before else 0
    )
    per_day = fetches.groupBy("feed_id", "_day").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct("fetched_at", "fetch_id"))).alias("_last")
    )
    earlier_days = Window.partitionBy("feed_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("feed_id", "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_carried"))
    found = fetches.withColumn(name, F.last("_value", ignorenulls=True).over(same_day))
    return found.join(carried, ["feed_id", "_day"]).withColumn(name, F.coalesce(name, "_carried")).drop("_day", "_value", "_carried")


def with_position(fetches: DataFrame, name: str) -> DataFrame:
    """Number each feed's fetches by time, split by UTC day like ``with_latest``."""
    fetches = fetches.withColumn("_day", utc_date("fetched_at"))
    days = fetches.groupBy("feed_id", "_day").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("feed_id").orderBy("_day")) - F.col("_n")
    in_day = F.row_number().over(Window.partitionBy("feed_id", "_day").orderBy("fetched_at", "fetch_id"))
    numbered = fetches.withColumn(name, in_day).join(days.select("feed_id", "_day", earlier.alias("_earlier")), ["feed_id", "_day"])
    return numbered.withColumn(name, F.col(name) + F.col("_earlier")).drop("_day", "_earlier")


def head_timestamp(fetches: DataFrame) -> DataFrame:
    """Publication instant of each fetch's first item, carried over empty fetches.

    Takes ``fetch_summaries``. A fetch with items reports its position-0 pubDate (null when it does not
    parse). A fetch without items (empty or corrupt) reports the value of the
    same feed's latest earlier fetch that had an item, or null.
    """
    head = F.when(F.col("has_item"), F.struct(F.col("own_head").alias("ts")))
    return with_latest(fetches, head, "_head").select("fetch_id", "feed_id", F.col("_head.ts").alias("head_ts"))


def coverage_gaps(fetches: DataFrame) -> DataFrame:
    """Pairs of successive usable fetches of a feed without a common item: articles between may be lost.

    Takes ``fetch_summaries``, stored. A fetch is usable when it has an item with an id. ``unusable_between``
    counts the feed's other fetches between the two. Each comparison needs the ids of two
    documents only, which a join brings together.
    """
    usable = F.size("ids") > 0
    numbered = with_position(fetches.select("fetch_id", "feed_id", "fetched_at", F.coalesce(usable, F.lit(False)).alias("usable")), "_at")
    place = F.when(F.col("usable"), F.struct(F.col("fetch_id").alias("id"), F.col("fetched_at").alias("time"), F.col("_at").alias("at")))
    pairs = with_latest(numbered, place, "_prev", before=True).where("usable and _prev is not null")
    ids = fetches.where(usable)
    later, earlier = ids.select("fetch_id", "ids"), ids.select(F.col("fetch_id").alias("prev_fetch_id"), F.col("ids").alias("prev_ids"))
    compared = pairs.withColumn("prev_fetch_id", F.col("_prev.id")).join(later, "fetch_id").join(earlier, "prev_fetch_id")
    return compared.where(~F.arrays_overlap("ids", "prev_ids")).select(
        "feed_id", "fetch_id", "prev_fetch_id", F.col("_prev.time").alias("gap_from"), F.col("fetched_at").alias("gap_to"),
        (F.col("_at") - F.col("_prev.at") - 1).cast("long").alias("unusable_between"),
    )


# ---------------------------------------------------------------- fetching

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)


def _fetcher(timeout: float, at_once: int = 16):
    """The per-partition download function.

    Everything it needs is defined inside it, so it is shipped to Python
    workers by value and does not require this package on the executors.
    """
    columns = [f.name for f in FETCH_SCHEMA.fields]

    def decode(raw, header_charset):
        """Text by byte-order mark, then header, XML declaration and UTF-8: the first that names a known charset."""
        import codecs
        import re

        # UTF-32 comes first, as its little-endian mark begins like that of UTF-16.
        marks = [(codecs.BOM_UTF32_LE, "utf-32"), (codecs.BOM_UTF32_BE, "utf-32"), (codecs.BOM_UTF8, "utf-8-sig"),
                 (codecs.BOM_UTF16_LE, "utf-16"), (codecs.BOM_UTF16_BE, "utf-16")]
        declared = re.match(rb"""\s*<\?xml[^>]*encoding=["']([\w.:-]+)""", raw)
        # Without a mark, zero bytes around the first "<" show 16-bit text.
        wide = {b"<\0": "utf-16-le", b"\0<": "utf-16-be"}.get(raw[:2])
        named = [next((name for mark, name in marks if raw.startswith(mark)), None), header_charset, wide,
                 declared and declared[1].decode()]
        for charset in filter(None, named):
            try:
                return raw.decode(charset, errors="replace")
            except (LookupError, ValueError):
                continue
        return raw.decode("utf-8", errors="replace")

    def fetch_one(url):
        import time
        import urllib.error
        import urllib.request

        if not isinstance(url, str) or not url.strip():
            return None, None, "missing URL"
        target = url.strip()
        if not target.lower().startswith(("http://", "https://")):
            return None, None, f"unsupported URL scheme: {target}"
        deadline = time.monotonic() + timeout
        req = urllib.request.Request(target, headers={"User-Agent": "newswire-feed-fetch"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                parts = []
                while part := resp.read1(1 << 16):
                    parts.append(part)
                    if time.monotonic() > deadline:
                        raise TimeoutError(f"not complete after {timeout} seconds")
                return resp.status, decode(b"".join(parts), resp.headers.get_content_charset()), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code}: {exc.reason}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def fetch_row(feed_id, url):
        import datetime

        import pandas

        at = datetime.datetime.now(datetime.timezone.utc)
        return pandas.DataFrame([(feed_id, url, *fetch_one(url), pandas.Timestamp(at))], columns=columns)

    def fetch(batches):
        from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

        with ThreadPoolExecutor(at_once) as pool:
            running = set()
            for pdf in batches:
                for feed_id, url in zip(pdf["feed_id"], pdf["url"]):
                    running.add(pool.submit(fetch_row, feed_id, url))
                    # A task holds at most this many bodies, whatever the size of the batch.
                    while len(running) >= at_once:
                        done, running = wait(running, return_when=FIRST_COMPLETED)
                        yield from (request.result() for request in done)
            yield from (request.result() for request in running)

    return fetch


def feed_fetch(feeds: DataFrame, parallelism: int | None = None, timeout: float = 10.0, at_once: int = 16) -> DataFrame:
    """Download each feed's URL; one row per feed with the whole body or an error.

    ``timeout`` bounds the seconds that one request takes from start to end, ``at_once`` the requests
    that a task makes side by side. Text is decoded by its byte-order mark, the response's charset, the XML
    declaration or as UTF-8, whichever comes first and is known.

    Fetching has side effects and Spark may recompute a plan, so callers
    should materialize the result once (``sources.feeds.materialize``) and use
    that copy for both publishing and cursors.
    """
    n = parallelism or max(1, feeds.sparkSession.sparkContext.defaultParallelism)
    spread = feeds.select(F.col("feed_id").cast("long"), F.col("url").cast("string")).repartition(n, "feed_id")
    return spread.mapInPandas(_fetcher(timeout, at_once), FETCH_SCHEMA)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame once to ``path`` and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
