"""RFC 822 publication times and cursor dates, as built-in column expressions.

Feeds write ``pubDate`` as ``[Wkd,] d MMM yyyy HH:mm:ss zone``. The zone may be
``+hhmm``, ``+hh:mm``, ``Z``, ``GMT`` or ``UTC``. Spark's datetime parser
accepts neither a weekday nor ``GMT`` when parsing, so the text is first
rewritten to one canonical shape by a single regular expression and then parsed
with an explicit offset. Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape after trimming: optional weekday and comma, day, month
# abbreviation, 4-digit year, time with seconds, then a numeric offset
# (groups 7 and 8) or one of the zero-offset names Z, GMT, UTC.
RFC822_PATTERN = (
    r"^(?:(?i:mon|tue|tues|wed|wednes|thu|thurs|fri|sat|satur|sun)(?i:day)?,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
    r"(\d{2}):(\d{2}):(\d{2})\s+(?:([+-]\d{2}):?(\d{2})|Z|GMT|UTC)$"
)

_CANON_FORMAT = "d MMM yyyy HH:mm:ss Z"
# The characters the pattern's \s matches: space, tab, newline, vertical tab,
# form feed, carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"
_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_feed_timestamp(c: Column | str) -> Column:
    """UTC instant of an RFC 822 text, to the second; null when it does not parse.

    Impossible calendar dates (31 Feb), ISO text, words and empty text give
    null. The weekday is ignored, so a wrong weekday does not reject a date.

    The text is trimmed with a plain (non-regex) trim, tested once against the
    pattern and rewritten once to ``d MMM yyyy HH:mm:ss +hhmm``; zone names
    become a ``+0000`` placeholder that a short second pass drops when a
    numeric offset follows it.
    """
    t = F.trim(_col(c), F.lit(_WHITE_SPACE))
    canon = F.regexp_replace(t, RFC822_PATTERN, "$1 $2 $3 $4:$5:$6 +0000$7$8")
    canon = F.regexp_replace(canon, r"\+0000(?=[+-])", "")
    return F.when(t.rlike(RFC822_PATTERN), F.try_to_timestamp(F.initcap(canon), F.lit(_CANON_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))


def publication_date(c: Column | str) -> Column:
    """UTC date of an RFC 822 publication text (null when it does not parse)."""
    return utc_date(parse_feed_timestamp(c))


def prior_day(d: Column | str) -> Column:
    """The day before a date: the cursor steps back so the last day is re-read."""
    return F.date_sub(_col(d), 1)


def iso_date_text(d: Column | str) -> Column:
    """A date as zero-padded ``yyyy-MM-dd`` text, as a cursor file stores it."""
    return F.date_format(_col(d), "yyyy-MM-dd")
