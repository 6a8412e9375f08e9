"""A plain-Python model of the feed rules, used to check the Spark jobs.

It works row by row on collected test tables, which is only sensible for the
small tables the tests use; the library itself never does this.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
RFC822 = re.compile(
    r"^(?:[A-Za-z]+,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+"
    r"(?:([+-])(\d{2}):?(\d{2})|Z|GMT|UTC)$"
)
ITEM_FIELDS = (("guid", "id"), ("title", "title"), ("link", "link"), ("pubDate", "published"),
               ("description", "description"))


def rfc822_utc(text):
    """Naive UTC datetime of an RFC 822 text, or None."""
    if text is None:
        return None
    m = RFC822.match(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    d, mon, y, hh, mi, ss, sign, oh, om = m.groups()
    if mon.lower() not in MONTHS:
        return None
    try:
        local = dt.datetime(int(y), MONTHS.index(mon.lower()) + 1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None
    offset = 0
    if sign:
        if int(oh) > 18 or int(om) > 59:
            return None
        offset = (int(oh) * 60 + int(om)) * (1 if sign == "+" else -1)
    return local - dt.timedelta(minutes=offset)


def parse_document(body):
    """('ok', items) | ('no_body', None) | ('malformed', None); items as dicts in order."""
    if body is None or body.strip(" \t\n\r\f\v") == "":
        return "no_body", None
    text = body.lstrip("﻿")
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return "malformed", None
    if root.tag != "rss":
        return "malformed", None
    channel = root.find("channel")
    if channel is None:
        return "malformed", None
    items = []
    for it in channel.findall("item"):
        row = {}
        for element, column in ITEM_FIELDS:
            e = it.find(element)
            row[column] = None if e is None else (e.text or "").strip()
        items.append(row)
    return "ok", items


def current_cursors(cursor_rows):
    out = {}
    for r in cursor_rows:
        if r["last_processed"] is not None:
            f = r["feed_id"]
            out[f] = max(out.get(f, r["last_processed"]), r["last_processed"])
    return out


def produce(documents, cursor_rows):
    """(published rows, new cursor per feed) of one producer run."""
    cursors = current_cursors(cursor_rows)
    best = {}
    for doc in documents:
        status, items = parse_document(doc["body"])
        if status != "ok":
            continue
        for pos, item in enumerate(items):
            ts = rfc822_utc(item["published"])
            day = ts.date() if ts else None
            cur = cursors.get(doc["feed_id"])
            if cur is not None and day is not None and day <= cur:
                continue
            order = (doc["fetched_at"], doc["fetch_id"], pos)
            key = item["id"]
            if key not in best or best[key][0] < order:
                best[key] = (order, doc["feed_id"], day, item)
    rows = [tuple(v[3][c] for _, c in ITEM_FIELDS) for v in best.values()]
    new = {}
    for _, feed, day, _item in best.values():
        if day is not None:
            new[feed] = max(new.get(feed, day), day)
    return rows, {f: d - dt.timedelta(days=1) for f, d in new.items()}
