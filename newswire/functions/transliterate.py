"""Unicode text to plain ASCII.

Two paths:

- ``ascii_latin``: Latin letters only, entirely JVM-side. Letters with a
  canonical decomposition lose their combining marks; a handful of special
  letters are spelled out. The mapping is built from ``unicodedata`` and
  applied with one ``translate`` plus a short chain of ``replace`` calls.
- ``ascii_any``: every script. Chinese characters become toneless pinyin,
  other scripts a Latin spelling, and anything without one is dropped. The
  per-character table (one entry per character of the Basic Multilingual Plane
  and per letter beyond it, so its size is bounded) is generated once on the driver from the ICU
  library bundled with Spark, broadcast, and applied in an Arrow-batched
  pandas UDF with ``str.translate``.

Both are idempotent: their output is ASCII and ASCII maps to itself.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters without a canonical decomposition that have a fixed ASCII spelling,
# plus the em dash. Everything else in the Latin ranges is derived by rule.
LATIN_SPECIAL = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "ł": "l", "Ł": "L",
    "đ": "d", "ð": "d", "Đ": "D", "Ð": "D",
    "ı": "i", "þ": "th", "Þ": "Th",
    "—": "--",
}

# Latin-1 Supplement letters to Latin Extended-B, and Latin Extended Additional.
LATIN_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))

# Characters of text that ``ascii_latin`` fully handles.
LATIN_TEXT_PATTERN = r"^[\x00-\x7F\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{024F}\x{1E00}-\x{1EFF}\x{2014}]*$"

_ICU_TRANSFORM = "Any-Latin; Latin-ASCII"


def _strip_marks(ch: str) -> str:
    base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
    return "".join(LATIN_SPECIAL.get(x, x) for x in base)


@lru_cache(maxsize=1)
def latin_table() -> dict[str, str]:
    """Latin letter -> ASCII spelling, for letters the rule above can spell."""
    table: dict[str, str] = dict(LATIN_SPECIAL)
    for lo, hi in LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in table:
                continue
            spelled = _strip_marks(ch)
            if spelled != ch and spelled.isascii() and spelled:
                table[ch] = spelled
    return table


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_latin(c: Column | str) -> Column:
    """Transliterate Latin letters to ASCII with built-in string functions."""
    table = latin_table()
    single = {k: v for k, v in table.items() if len(v) == 1}
    multi = {k: v for k, v in table.items() if len(v) != 1}
    out = _col(c)
    for k, v in sorted(multi.items()):
        out = F.replace(out, F.lit(k), F.lit(v))
    src = "".join(single)
    dst = "".join(single[k] for k in single)
    return F.translate(out, src, dst)


def _icu_spellings(spark: SparkSession, chars: list[str]) -> list[str]:
    """Spell each character with ICU in the driver's JVM; fails when ICU is missing."""
    trans = spark._jvm.com.ibm.icu.text.Transliterator.getInstance(_ICU_TRANSFORM)
    out: list[str] = []
    step = 4096
    for i in range(0, len(chars), step):
        chunk = chars[i : i + step]
        spelled = str(trans.transliterate("\n".join(chunk))).split("\n")
        if len(spelled) != len(chunk):
            spelled = [str(trans.transliterate(ch)) for ch in chunk]
        out.extend(spelled)
    return out


_TABLES: dict[str, object] = {}


def any_script_table(spark: SparkSession) -> dict[int, str]:
    """Code point -> ASCII spelling for every non-ASCII BMP character and every letter beyond.

    Latin letters follow ``latin_table``; other characters take ICU's
    ``Any-Latin; Latin-ASCII`` spelling reduced to ASCII. Characters with no
    spelling map to the empty string.
    """
    latin = latin_table()
    chars = [
        chr(cp)
        for cp in range(0x80, 0x10000)
        if not 0xD800 <= cp <= 0xDFFF and chr(cp) not in latin
    ]
    chars += [chr(cp) for cp in range(0x10000, sys.maxunicode + 1) if unicodedata.category(chr(cp)).startswith("L")]
    spelled = _icu_spellings(spark, chars)
    table: dict[int, str] = {}
    for ch, sp in zip(chars, spelled):
        ascii_only = "".join(x for x in sp if x.isascii() and x not in "\r\n")
        # White space keeps one space; spellings lose surrounding blanks.
        table[ord(ch)] = ascii_only.strip() or (" " if ascii_only else "")
    for ch, sp in latin.items():
        table[ord(ch)] = sp
    return table


def _broadcast_table(spark: SparkSession):
    sc = spark.sparkContext
    key = sc.applicationId
    if key not in _TABLES:
        _TABLES[key] = sc.broadcast(any_script_table(spark))
    return _TABLES[key]


def ascii_any(spark: SparkSession, c: Column | str) -> Column:
    """Transliterate text of any script to ASCII (pinyin for Chinese).

    Only text that ``ascii_latin`` does not fully spell goes to Python.
    """
    bc = _broadcast_table(spark)

    @F.pandas_udf(T.StringType())
    def to_ascii(s: pd.Series) -> pd.Series:
        table = bc.value
        return s.map(lambda x: x if x.isascii() else x.translate(table), na_action="ignore")

    # Characters outside the table (emoji and other astral symbols) are dropped.
    text = _col(c)
    latin = ascii_latin(text)
    done = F.octet_length(latin) == F.char_length(latin)
    spelled = F.regexp_replace(to_ascii(F.when(~done, text)), r"[^\x00-\x7F]", "")
    return F.when(done, latin).otherwise(spelled)
