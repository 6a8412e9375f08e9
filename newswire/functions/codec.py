"""Message codec: entry rows to JSON bytes and back, with Spark's JSON functions.

Decoding is permissive in the sense that a bad payload never fails a job: it
yields null fields, and ``payload_is_object`` tells a malformed payload from a
well-formed object that merely lacks a field. A payload counts as an object
only when it is valid UTF-8 and holds exactly one JSON object and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.spec import RECORD_FIELDS

# Strict JSON: no single quotes and no NaN/Infinity; unknown keys are dropped;
# names match case-sensitively; non-string values arrive as compact JSON text.
ARRAY_DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_schema(fields: Sequence[str] = RECORD_FIELDS) -> T.StructType:
    """All-string record schema over the given field names."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def json_encode(fields: Sequence[str] = RECORD_FIELDS) -> Column:
    """UTF-8 JSON object of the named columns, in order, nulls written out."""
    obj = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return obj.cast("binary")


def utf8_key(c: Column | str) -> Column:
    """Message key: the UTF-8 bytes of a string, null for null."""
    return _col(c).cast("binary")


def payload_to_string(value: Column | str) -> Column:
    """Payload bytes as UTF-8 text; null stays null and empty gives ''."""
    return _col(value).cast("string")


# JSON's insignificant white space.
_JSON_SPACE = " \t\n\r"


# Key of the marker object appended after the payload; it also names a schema
# field, so the parse reports whether the marker was reached.
_END_KEY = "newswire:end-of-payload"


# The JSON parser reads fractions as doubles, which changes their digits. Payloads that have some are
# parsed with every number as a text that starts with this mark, which comes off afterwards.
_NUMBER_MARK = "\x01#"
_ESCAPED_MARK = "\\u0001#"
_HAS_FRACTION = r"[:\[,]\s*+(?:-0|-?[0-9]++[.eE])"
# From the end of the match before: whole strings and other text, then a number.
_NEXT_NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,\]}])"
)


def _numbers_as_text(text: Column) -> Column:
    marked = F.regexp_replace(text, _NEXT_NUMBER, '$1"\\' + _ESCAPED_MARK + '$2"')
    return F.when(text.rlike(_HAS_FRACTION), marked).otherwise(text)


def _with_own_digits(value: Column) -> Column:
    """A decoded field with its numbers as they were sent."""
    inner = F.regexp_replace(value, '"\\' + _ESCAPED_MARK + '([^"]*)"', "$1")
    return (
        F.when(value.startswith(_NUMBER_MARK), F.substring(value, len(_NUMBER_MARK) + 1, 2**31 - 1))
        .when(value.contains('"' + _ESCAPED_MARK), inner).otherwise(value)
    )


def parsed_payload(value: Column | str, fields: Sequence[str] = RECORD_FIELDS) -> Column:
    """The payload parsed as the first element of ``[payload,{marker}]``.

    One parse both reads the record and notices anything after it:
    ``{..}{..}`` or ``{..} x`` break the array, ``{..}, {..}`` adds an
    element, and text that closes the bracket early (``{..}] ..``) ends the
    array before the marker object, which then is not its second element.
    """
    marker = ',{"%s":"1"}]' % _END_KEY
    wrapped = F.concat(F.lit("["), _numbers_as_text(_col(value).cast("string")), F.lit(marker))
    schema = string_schema(fields).add(_END_KEY, T.StringType())
    return F.from_json(wrapped, T.ArrayType(schema), ARRAY_DECODE_OPTIONS)


def payload_is_object(value: Column | str, fields: Sequence[str] = RECORD_FIELDS, parsed: Column | None = None) -> Column:
    """True when the payload is valid UTF-8 holding exactly one JSON object.

    ``parsed`` is the payload's ``parsed_payload`` where a column holds it already.

    Besides the parse, the text must begin with ``{`` and end with ``}`` once
    JSON white space is trimmed (plain string tests, no regex).
    """
    value = _col(value)
    text = F.trim(value.cast("string"), F.lit(_JSON_SPACE))
    parsed = parsed_payload(value, fields) if parsed is None else parsed
    return (
        F.coalesce(F.is_valid_utf8(value), F.lit(False))
        & F.coalesce(text.startswith("{") & text.endswith("}"), F.lit(False))
        & F.coalesce(F.size(parsed) == 2, F.lit(False))
        & F.get(parsed, 0).isNotNull()
        & F.coalesce(F.get(parsed, 1)[_END_KEY] == "1", F.lit(False))
    )


def json_decode(value: Column | str, fields: Sequence[str] = RECORD_FIELDS, parsed: Column | None = None) -> Column:
    """Decoded record struct; every field null unless the payload is one object.

    The parse is the same expression as in ``payload_is_object``, so a
    projection using both evaluates it once (subexpression elimination).
    """
    value = _col(value)
    parsed = parsed_payload(value, fields) if parsed is None else parsed
    first = F.get(parsed, 0)
    record = F.struct(*[_with_own_digits(first[f]).alias(f) for f in fields])
    null_record = F.struct(*[F.lit(None).cast("string").alias(f) for f in fields])
    return F.when(payload_is_object(value, fields, parsed), record).otherwise(null_record)
