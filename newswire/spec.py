"""Column roles of a feed entry and the record schema.

``RECORD_FIELDS`` is the single list behind the default published record, the
decoder's schema and the target table's columns, so by default the three
agree; jobs that publish other fields pass the same list to each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five text fields every stored article carries; ``id`` is the key.
RECORD_FIELDS = ("id", "title", "link", "published", "description")

RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RECORD_FIELDS])

# Kafka's message envelope, as the connector reads it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


@dataclass(frozen=True)
class ColumnRoles:
    """Which entry fields are kept, normalized and expanded.

    ``keep`` is projected in order; ``normalize`` columns are blanked when
    empty and transliterated to ASCII; ``expand`` struct columns add their
    flattened leaves. A column in several lists appears once.
    """

    keep: tuple[str, ...] = RECORD_FIELDS
    normalize: tuple[str, ...] = ()
    expand: tuple[str, ...] = ()
    key: str = "id"
    separator: str = "_"


DEFAULT_ROLES = ColumnRoles()
