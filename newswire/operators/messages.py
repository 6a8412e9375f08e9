"""Topic messages: decode payloads, split valid records from rejects.

A message is valid when its payload is one JSON object whose ``id`` decodes
to a non-null value. Everything else is quarantined with a reason rather than
failing the load: ``malformed`` when the payload is not one JSON object
(null, empty, not UTF-8, truncated, an array, trailing bytes), ``no_id`` when
it is an object without a usable ``id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.functions.codec import json_decode, parsed_payload, payload_is_object
from newswire.functions.columns import with_computed
from newswire.spec import RECORD_FIELDS

ENVELOPE_ID = ("topic", "partition", "offset")
MALFORMED, NO_ID = "malformed", "no_id"


def decode_messages(messages: DataFrame, carry: Sequence[str] = ENVELOPE_ID,
                    fields: Sequence[str] = RECORD_FIELDS, key: str = "id") -> DataFrame:
    """``carry`` columns, the decoded fields and ``reject_reason`` (null if valid).

    The payload is parsed once per row, also where a later filter uses a decoded field.
    """
    staged = with_computed(messages.select(*dict.fromkeys((*carry, "value"))), "_parsed", parsed_payload("value", fields))
    record = json_decode("value", fields, F.col("_parsed"))
    reason = F.when(~payload_is_object("value", fields, F.col("_parsed")), F.lit(MALFORMED)).when(
        record[key].isNull(), F.lit(NO_ID)
    )
    return staged.select(*carry, *[record[f].alias(f) for f in fields], reason.alias("reject_reason"))


def valid_records(decoded: DataFrame) -> DataFrame:
    """Decoded messages that can be stored."""
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def reject_bad_messages(messages: DataFrame, carry: Sequence[str] = ENVELOPE_ID) -> DataFrame:
    """Messages the consumer cannot store, with the reason and the raw payload."""
    rejected = decode_messages(messages, carry=(*carry, "value")).where(F.col("reject_reason").isNotNull())
    return rejected.select(*carry, F.col("reject_reason").alias("reason"), "value")
