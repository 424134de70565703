"""Column expressions shared by the batch and streaming jobs."""

from podium.functions.messages import (
    ENRICHED_VALUE_SCHEMA,
    KAFKA_RECORD_SCHEMA,
    RESULT_MESSAGE_SCHEMA,
    batch_key,
    decode_json,
    encode_json,
    encode_json_with_nulls,
    is_quoted_uuid,
    row_key,
    stamp_time,
)
from podium.functions.numbers import is_plain_decimal, lenient_double, lenient_int
from podium.functions.text import NULL_TEXT, code_points, decode_utf8, scrub_text

__all__ = [
    "ENRICHED_VALUE_SCHEMA",
    "KAFKA_RECORD_SCHEMA",
    "NULL_TEXT",
    "RESULT_MESSAGE_SCHEMA",
    "batch_key",
    "code_points",
    "decode_json",
    "decode_utf8",
    "encode_json",
    "encode_json_with_nulls",
    "is_plain_decimal",
    "is_quoted_uuid",
    "lenient_double",
    "lenient_int",
    "row_key",
    "scrub_text",
    "stamp_time",
]
