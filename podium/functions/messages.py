"""JSON encodings and record keys of the two topics.

The results topic carries one JSON object per result row with null fields
written out and a JSON-quoted random UUID as key. The enriched topic carries
one JSON object per group update with null fields left out, keyed by one bare
UUID per micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed schema results messages are decoded with. ``athlete_id`` is a
# double, so ``4456`` and ``4456.0`` both decode and a quoted id gives null.
RESULT_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("country_noc", T.StringType()),
        T.StructField("athlete_id", T.DoubleType()),
        T.StructField("sport", T.StringType()),
        T.StructField("medal", T.StringType()),
    ]
)

# Fields of an enriched-topic value, in the order they are written.
ENRICHED_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("sport", T.StringType()),
        T.StructField("medal", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("country_noc", T.StringType()),
        T.StructField("avg_height", T.DoubleType()),
        T.StructField("avg_weight", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Kafka's record shape, shared by the real topics and their file stand-ins.
KAFKA_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A lower-case version-agnostic UUID in 8-4-4-4-12 hex groups.
UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
# A key as the results publisher writes it: the UUID as a JSON string.
QUOTED_UUID_PATTERN = '^"' + UUID_PATTERN + '"$'

# Enriched timestamps are ISO-8601 with milliseconds and a zone offset.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


# Standard JSON only: no single quotes, no NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_json(col: Column | str, schema: T.StructType) -> Column:
    """Parse a text that is one JSON object against a fixed schema, never failing.

    Any other text (cut off, followed by more, in single quotes) gives a struct
    of nulls, empty text or null gives null; names are case-sensitive and extra
    fields are ignored. A number field takes only JSON numbers, so not ``"NaN"``.
    """
    malformed = F.when(F.trim(_col(col)) != "", F.lit("{"))
    return F.from_json(F.when(is_json_object(col), _col(col)).otherwise(malformed), schema, STRICT_JSON)


def is_json_object(col: Column | str) -> Column:
    """True when the text is exactly one JSON object; null gives false.

    Spark's parser stops after the first value and ignores what follows. Put
    into an array before a marker, the text must end where the marker begins.
    Of the objects only the marker's field is read, which copies no text.
    """
    marker = "end of text"
    items = F.from_json(F.concat(F.lit("["), _col(col), F.lit(f',{{"{marker}":"{marker}"}}]')), f"array<struct<`{marker}`:string>>", STRICT_JSON)
    rest = F.slice(items, 2, 2)  # One expression, so that the text is parsed once.
    return F.coalesce((rest == F.array(F.struct(F.lit(marker).alias(marker)))) & F.ltrim(_col(col)).startswith("{"), F.lit(False))


def encode_json(*cols: Column | str) -> Column:
    """One JSON object of the given columns with null fields left out."""
    return F.to_json(F.struct(*cols), {"timestampFormat": ISO_MILLIS_FORMAT})


def encode_json_with_nulls(*cols: Column | str) -> Column:
    """One JSON object of the given columns with null fields written as null."""
    return F.to_json(
        F.struct(*cols),
        {"ignoreNullFields": "false", "timestampFormat": ISO_MILLIS_FORMAT},
    )


def row_key() -> Column:
    """A random version-4 UUID per row, JSON-quoted (38 characters).

    Spark's ``uuid()`` draws from a seed fixed at planning time and the
    partition index, so a retried task produces the same keys.
    """
    return F.concat(F.lit('"'), F.uuid(), F.lit('"'))


def is_quoted_uuid(col: Column | str) -> Column:
    """True when the text is a JSON-quoted lower-case UUID; null gives false."""
    return F.coalesce(_col(col).rlike(QUOTED_UUID_PATTERN), F.lit(False))


# Namespace for keys derived from a stream's identity and micro-batch id.
_BATCH_KEY_NAMESPACE = uuid.UUID("6f1c0b8e-2d4a-4c55-9d8e-3b7f4a1e9c20")


def batch_key(stream_id: str, batch_id: int) -> str:
    """One bare UUID for all records of a micro-batch.

    Derived from the stream's identity and the batch id, so a micro-batch
    redone after a failure carries the same key as its first attempt.
    """
    return str(uuid.uuid5(_BATCH_KEY_NAMESPACE, f"{stream_id}:{batch_id}"))


def batch_key_column(stream_id: str, batch_id: Column | str) -> Column:
    """:func:`batch_key` computed by Spark for a column of batch ids.

    A name-based UUID is the first 16 bytes of the SHA-1 of the namespace
    and the name, with the version nibble set to 5 and the variant bits to
    ``10``; computing it per row keeps the batch-to-key map off the driver.
    """
    name = F.concat(F.lit(f"{stream_id}:"), _col(batch_id).cast("string"))
    digest = F.sha1(F.concat(F.unhex(F.lit(_BATCH_KEY_NAMESPACE.hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.hex(F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-5"),
        F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )


def stamp_time(at=None) -> Column:
    """Processing time: the query's current timestamp, or a fixed instant."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")
