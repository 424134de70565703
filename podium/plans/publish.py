"""Publishing a table onto the results topic, one JSON message per row.

Messages are built and sent by the executors: nothing is collected to the
driver, and a failed send fails the job instead of being swallowed. Each
value holds the projected fields with nulls written out and ``athlete_id``
as a JSON integer; each key is a JSON-quoted random UUID. Publishing again
sends every row again; :func:`publish_changes` sends only what differs between
two versions of a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import spec
from podium.functions.messages import decode_json, encode_json_with_nulls, row_key
from podium.functions.text import decode_utf8
from podium.sources.topic import Topic, write_topic

# Schema published results messages decode back with: ids are integers.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("country_noc", T.StringType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("sport", T.StringType()),
        T.StructField("medal", T.StringType()),
    ]
)


def result_messages(df: DataFrame, fields: Sequence[str] = spec.MESSAGE_FIELDS) -> DataFrame:
    """``key`` and ``value`` of one message per row of ``df``."""
    cols = [F.col(f).cast("long").alias(f) if f == "athlete_id" else F.col(f) for f in fields]
    return df.select(row_key().alias("key"), encode_json_with_nulls(*cols).alias("value"))


def publish_table(
    df: DataFrame,
    topic: Topic,
    fields: Sequence[str] = spec.MESSAGE_FIELDS,
    partitions: int | None = None,
    records_per_segment: int | None = None,
) -> None:
    """Send every row of ``df`` to ``topic`` as one message."""
    write_topic(result_messages(df, fields), topic, partitions=partitions, records_per_segment=records_per_segment)


def decode_published(records: DataFrame) -> DataFrame:
    """Published records read back: key text and the four decoded fields."""
    msg = decode_json(decode_utf8("value"), PUBLISHED_SCHEMA)
    return records.select(
        decode_utf8("key").alias("key"),
        *[msg[f].alias(f) for f in spec.MESSAGE_FIELDS],
    )


#: Parts in which two versions of a table are compared.
CHANGE_PARTS = 1024


def row_changes(old: DataFrame, new: DataFrame, fields: Sequence[str] = spec.MESSAGE_FIELDS, parts: int = CHANGE_PARTS) -> DataFrame:
    """The distinct rows of ``fields`` whose number differs, with ``copies``: the new number less the old one.

    Rows fall into ``parts`` by their hash, and each part gets a checksum of its
    rows and their number in either version. Only rows of parts whose checksums
    differ are counted one by one, so an unchanged table is read but hardly shuffled.
    Nulls are equal to each other; order and other columns don't matter.
    """

    def hashed(df: DataFrame) -> DataFrame:
        # A null leaves a hash as it is, so where the nulls are is hashed too.
        row = F.xxhash64(*fields, *(F.col(f).isNull() for f in fields))
        return df.select(*fields, row.alias("_hash"), F.pmod(row, F.lit(parts)).alias("_part"))

    def checksums(df: DataFrame, name: str) -> DataFrame:
        sums = F.struct(F.count(F.lit(1)), F.sum(F.col("_hash").cast("decimal(20,0)")))
        return df.groupBy("_part").agg(sums.alias(name))

    old, new = hashed(old), hashed(new)
    compared = checksums(old, "_old").join(checksums(new, "_new"), "_part", "full_outer")
    changed = F.broadcast(compared.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_part"))
    signed = [df.join(changed, "_part", "left_semi").select(*fields, F.lit(sign).alias("_sign")) for df, sign in ((old, -1), (new, 1))]
    counted = signed[0].unionByName(signed[1]).groupBy(*fields).agg(F.sum("_sign").cast("long").alias("copies"))
    return counted.where("copies <> 0")


def publish_changes(old: DataFrame, new: DataFrame, topic: Topic, fields: Sequence[str] = spec.MESSAGE_FIELDS) -> None:
    """Send one message for each row of :func:`row_changes`, to a topic of its own.

    Adding each message's ``copies`` to the old version's numbers gives the new ones.
    """
    write_topic(result_messages(row_changes(old, new, fields), [*fields, "copies"]), topic)


def decode_changes(records: DataFrame) -> DataFrame:
    """Change messages read back."""
    schema = T.StructType([*PUBLISHED_SCHEMA.fields, T.StructField("copies", T.LongType())])
    return records.select(decode_json(decode_utf8("value"), schema).alias("change")).select("change.*")
