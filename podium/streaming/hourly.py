"""Messages and medals per hour and sport from the results topic.

The stream only decodes records and appends them to a table, so it holds no
state however many messages it has seen, and no record is too late. Counting
from that table gives each resent message its first copy's hour, whatever
micro-batch each copy came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.messages import RESULT_MESSAGE_SCHEMA, decode_json
from podium.functions.text import decode_utf8
from podium.sources.topic import Topic, stream_topic


def received(records: DataFrame) -> DataFrame:
    """Topic records as rows to count: the message's identity (null without a key), place, hour, sport and medal."""
    fields = decode_json(decode_utf8("value"), RESULT_MESSAGE_SCHEMA)
    seconds = F.unix_seconds("timestamp")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))  # In UTC, whatever the session's time zone.
    same = F.concat_ws(":", F.sha2("key", 256), F.sha2("value", 256))
    return records.select(
        F.when(F.col("key").isNotNull(), same).alias("message"),
        "offset", "partition", hour.alias("hour"),
        fields["sport"].alias("sport"), fields["medal"].alias("medal"),
    )


def record_results(
    spark: SparkSession, source: Topic, path: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = False
) -> StreamingQuery:
    """Start appending the topic's records to the table at ``path``, each exactly once."""
    writer = received(stream_topic(spark, source, files_per_trigger=files_per_trigger)).writeStream
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append").start()


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Messages and medals per hour and sport; of a message sent again, the lowest offset counts."""
    counted = ("hour", "sport", "medal")
    first = rows.where("message IS NOT NULL").groupBy("message").agg(
        F.min_by(F.struct(*counted), F.struct("offset", "partition")).alias("first"))
    every = first.select("first.*").unionByName(rows.where("message IS NULL").select(*counted))
    return every.groupBy("hour", "sport").agg(F.count(F.lit(1)).alias("messages"), F.count("medal").alias("medals"))
