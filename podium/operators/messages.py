"""Decoding and auditing topic records.

Results-topic values are JSON objects of ``country_noc``, ``athlete_id``,
``sport`` and ``medal``; enriched-topic values are JSON objects of a group's
running averages. These operators decode them, quarantine bad records and
profile a topic's partitions, offsets, repeats and late records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium import spec
from podium.functions.messages import (
    ENRICHED_VALUE_SCHEMA,
    RESULT_MESSAGE_SCHEMA,
    decode_json,
    is_json_object,
    is_quoted_uuid,
)
from podium.functions.text import decode_utf8
from podium.operators.prefix import CHUNK, running_before


def decode_results(records: DataFrame) -> DataFrame:
    """Results-topic records as partition, offset, key text and the four fields.

    Bad JSON, empty and null values give null fields; a quoted or missing
    ``athlete_id`` gives null; extra fields are ignored. The fields come out of
    ``inline``, else every later filter and column would parse the value again.
    """
    msg = decode_json(decode_utf8("value"), RESULT_MESSAGE_SCHEMA)
    return records.select("partition", "offset", decode_utf8("key").alias("key"), F.inline(F.array(msg)))


def message_problems(records: DataFrame, fields: Sequence[str] = spec.MESSAGE_FIELDS) -> DataFrame:
    """Results-topic records that are not usable messages, with the first reason.

    Reasons in order: ``null_value`` (null or empty), ``bad_json`` (not one
    complete JSON object in UTF-8), ``no_athlete_id`` (field missing or
    null), ``bad_athlete_id`` (not a JSON number), ``extra_fields``.
    """
    text = decode_utf8("value")
    keys = F.when(is_json_object(text), F.json_object_keys(text))
    id_number = decode_json(text, RESULT_MESSAGE_SCHEMA)["athlete_id"]
    id_present = F.coalesce(F.array_contains(keys, "athlete_id"), F.lit(False)) & F.get_json_object(
        text, "$.athlete_id"
    ).isNotNull()
    extra = F.size(F.array_except(keys, F.array(*[F.lit(f) for f in fields]))) > 0
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("null_value"))
        .when(~F.is_valid_utf8(F.col("value")) | keys.isNull(), F.lit("bad_json"))
        .when(~id_present, F.lit("no_athlete_id"))
        .when(id_number.isNull(), F.lit("bad_athlete_id"))
        .when(extra, F.lit("extra_fields"))
    )
    return records.select("partition", "offset", reason.alias("reason"), text.alias("raw")).where(
        F.col("reason").isNotNull()
    )


def malformed_keys(records: DataFrame) -> DataFrame:
    """Records whose key is null or not a JSON-quoted lower-case UUID."""
    key = decode_utf8("key")
    ok = F.col("key").isNotNull() & (F.length("key") == 38) & is_quoted_uuid(key)
    return records.where(~ok).select("partition", "offset", key.alias("key"))


def repeated_records(records: DataFrame) -> DataFrame:
    """(key, value) byte pairs held by more than one record, nulls equal."""
    return (
        records.groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_distinct("partition").alias("partitions"),
        )
        .where(F.col("copies") > 1)
        .select(
            decode_utf8("key").alias("key"),
            decode_utf8("value").alias("value"),
            "copies",
            "first_offset",
            "last_offset",
            "partitions",
        )
    )


def partition_offsets(*topics: DataFrame) -> DataFrame:
    """Per (topic, partition): record count, offset range, gaps and time range.

    ``gaps`` is the offset range's length minus its distinct offsets.
    """
    records = topics[0].select("topic", "partition", "offset", "timestamp")
    for t in topics[1:]:
        records = records.unionByName(t.select("topic", "partition", "offset", "timestamp"))
    stats = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return stats.select(
        "topic",
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("gaps"),
        "first_time",
        "last_time",
    )


def batch_lags(ranges: DataFrame, records: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per micro-batch, how long its oldest and newest record waited for its averages.

    ``ranges`` has the offsets that each ``batch_id`` read; those of a partition
    don't overlap. They are cut where a chunk of :data:`CHUNK` offsets ends, so that each
    record finds its range as the last one that starts before it in its chunk.
    """
    chunks = F.sequence(F.floor(F.col("first_offset") / CHUNK), F.floor(F.col("last_offset") / CHUNK))
    starts = ranges.withColumn("_chunk", F.explode(chunks)).select(
        "topic", "partition", "_chunk", F.greatest("first_offset", F.col("_chunk") * CHUNK).alias("offset"),
        F.struct("batch_id", "last_offset").alias("_range"), F.lit(None).cast("timestamp").alias("timestamp"))
    read = records.select(
        "topic", "partition", F.floor(F.col("offset") / CHUNK).alias("_chunk"), "offset",
        F.lit(None).cast(starts.schema["_range"].dataType).alias("_range"), "timestamp")
    upto = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset", F.asc_nulls_first("timestamp")).rowsBetween(Window.unboundedPreceding, 0)
    found = starts.unionByName(read).withColumn("_range", F.last("_range", ignorenulls=True).over(upto))
    times = found.where("timestamp IS NOT NULL AND offset <= _range.last_offset").groupBy("_range.batch_id").agg(
        F.count(F.lit(1)).alias("_records"), F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest"))
    emitted = enriched.groupBy("batch_id").agg(F.max("timestamp").alias("emitted"))

    def lag(since: str) -> Column:
        return (F.unix_micros("emitted") - F.unix_micros(since)) / F.lit(1_000_000.0)

    every = ranges.select("batch_id").distinct().join(times, "batch_id", "left").join(emitted, "batch_id", "left")
    return every.select(
        "batch_id", F.coalesce("_records", F.lit(0)).cast("long").alias("records"), "oldest", "newest", "emitted",
        lag("oldest").alias("oldest_lag_seconds"), lag("newest").alias("newest_lag_seconds"))


def late_records(records: DataFrame) -> DataFrame:
    """Records stamped earlier than some lower offset of the same partition.

    The greatest earlier timestamp is a running max in offset order, computed
    in two levels so one topic partition never becomes one window task. A
    copy of a record carries its timestamp, so it never makes its twin late.
    """
    base = records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("_us"), "timestamp")
    ran = running_before(base, ["topic", "partition"], "offset", "_us", "_max_before", "max")
    late = ran.where(F.col("_max_before") > F.col("_us"))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        ((F.col("_max_before") - F.col("_us")) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def decode_enriched(records: DataFrame) -> DataFrame:
    """Enriched-topic records as key text, group, averages and emitted time.

    A value that is not one JSON object gives nulls in all decoded fields.
    """
    text = decode_utf8("value")
    ok = is_json_object(text)
    v = decode_json(text, ENRICHED_VALUE_SCHEMA)

    def field(name: str) -> Column:
        return F.when(ok, v[name])

    return records.select(
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        *[field(c).alias(c) for c in ("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight")],
        field("timestamp").try_cast("timestamp").alias("emitted"),
        F.col("timestamp").alias("record_time"),
        ok.alias("decodable"),
    )


def latest_versions(decoded: DataFrame, keys: Sequence[str] = spec.GROUP_KEYS) -> DataFrame:
    """Per group, the version with the greatest emitted time.

    Ties go to the greatest record time, then partition, then offset.
    Records that do not decode or lack sport, sex or country are ignored.
    """
    usable = decoded.where(
        F.col("decodable") & F.col("sport").isNotNull() & F.col("sex").isNotNull() & F.col("country_noc").isNotNull()
    )
    order = F.struct("emitted", "record_time", "partition", "offset")
    pick = F.max_by(F.struct("avg_height", "avg_weight", "emitted"), order)
    return usable.groupBy(*keys).agg(pick.alias("_v"), F.count(F.lit(1)).alias("versions")).select(
        *keys, "_v.avg_height", "_v.avg_weight", "_v.emitted", "versions"
    )


def group_history(enriched: DataFrame) -> DataFrame:
    """The versions of each group's averages with the time each was valid.

    ``enriched`` is the appended table. Of a group's rows of one time, that of the
    highest micro-batch counts, then the greatest averages. A version lasts until
    the averages change; ``valid_to`` is null for the newest.
    """
    groups, pair = list(spec.GROUP_KEYS), F.struct("avg_height", "avg_weight")
    at = enriched.groupBy(*groups, "timestamp").agg(F.max(F.struct("batch_id", "avg_height", "avg_weight")).alias("row"))
    rows = at.select(*groups, F.col("timestamp").alias("valid_from"), "row.avg_height", "row.avg_weight")
    in_time = Window.partitionBy(*groups).orderBy("valid_from")
    changed = rows.withColumn("_before", F.lag(pair).over(in_time)).where(~pair.eqNullSafe(F.col("_before")))
    return changed.select(*groups, "avg_height", "avg_weight", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def replayed_versions(decoded: DataFrame) -> DataFrame:
    """Group versions received more than once with identical averages."""
    cols = [*spec.GROUP_KEYS, "avg_height", "avg_weight"]
    return (
        decoded.where("decodable")
        .groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("key").alias("keys"),
            F.min("emitted").alias("first_emitted"),
            F.max("emitted").alias("last_emitted"),
        )
        .where(F.col("copies") > 1)
    )


def batch_updates(decoded: DataFrame) -> DataFrame:
    """Per micro-batch key: updates, distinct groups, undecodable records and
    emitted range. Null keys form one row.

    Counted in two aggregates (per key and group, then per key) so no
    distinct-count expansion is needed.
    """
    per_group = decoded.groupBy("key", "decodable", *spec.GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("emitted").alias("_first"),
        F.max("emitted").alias("_last"),
    )
    return per_group.groupBy("key").agg(
        F.sum("_n").alias("updates"),
        F.count_if(F.col("decodable")).alias("groups"),
        F.coalesce(F.sum(F.when(~F.col("decodable"), F.col("_n"))), F.lit(0)).cast("long").alias("undecodable"),
        F.min("_first").alias("first_emitted"),
        F.max("_last").alias("last_emitted"),
    )
