"""The streaming path: results messages enriched with bios into running means.

Each results message is decoded with the fixed four-field schema and joined,
by numerically equal ``athlete_id``, to every *valid* bio row: one whose
height and weight both pass the lenient integer test. Rows with a null
sport, sex or country are dropped (a null medal is a group of its own), and
the stream keeps, per sport, medal, sex and country, the all-time mean of
the matched bios' height and weight. Every micro-batch emits the groups it
changed, with cumulative values, to two sinks: the enriched topic (JSON
without null fields, one key per micro-batch) and the enriched table
(appended, with the micro-batch id).

Scale notes:

* The bio side is summarised per (athlete_id, sex, country) into measure
  sums and counts before the join, so repeated bio rows never multiply
  message rows and the state holds sums and counts per group only.
* The dimension is a static DataFrame, re-read by every micro-batch so bio
  updates are picked up; ``cache_dimension`` freezes its summary instead,
  cached and hash-partitioned on the join key, so micro-batches shuffle only
  their own messages.
* A run that drains a long topic reads larger micro-batches the larger the bio
  table is (:func:`segments_per_batch`).
* The aggregation state lives in the checkpoint, which also fixes the
  number of state partitions across restarts.
* Delivery is at least once: a micro-batch redone after a failure between
  the sinks is written again with the same batch id, key and values.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from podium import spec
from podium.functions.messages import batch_key, batch_key_column, encode_json, stamp_time
from podium.functions.numbers import id_key
from podium.operators.aggregates import mean_of, measure_sums
from podium.operators.measures import filter_numeric, filter_required
from podium.operators.messages import decode_enriched, decode_results
from podium.operators.profiling import filter_counts
from podium.sources.jdbc import JdbcConnection, append_jdbc
from podium.sources.topic import FILES_PER_TRIGGER, Topic, read_topic, stream_topic, write_topic

log = logging.getLogger(__name__)

REQUIRED_KEYS = ("sport", "sex", "country_noc")


@dataclass(frozen=True)
class TableSink:
    """An append-only table: a database table over JDBC, or a Parquet folder."""

    table: str
    jdbc: JdbcConnection | None = None
    path: str | None = None

    def append(self, df: DataFrame) -> None:
        if self.jdbc is not None:
            append_jdbc(df, self.jdbc, self.table)
        else:
            df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc is not None:
            return spark.read.format("jdbc").options(dbtable=self.table, **self.jdbc.reader_options()).load()
        return spark.read.parquet(self.path)


def valid_bio(bio: DataFrame) -> DataFrame:
    """Bio rows whose height and weight both pass the lenient integer test."""
    return filter_numeric(bio, spec.MEASURES)


def dimension_counts(bio: DataFrame) -> DataFrame:
    """One row: bio rows in total and rows passing the measure test."""
    return filter_counts(bio, spec.MEASURES)


def enrich_messages(decoded: DataFrame, bio: DataFrame) -> DataFrame:
    """Each decoded message with the fields of every matching valid bio row.

    Left join on ``athlete_id`` compared as numbers; a message matching no
    valid bio keeps one row with null bio fields. The message's own country
    is dropped in favour of the bio's.
    """
    valid = valid_bio(bio)
    dim = valid.select(id_key(valid, "athlete_id").alias("_id"), "sex", "country_noc", "height", "weight")
    messages = decoded.drop("country_noc").withColumn("_id", id_key(decoded, "athlete_id"))
    joined = messages.join(dim, "_id", "left")
    return joined.select("partition", "offset", "sport", "medal", "sex", "country_noc", "height", "weight")


def bio_sums(bio: DataFrame, partitions: int | None = None) -> DataFrame:
    """Valid bios summarised per numeric id key, sex and country: measure sums and counts.

    With ``partitions`` the bios are dealt by id first, so that a join by id needs no other shuffle.
    """
    valid = valid_bio(bio)
    dim = valid.select(id_key(valid, "athlete_id").alias("_id"), "sex", "country_noc", *spec.MEASURES)
    if partitions is not None:
        dim = dim.repartition(partitions, "_id")
    return measure_sums(dim, ["_id", "sex", "country_noc"], spec.MEASURES)


def cached_bio_sums(bio: DataFrame, partitions: int | None = None) -> DataFrame:
    """:func:`bio_sums` computed once, hash-partitioned on ``athlete_id`` and cached.

    A stream joining this frozen summary shuffles only each micro-batch's
    messages: the cached side already has the join's partitioning.
    """
    spark = bio.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return bio_sums(bio).repartition(n, "_id").cache()


def running_means(decoded: DataFrame, bio: DataFrame, at=None, dim_sums: DataFrame | None = None) -> DataFrame:
    """Mean height and weight per group over messages joined to valid bios.

    Works on a stream (all-time running means) and on a batch (the final
    means of a drained stream). Unmatched messages cannot form a group,
    since their sex and country are null, so the join is an inner join.
    ``dim_sums`` replaces the per-batch summary of ``bio`` with a frozen one.
    """
    messages = decoded.select(id_key(decoded, "athlete_id").alias("_id"), "sport", "medal")
    n = None
    if decoded.isStreaming:
        # The join keeps the session's partitions, however few the state has (start_with_small_state).
        n = int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Else each micro-batch may send its messages or all bios to the driver to broadcast them.
        messages = messages.repartition(n, "_id").hint("merge")
    joined = messages.join(dim_sums if dim_sums is not None else bio_sums(bio, n), "_id", "inner")
    kept = filter_required(joined, REQUIRED_KEYS)
    totals = []
    for m in spec.MEASURES:
        totals += [F.sum(f"_sum_{m}").alias(f"_sum_{m}"), F.sum(f"_cnt_{m}").alias(f"_cnt_{m}")]
    grouped = kept.groupBy(*spec.GROUP_KEYS).agg(*totals)
    return grouped.select(
        *spec.GROUP_KEYS,
        *[mean_of(F.col(f"_sum_{m}"), F.col(f"_cnt_{m}")).alias(f"avg_{m}") for m in spec.MEASURES],
        stamp_time(at).alias("timestamp"),
    )


def segments_per_batch(spark: SparkSession, source: Topic, bio: DataFrame) -> int:
    """Segments of a folder topic that one micro-batch should read when the whole topic is to be drained.

    Every micro-batch reads all of ``bio`` again, so it gets about as many messages as
    that has rows. The work then grows with both tables, not with their product.
    """
    records = read_topic(spark, source)
    per_segment = records.count() / max(1, len(records.inputFiles()))
    return max(FILES_PER_TRIGGER, math.ceil(bio.count() / max(1, per_segment)))


def start_with_small_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream of running means with at most one state partition per core.

    The state has a row per group, however many messages are read, but every micro-batch
    writes files for each of its partitions. A checkpoint keeps the number it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()  # The stream takes its own copy of the settings.
    finally:
        spark.conf.set(setting, before)


def enriched_records(batch: DataFrame, key: str) -> DataFrame:
    """A micro-batch's updates as enriched-topic records: one key, JSON values."""
    return batch.select(F.lit(key).alias("key"), encode_json(*spec.AVERAGE_COLUMNS).alias("value"))


class FanOut:
    """``foreachBatch`` callback writing each micro-batch to a topic, then a table.

    The batch is persisted so the two writes share one computation. ``on_progress(batch_id, step)`` is called after each
    step (``topic`` and ``table``) for monitoring.
    """

    def __init__(
        self,
        topic: Topic,
        table: TableSink,
        stream_id: str,
        key_fn: Callable[[str, int], str] = batch_key,
        on_progress: Callable[[int, str], None] | None = None,
    ):
        self.topic = topic
        self.table = table
        self.stream_id = stream_id
        self.key_fn = key_fn
        self.on_progress = on_progress

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = enriched_records(batch, self.key_fn(self.stream_id, batch_id))
            write_topic(records, self.topic)
            self._progress(batch_id, "topic")
            self.table.append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
            self._progress(batch_id, "table")
        finally:
            batch.unpersist()

    def _progress(self, batch_id: int, step: str) -> None:
        if self.on_progress is not None:
            self.on_progress(batch_id, step)


def run_enrichment(
    spark: SparkSession,
    source: Topic,
    bio: DataFrame,
    topic_sink: Topic,
    table_sink: TableSink,
    checkpoint: str,
    max_per_trigger: int | None = 20,
    files_per_trigger: int | None = None,
    available_now: bool = False,
    cache_dimension: bool = False,
    key_fn: Callable[[str, int], str] = batch_key,
    on_progress: Callable[[int, str], None] | None = None,
    query_name: str | None = None,
    report_dimension: bool = False,
    dim_sums: DataFrame | None = None,
) -> StreamingQuery:
    """Start the enrichment stream; returns the running query.

    ``available_now`` drains what the source holds and stops (a bounded run);
    otherwise the stream runs until stopped. The checkpoint keeps offsets and
    state, so a restart neither replays nor recounts read messages.
    ``report_dimension`` prints the bio row count before and after the
    measure test at start (one aggregate over the dimension). ``dim_sums`` is a
    summary from :func:`cached_bio_sums` that several starts share; the caller drops it.
    """
    if dim_sums is None and cache_dimension:
        dim_sums = cached_bio_sums(bio)
    if report_dimension:
        counts = dimension_counts(bio).first()
        print(f"bio rows: {counts['total']}, passing the measure test: {counts['valid']}")
    records = stream_topic(spark, source, max_per_trigger=max_per_trigger, files_per_trigger=files_per_trigger)
    means = running_means(decode_results(records), bio, dim_sums=dim_sums)
    fan_out = FanOut(topic_sink, table_sink, stream_id=checkpoint, key_fn=key_fn, on_progress=on_progress)
    writer = means.writeStream.outputMode("update").foreachBatch(fan_out).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_small_state(spark, writer)


def final_versions(table: DataFrame) -> DataFrame:
    """Per group, the enriched-table row of the highest micro-batch id.

    Rows a redone micro-batch wrote twice share that id and values.
    """
    cols = ["avg_height", "avg_weight", "timestamp", "batch_id"]
    pick = F.max_by(F.struct(*cols), F.col("batch_id"))
    return table.groupBy(*spec.GROUP_KEYS).agg(pick.alias("_v")).select(
        *spec.GROUP_KEYS, *[F.col(f"_v.{c}").alias(c) for c in cols]
    )


def compare_sinks(topic_records: DataFrame, table_rows: DataFrame, stream_id: str) -> DataFrame:
    """Pair the enriched topic with the enriched table, version by version.

    The fan-out writes the topic, then the table, and is not atomic; this
    lists every (micro-batch, group) with what each sink holds. A table row's
    topic key is derived from its batch id (the default batch keys), computed
    by Spark row by row. Each side is counted per (key, group) before one
    full outer join; a null medal matches a null medal.

    ``status``: ``same`` (both sinks, equal averages), ``differ``,
    ``topic_only`` or ``table_only``.
    """
    groups = list(spec.GROUP_KEYS)
    topic = (
        decode_enriched(topic_records)
        .where("decodable")
        .groupBy("key", *groups)
        .agg(
            F.count(F.lit(1)).alias("topic_copies"),
            F.max("avg_height").alias("topic_height"),
            F.max("avg_weight").alias("topic_weight"),
        )
    )
    table = (
        table_rows.withColumn("key", batch_key_column(stream_id, "batch_id"))
        .groupBy("key", "batch_id", *groups)
        .agg(
            F.count(F.lit(1)).alias("table_copies"),
            F.max("avg_height").alias("table_height"),
            F.max("avg_weight").alias("table_weight"),
        )
    )
    t, b = topic.alias("t"), table.alias("b")
    cond = F.col("t.key") == F.col("b.key")
    for g in groups:
        cond = cond & F.col(f"t.{g}").eqNullSafe(F.col(f"b.{g}"))
    joined = t.join(b, cond, "full_outer")
    in_topic = F.col("t.key").isNotNull()
    in_table = F.col("b.key").isNotNull()
    equal = F.col("t.topic_height").eqNullSafe(F.col("b.table_height")) & F.col("t.topic_weight").eqNullSafe(
        F.col("b.table_weight")
    )
    status = (
        F.when(in_topic & in_table & equal, "same")
        .when(in_topic & in_table, "differ")
        .when(in_topic, "topic_only")
        .otherwise("table_only")
    )
    return joined.select(
        F.coalesce("t.key", "b.key").alias("key"),
        F.col("b.batch_id").alias("batch_id"),
        *[F.when(in_topic, F.col(f"t.{g}")).otherwise(F.col(f"b.{g}")).alias(g) for g in groups],
        "topic_height", "topic_weight", "table_height", "table_weight",
        F.coalesce("topic_copies", F.lit(0)).alias("topic_copies"),
        F.coalesce("table_copies", F.lit(0)).alias("table_copies"),
        status.alias("status"),
    )

