"""Two sinks whose readers always see the same micro-batches.

A micro-batch is written to the enriched topic, then to the enriched table, and
last a commit record names it. Each attempt at a micro-batch has its own key, which
its topic records and table rows carry. Readers of both sinks take only what a
commit record names, so an attempt that failed half-way shows in neither sink, and
a micro-batch done again shows once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import spec
from podium.functions.messages import encode_json
from podium.operators.messages import decode_enriched
from podium.sources.lake import read_if_present
from podium.sources.topic import Topic, read_topic, write_topic
from podium.streaming.enrichment import TableSink

COMMIT_SCHEMA = "batch_id bigint, key string"


class AtomicFanOut:
    """``foreachBatch`` callback that writes a micro-batch to both sinks and then commits it.

    ``commits`` is a shared folder for the commit records, one per micro-batch.
    ``on_progress(batch_id, step)`` is called after each step: ``topic``,
    ``table`` and ``commit``. Columns beyond those of the averages go to both sinks too.
    """

    def __init__(self, topic: Topic, table: TableSink, commits: str, on_progress: Callable[[int, str], None] | None = None):
        self.topic, self.table, self.commits = topic, table, commits
        self.on_progress = on_progress or (lambda batch_id, step: None)
        self._done: int | None = None

    def _last_committed(self, spark: SparkSession) -> int:
        """The newest committed micro-batch, read once. A restart repeats one micro-batch at most."""
        if self._done is None:
            newest = read_commits(spark, self.commits).agg(F.max("batch_id")).first()[0]
            self._done = -1 if newest is None else newest
        return self._done

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= self._last_committed(spark):
            batch.write.format("noop").mode("overwrite").save()  # The stream's state still needs the computation.
            return
        key = str(uuid.uuid4())
        batch = batch.persist()
        try:
            write_topic(batch.select(F.lit(key).alias("key"), encode_json(*batch.columns).alias("value")), self.topic)
            self.on_progress(batch_id, "topic")
            self.table.append(batch.withColumns({"batch_id": F.lit(batch_id).cast("long"), "key": F.lit(key)}))
            self.on_progress(batch_id, "table")
            record = spark.createDataFrame([(batch_id, key)], COMMIT_SCHEMA).coalesce(1)
            record.write.mode("append").json(self.commits)
            self._done = batch_id
            self.on_progress(batch_id, "commit")
        finally:
            batch.unpersist()


def read_commits(spark: SparkSession, commits: str) -> DataFrame:
    """The committed micro-batches with their keys."""
    return read_if_present(
        lambda: spark.read.schema(COMMIT_SCHEMA).json(commits), lambda: spark.createDataFrame([], COMMIT_SCHEMA)
    )


def visible_table(spark: SparkSession, table: TableSink, commits: str) -> DataFrame:
    """The enriched table as its readers should see it: rows of committed micro-batches."""
    return table.read(spark).join(read_commits(spark, commits).select("key"), "key", "left_semi").drop("key")


def visible_topic(spark: SparkSession, topic: Topic, commits: str) -> DataFrame:
    """The enriched topic's values as its readers should see them: those of committed micro-batches, with ``batch_id``."""
    decoded = decode_enriched(read_topic(spark, topic)).where("decodable").drop("decodable")
    return decoded.join(read_commits(spark, commits), "key").drop("key")


def newest_versions(visible: DataFrame, sink: str) -> DataFrame:
    """Per group its averages in the newest micro-batch, and how many versions and micro-batches the sink shows."""
    newest = F.max_by(F.struct("avg_height", "avg_weight", "batch_id"), "batch_id").alias("newest")
    groups = visible.groupBy(*spec.GROUP_KEYS).agg(newest, F.count(F.lit(1)).alias("versions"), F.count_distinct("batch_id").alias("batches"))
    return groups.select(F.lit(sink).alias("sink"), *spec.GROUP_KEYS, "newest.*", "versions", "batches")
