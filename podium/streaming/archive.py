"""Archiving a topic by day, so that it can be replayed after its records have expired.

Each micro-batch writes its records, unchanged, under ``records/day=.../write=...``
and then commits them with a small file that names what it wrote. Readers take only
committed writes, so an attempt that failed half-way doesn't show, and a micro-batch done
again is archived once. They can read at any time.

Small writes of a day are merged as they gather: ``MERGED`` of them become one, ``MERGED``
of those become one again, and so on. A record is therefore rewritten a few times at most, and
a day has few files however many micro-batches brought its records. A merge is
committed like a micro-batch. Superseded files stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podium.functions.messages import KAFKA_RECORD_SCHEMA
from podium.sources.lake import read_if_present
from podium.sources.topic import Topic, stream_topic

#: Writes of a day that are merged into one.
MERGED = 8
#: The folder value of records without a timestamp.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
COMMIT_SCHEMA = "batch_id bigint, day string, write string, level int, live boolean"


class Write(NamedTuple):
    """Records of one day written together; ``level`` counts the merges behind them."""

    day: str
    write: str
    level: int


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


class TopicArchive:
    """A topic's records under ``root``, one folder for each day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        """Every committed write, and every one that a merge replaced (``live`` is false)."""
        return read_if_present(
            lambda: self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits"),
            lambda: self.spark.createDataFrame([], COMMIT_SCHEMA),
        )

    def writes(self, since: str | None = None, until: str | None = None) -> list[Write]:
        """The writes that readers see now, of all days or of those from ``since`` to ``until`` (ISO dates)."""
        found = self.commits().groupBy("day", "write", "level").agg(F.bool_and("live").alias("live")).where("live").drop("live")
        if since is not None:
            found = found.where(F.col("day") >= since)
        if until is not None:
            found = found.where(F.col("day") <= until)
        return sorted(Write(*r) for r in found.collect())

    def read(self, since: str | None = None, until: str | None = None) -> DataFrame:
        """The archived records with their ``day``."""
        return self.read_writes(self.writes(since, until))

    def read_writes(self, writes: Iterable[Write]) -> DataFrame:
        """The records of the given writes with their ``day``."""
        schema = T.StructType([*KAFKA_RECORD_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("write", T.StringType())])
        paths = [f"{self.root}/records/{_folder(w)}" for w in writes]
        if not paths:
            return self.spark.createDataFrame([], schema).select("day", *KAFKA_RECORD_SCHEMA.names)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/records")
        return reader.parquet(*paths).select("day", *KAFKA_RECORD_SCHEMA.names)

    def as_topic(self, name: str, since: str | None = None, until: str | None = None) -> Topic:
        """The archive as it is now, to be streamed or read like the topic itself."""
        folders = ",".join(_folder(w) for w in self.writes(since, until))
        if not folders:
            raise FileNotFoundError(f"no archived records under {self.root}")
        return Topic(name, path=f"{self.root}/records/{{{folders}}}")

    def append(self, records: DataFrame, level: int = 0) -> list[Write]:
        """Write records with their ``day``; they stay invisible until committed.

        A day's records go to one file, or to several if they are many.
        """
        write, seen = uuid.uuid4().hex, Observation()
        days = F.collect_set(F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY))).alias("days")
        rows = records.withColumn("write", F.lit(write)).hint("rebalance", "day").observe(seen, days)
        rows.write.mode("append").partitionBy("day", "write").parquet(f"{self.root}/records")
        return [Write(day, write, level) for day in sorted(seen.get["days"])]

    def commit(self, added: list[Write], replaced: Iterable[Write] = (), batch_id: int | None = None) -> None:
        """Show ``added`` to readers and hide ``replaced``, at once."""
        rows = [(batch_id, *w, True) for w in added] + [(batch_id, *w, False) for w in replaced]
        if rows:
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/commits")

    def merge(self, writes: list[Write], least: int = 2) -> list[Write]:
        """Merge each day's writes where one level has ``least`` or more; returns all writes after that.

        With ``least`` 2, as after the last micro-batch of a bounded run, all of a day's writes become one.
        """
        levels = defaultdict(list)
        for w in writes:
            levels[w.day, w.level if least > 2 else 0].append(w)
        due = [same for same in levels.values() if len(same) >= least]
        for level in sorted({max(w.level for w in same) for same in due}):
            old = [w for same in due if max(w.level for w in same) == level for w in same]
            new = self.append(self.read_writes(old), level + 1)
            self.commit(new, old)
            writes = sorted({*writes, *new} - {*old})
        return writes


def _folder(w: Write) -> str:
    return f"day={w.day}/write={w.write}"


class ArchiveSink:
    """``foreachBatch`` callback that archives each micro-batch once.

    ``on_progress(batch_id, step)`` is called after each step: ``records``, ``commit`` and ``merge``.
    """

    def __init__(self, archive: TopicArchive, on_progress: Callable[[int, str], None] | None = None):
        self.archive = archive
        self.on_progress = on_progress or (lambda batch_id, step: None)
        self._writes = archive.writes()
        newest = archive.commits().agg(F.max("batch_id")).first()[0]
        self._done = -1 if newest is None else newest

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._done:
            return
        added = self.archive.append(batch.select(utc_day("timestamp").alias("day"), *KAFKA_RECORD_SCHEMA.names))
        self.on_progress(batch_id, "records")
        self.archive.commit(added, batch_id=batch_id)
        self._done = batch_id
        self._writes += added
        self.on_progress(batch_id, "commit")
        self._writes = self.archive.merge(self._writes, MERGED)
        self.on_progress(batch_id, "merge")


def run_archive(
    archive: TopicArchive,
    source: Topic,
    max_per_trigger: int | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = False,
    on_progress: Callable[[int, str], None] | None = None,
) -> StreamingQuery:
    """Start archiving ``source`` from its earliest record, or from where an earlier run stopped.

    The stream's checkpoint is part of the archive, as the numbers of its micro-batches
    tell which of them are archived.
    """
    records = stream_topic(archive.spark, source, max_per_trigger=max_per_trigger, files_per_trigger=files_per_trigger)
    writer = records.writeStream.foreachBatch(ArchiveSink(archive, on_progress)).option("checkpointLocation", f"{archive.root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
