"""Topics: Kafka, or a folder of Parquet segments holding Kafka records.

A :class:`Topic` names either a Kafka topic (``bootstrap_servers`` set) or a
folder whose Parquet files hold records in Kafka's shape (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``). The
folder form lets the same jobs run where no broker is reachable and lets a
recorded topic be replayed; its micro-batches are bounded by segment files
(``maxFilesPerTrigger``) instead of offsets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import KAFKA_RECORD_SCHEMA
from podium.sources.tables import stream_glob


#: Segments of a folder topic that one micro-batch reads at most, if not told otherwise.
FILES_PER_TRIGGER = 8


@dataclass(frozen=True)
class Topic:
    """A topic to read or write.

    ``bootstrap_servers`` and ``kafka_options`` (``kafka.security.protocol``,
    ``kafka.sasl.*`` ...) select a Kafka broker; otherwise ``path`` is the
    folder (or a one-file table) of Parquet segments.
    """

    name: str
    bootstrap_servers: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)
    path: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def _kafka(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.kafka_options}

    def _segments(self) -> str:
        if self.path is None:
            raise ValueError(f"topic {self.name} has neither a broker nor a path")
        return self.path


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every record of the topic, from the earliest offset, as a batch."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**topic._kafka())
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    return spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(topic._segments())


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    max_per_trigger: int | None = 20,
    files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic as a stream from its earliest offset.

    Kafka admits at most ``max_per_trigger`` records per micro-batch; a
    segment folder has no offsets to count and admits ``files_per_trigger``
    files (:data:`FILES_PER_TRIGGER` by default) instead; segments written with ``records_per_segment`` bound the
    records in each.
    """
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .options(**topic._kafka())
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions is not None:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    path = topic._segments()
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", str(files_per_trigger or FILES_PER_TRIGGER))
    if path.rstrip("/").endswith(".parquet"):
        path = stream_glob(path)
    return reader.parquet(path)


def write_topic(df: DataFrame, topic: Topic, partitions: int | None = None, records_per_segment: int | None = None) -> None:
    """Append the ``key`` and ``value`` columns of ``df`` to the topic.

    A broker assigns partitions and offsets itself. Records appended to a
    segment folder have neither; they carry the time of the write. Segments
    hold at most ``records_per_segment`` records each.
    """
    records = df.select("key", "value")
    if topic.is_kafka:
        records.write.format("kafka").options(**topic._kafka()).option("topic", topic.name).save()
        return
    if partitions is not None:
        records = records.repartition(partitions)
    out = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.current_timestamp().alias("timestamp"),
    )
    writer = out.write.mode("append")
    if records_per_segment is not None:
        writer = writer.option("maxRecordsPerFile", str(records_per_segment))
    writer.parquet(topic._segments())
