"""Running medians of height and weight per group of the results stream.

One mistyped measure moves a mean, but hardly a median. A median needs all values,
so each group's state is a summary of them whose size doesn't grow with their number.
The same function gives medians of a finished table and of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium import spec
from podium.functions.numbers import id_key, lenient_double
from podium.operators.measures import filter_required
from podium.operators.messages import decode_results
from podium.sources.topic import Topic, stream_topic
from podium.streaming.enrichment import REQUIRED_KEYS, TableSink, valid_bio

#: A median's rank is off by at most one part in so many of a group's values.
ACCURACY = 1000


def running_medians(decoded: DataFrame, bio: DataFrame) -> DataFrame:
    """Medians and numbers of heights and weights per group, over messages joined to valid bios.

    At most 50.1 % of a group's values are lower than its median, and at most 50.1 % higher.
    """
    valid = valid_bio(bio)
    dim = valid.select(id_key(valid, "athlete_id").alias("_id"), "sex", "country_noc", *(lenient_double(m).alias(m) for m in spec.MEASURES))
    messages = decoded.select(id_key(decoded, "athlete_id").alias("_id"), "sport", "medal")
    joined = filter_required(messages.join(dim, "_id"), REQUIRED_KEYS)
    counts = [F.count(m).alias(f"{m}s") for m in spec.MEASURES]
    medians = [F.percentile_approx(m, 0.5, ACCURACY).alias(f"median_{m}") for m in spec.MEASURES]
    return joined.groupBy(*spec.GROUP_KEYS).agg(*counts, *medians)


def run_medians(
    spark: SparkSession, source: Topic, bio: DataFrame, table: TableSink, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = False
) -> StreamingQuery:
    """Start the stream; each micro-batch appends the groups it changed to ``table``, with its id."""

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))

    medians = running_medians(decode_results(stream_topic(spark, source, files_per_trigger=files_per_trigger)), bio)
    writer = medians.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_medians(table: DataFrame) -> DataFrame:
    """Each group's row of the newest micro-batch. One done again repeats its rows, which changes nothing."""
    columns = [c for c in table.columns if c not in (*spec.GROUP_KEYS, "batch_id")]
    newest = table.groupBy(*spec.GROUP_KEYS).agg(F.max_by(F.struct(*columns), "batch_id").alias("newest"))
    return newest.select(*spec.GROUP_KEYS, "newest.*")
