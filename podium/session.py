"""Session settings the jobs are designed around.

Adaptive execution re-plans joins and partition counts from measured
shuffle sizes: it splits skewed join partitions, coalesces small ones and
turns a join into a broadcast only when a side is measured small. The jobs
use ANSI-safe expressions, so ANSI mode stays on. Enriched timestamps are
written with a zone offset, in the session time zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with :data:`SCALE_CONF`; settings given at submit time win.

    ``shuffle_partitions`` is the initial count adaptive execution coalesces
    from; size it so the largest shuffle gives partitions of a few hundred
    megabytes.
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in SCALE_CONF.items():
        b = b.config(key, value)
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
