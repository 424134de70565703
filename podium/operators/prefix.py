"""Running totals over very long ordered groups, without one-task windows.

A window partitioned by a file or a topic partition and ordered by position
puts the whole group into one task. When the group can be as large as the
data (one topic partition, one landing file), the running value is computed
in two levels instead: a window inside fixed-size chunks of the ordering
column, and a window over the per-chunk totals, which are few. Both windows
hold a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 13

_AGGS = {"sum": F.sum, "max": F.max}


def running_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    how: str = "sum",
    chunk: int = CHUNK,
) -> DataFrame:
    """Add ``out``: ``how`` (sum or max) of ``value`` over rows of the same
    ``keys`` with a lower ``order``; ``order`` must be unique within ``keys``.

    For ``sum`` the result is 0 when no row precedes; for ``max`` it is null.
    """
    agg = _AGGS[how]
    keys = list(keys)
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / chunk))
    within = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("_in", agg(value).over(within))
    totals = chunked.groupBy(*keys, "_chunk").agg(agg(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_chunk", agg("_total").over(before).alias("_base"))
    joined = chunked.join(totals, [*keys, "_chunk"])
    if how == "sum":
        combined = F.coalesce(F.col("_base"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        combined = F.greatest(F.col("_base"), F.col("_in"))
    return joined.withColumn(out, combined).drop("_chunk", "_in", "_base")
