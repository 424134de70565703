"""Counts of distinct athletes for any cut, from stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUT = ("edition", "sport", "country_noc")
#: 2 ** 15 registers: counts are off by 0.6 % on average, and exact while small.
SKETCH_BITS = 15


def athlete_summaries(results: DataFrame, by: Sequence[str] = CUT) -> DataFrame:
    """Per finest cut the number of result rows and a sketch of the distinct athletes behind them."""
    return results.groupBy(*by).agg(
        F.count(F.lit(1)).alias("results"), F.hll_sketch_agg("athlete_id", SKETCH_BITS).alias("athletes")
    )


def roll_up(summaries: DataFrame, by: Sequence[str] = CUT) -> DataFrame:
    """All cuts that fix some of the columns ``by``, the others being null.

    Athletes who stand in several finer cuts count once.
    """
    merged = F.hll_sketch_estimate(F.hll_union_agg("athletes")).alias("athletes")
    return summaries.cube(*by).agg(F.sum("results").alias("results"), merged)
