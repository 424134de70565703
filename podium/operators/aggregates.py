"""Grouped means of bio measures over joined fact rows.

The gold and stream means are means over the rows of a fact-to-dimension
join. Materialising that join shuffles every fact row, and one athlete or
country holding a large share of the facts turns into one huge join task.
Instead both sides are aggregated to their join key first:

* facts: a row count per (join key, fact group keys),
* dimension: per (join key, dimension group keys), the sum and count of each
  measure's lenient double reading.

Joining the two summaries and summing ``count * sum`` and ``count * n``
gives exactly the sum and count the joined rows would have, because every
fact row pairs with every dimension row of its key. Partial aggregation runs
map-side, so hot keys collapse before any shuffle, and no pair of rows is
ever emitted. NaN propagates through the sums as it would through ``avg``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import lenient_double


def measure_sums(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: ``_sum_<m>`` and ``_cnt_<m>`` of each measure's reading."""
    aggs = []
    for m in measures:
        v = lenient_double(m)
        aggs += [F.sum(v).alias(f"_sum_{m}"), F.count(v).alias(f"_cnt_{m}")]
    return df.groupBy(*keys).agg(*aggs)


def mean_of(total: Column, count: Column) -> Column:
    """``total / count``, null when nothing counted (safe with ANSI on)."""
    return F.when(count > 0, total / count)


def joined_group_sums(
    facts: DataFrame,
    dims: DataFrame,
    join_keys: Sequence[str],
    fact_keys: Sequence[str],
    dim_keys: Sequence[str],
    measures: Sequence[str],
    group_order: Sequence[str] | None = None,
) -> DataFrame:
    """Sums and counts of dimension measures over the inner join of facts and dimension.

    Equivalent to joining on ``join_keys``, grouping by ``fact_keys`` and
    ``dim_keys`` (a join key may be listed in either) and adding up each
    measure, with rows weighted by fact row. Null join keys match nothing.
    """
    fact_groups = [k for k in fact_keys if k not in join_keys]
    dim_groups = [k for k in dim_keys if k not in join_keys]
    fact_counts = facts.groupBy(*join_keys, *fact_groups).agg(F.count(F.lit(1)).alias("_rows"))
    dim_sums = measure_sums(dims, [*join_keys, *dim_groups], measures)
    joined = fact_counts.join(dim_sums, list(join_keys), "inner")
    out_keys = list(group_order) if group_order else [*fact_keys, *[k for k in dim_keys if k not in fact_keys]]
    weighted = joined.select(*out_keys, *[(F.col("_rows") * F.col(c)).alias(c) for c in sum_columns(measures)])
    return added_up(weighted, out_keys, measures)


def sum_columns(measures: Sequence[str]) -> list[str]:
    """Names of the sum and count columns of each measure."""
    return [f"_{kind}_{m}" for m in measures for kind in ("sum", "cnt")]


def added_up(sums: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Partial sums and counts added up per group of ``keys``."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sum_columns(measures)])


def means(sums: DataFrame, keys: Sequence[str], measures: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Each group's means from its sums and counts."""
    return sums.select(*keys, *[mean_of(F.col(f"_sum_{m}"), F.col(f"_cnt_{m}")).alias(f"{prefix}{m}") for m in measures])


def joined_group_means(
    facts: DataFrame,
    dims: DataFrame,
    join_keys: Sequence[str],
    fact_keys: Sequence[str],
    dim_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Means of dimension measures over the same join and groups as :func:`joined_group_sums`."""
    sums = joined_group_sums(facts, dims, join_keys, fact_keys, dim_keys, measures)
    return means(sums, [c for c in sums.columns if c not in sum_columns(measures)], measures)
