"""Silver cleaning: scrub text columns, then drop repeated rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.text import NULL_TEXT, scrub_text


def map_text_columns(
    df: DataFrame,
    cols: Iterable[str],
    fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace each listed column with ``fn`` of itself, in one projection.

    ``fn`` defaults to the silver scrub with nulls turned into ``None``. Any
    ``Column -> Column`` function works, including a ``pandas_udf``; the
    default stays inside whole-stage codegen.
    """
    fn = fn or (lambda c: scrub_text(c, NULL_TEXT))
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in all columns, nulls equal to nulls.

    Planned as a hash aggregate with a map-side partial step, so a value
    repeated in a third of all rows collapses before the shuffle.
    """
    return df.dropDuplicates()


def silver_rows(df: DataFrame, text_cols: Iterable[str]) -> DataFrame:
    """Scrub ``text_cols`` and deduplicate: the silver form of a table."""
    return dedup_rows(map_text_columns(df, text_cols))
