"""Validation of the bio measures used by the stream's dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import lenient_double, lenient_int


def with_lenient_ints(df: DataFrame, cols: Sequence[str], suffix: str = "_int") -> DataFrame:
    """Add ``<col><suffix>``: the lenient integer reading of each column."""
    return df.withColumns({f"{c}{suffix}": lenient_int(c) for c in cols})


def with_lenient_doubles(df: DataFrame, cols: Sequence[str], suffix: str = "_num") -> DataFrame:
    """Add ``<col><suffix>``: the lenient double reading of each column."""
    return df.withColumns({f"{c}{suffix}": lenient_double(c) for c in cols})


def measures_valid(cols: Sequence[str]):
    """True when every listed column passes the lenient integer test."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & lenient_int(c).isNotNull()
    return cond


def filter_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed measures all pass the lenient integer test.

    Values are not changed; zero and negatives pass; null or junk in any
    listed column drops the row.
    """
    return df.where(measures_valid(cols))


def failure_reason(cols: Sequence[str]):
    """Which measures fail: a column name, ``both`` for two, null when none.

    With more than two measures the failing names are joined by commas.
    """
    fails = [F.when(lenient_int(c).isNull(), F.lit(c)) for c in cols]
    listed = F.concat_ws(",", *fails)
    if len(cols) == 2:
        listed = F.when(listed == ",".join(cols), F.lit("both")).otherwise(listed)
    return F.when(listed != "", listed)


def quarantine_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows :func:`filter_numeric` rejects, each with its ``reason``.

    Together with the kept rows they split the input: every row lands in
    exactly one of the two.
    """
    return df.withColumn("reason", failure_reason(cols)).where(F.col("reason").isNotNull())


def filter_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any listed column; NaN and other columns' nulls stay."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
