"""Data-quality profiles of the database tables.

They show what the silver scrub and deduplication change, which rows each
path loses and why, and which bio ids carry several versions. Every profile
is a short chain of aggregates; none emits row pairs or gathers a group into
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import lenient_double, lenient_int
from podium.functions.text import code_points, scrub_text
from podium.operators.measures import measures_valid


def filter_counts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row: ``total`` rows and ``valid`` rows passing the measure test."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(measures_valid(measures)).alias("valid"),
    )


def bad_measure_values(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Each distinct non-null measure text failing the lenient integer test.

    One scan: every row is unpivoted into (measure, value) pairs, filtered,
    and counted per pair. ``as_number`` is the lenient double reading.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("p")
    ).select("p.measure", "p.value")
    bad = pairs.where(F.col("value").isNotNull() & lenient_int("value").isNull())
    return bad.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "as_number", lenient_double("value")
    )


def duplicate_ids(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Ids held by more than one distinct row, with the columns that differ.

    Rows are first collapsed to distinct versions with their repeat counts
    (map-side partial aggregation absorbs exact copies). Per id, a column
    differs when its non-null values are not all equal (min differs from
    max) or when some versions hold null and others do not.
    """
    others = [c for c in columns if c != id_col]
    versions = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows")]
    for c in others:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_cnt_{c}"),
        ]
    per_id = versions.groupBy(id_col).agg(*aggs).where(F.col("versions") > 1)
    flags = []
    for c in others:
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("versions"))
        )
        flags.append(F.when(differs, F.lit(c)))
    differing = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return per_id.select(id_col, "versions", "rows", differing.alias("differing"))


def duplicate_counts(df: DataFrame, text_cols: Sequence[str], name: str) -> DataFrame:
    """One row: ``rows``, ``distinct_raw`` and ``distinct_scrubbed`` of a table.

    Distinct raw rows are counted once, then scrubbed and regrouped; each raw
    version maps to one scrubbed version, so the three counts come from one
    chain of aggregates.
    """
    cols = df.columns
    raw = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    scrubbed = raw.withColumns({c: scrub_text(c) for c in text_cols})
    per_scrubbed = scrubbed.groupBy(*cols).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_raw"))
    return per_scrubbed.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_raw"), F.lit(0)).cast("long").alias("distinct_raw"),
        F.count(F.lit(1)).alias("distinct_scrubbed"),
    )


def orphan_rows(facts: DataFrame, dims: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key is null or matches no dimension row."""
    return facts.join(dims.select(key).distinct(), key, "left_anti")


def country_mismatches(results: DataFrame, bio: DataFrame, id_col: str = "athlete_id", noc: str = "country_noc") -> DataFrame:
    """Result rows whose athlete has bio rows, none with the result's country.

    The bio side is summarised to one row per id (its distinct non-null
    countries, a handful per athlete) before the join. A null country on
    either side matches nothing.
    """
    per_id = bio.groupBy(id_col).agg(F.array_sort(F.collect_set(noc)).alias("bio_nocs"))
    joined = results.join(per_id, id_col, "inner")
    matches = F.coalesce(F.array_contains("bio_nocs", F.col(noc)), F.lit(False))
    return joined.where(~matches).select(
        id_col, F.col(noc).alias("result_noc"), "bio_nocs", "sport", "medal"
    )


def scrub_impact(df: DataFrame, text_cols: Sequence[str], name: str) -> DataFrame:
    """Per scrubbed column: rows changed, rows emptied, code points removed.

    Each column is scrubbed once in a projection, then one aggregate over
    the table computes all columns' figures; nulls are not counted.
    """
    cleaned = df.select(
        *[F.col(c).alias(f"{c}__orig") for c in text_cols],
        *[scrub_text(c, None).alias(f"{c}__clean") for c in text_cols],
    )
    aggs = []
    for c in text_cols:
        orig, clean = F.col(f"{c}__orig"), F.col(f"{c}__clean")
        aggs += [
            F.count_if(orig.isNotNull() & (clean != orig)).alias(f"{c}__changed"),
            F.count_if(orig.isNotNull() & (clean == "") & (orig != "")).alias(f"{c}__emptied"),
            F.coalesce(F.sum(code_points(orig) - code_points(clean)), F.lit(0)).cast("long").alias(f"{c}__removed"),
        ]
    totals = cleaned.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("table"),
                F.lit(c).alias("column"),
                F.col(f"{c}__changed").alias("changed"),
                F.col(f"{c}__emptied").alias("emptied"),
                F.col(f"{c}__removed").alias("chars_removed"),
            )
            for c in text_cols
        ]
    )
    return totals.select(F.inline(rows))


MEDALS = ("Gold", "Silver", "Bronze")


def medal_table(results: DataFrame) -> DataFrame:
    """Medals per edition and country: gold, silver, bronze and total.

    Each (edition, sport, event, country, medal) counts once, so a team's
    medal counts once however many athletes shared it. Rows without one of
    the three medals are left out. Planned as two aggregates: distinct
    medals (partial map-side), then counts per edition and country.
    """
    won = results.where(F.col("medal").isin(*MEDALS)).select("edition", "sport", "event", "country_noc", "medal")
    distinct = won.dropDuplicates()
    counts = [F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDALS]
    return distinct.groupBy("edition", "country_noc").agg(*counts, F.count(F.lit(1)).alias("total"))
