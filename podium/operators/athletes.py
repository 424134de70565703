"""Work on athletes as such: careers, ids found by name, and a refreshed bio table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium import spec
from podium.functions.text import NULL_TEXT
from podium.operators.cleaning import map_text_columns

MEDALS = ("Gold", "Silver", "Bronze")


def careers(results: DataFrame, bio: DataFrame) -> DataFrame:
    """One row per athlete id in ``results``: names, games, years, sports, events and medals.

    Result texts are scrubbed first. An event entered is a distinct (edition,
    sport, event), so repeated rows count once; it may count under several
    medals. ``names`` are those of the unscrubbed ``bio``, empty without one.
    """
    entered = (
        map_text_columns(results.where("athlete_id IS NOT NULL"), ("edition", "sport", "event", "medal"))
        .groupBy("athlete_id", "edition", "sport", "event")
        .agg(*(F.max((F.col("medal") == m).cast("long")).alias(m) for m in MEDALS))
    )
    digits = F.regexp_extract("edition", "^[0-9]{4}", 0)
    year = F.when(digits != "", digits).cast("int")
    careers = entered.groupBy("athlete_id").agg(
        F.count_distinct(F.when(F.col("edition") != NULL_TEXT, F.col("edition"))).alias("games"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.array_sort(F.collect_set(F.when(F.col("sport") != NULL_TEXT, F.col("sport")))).alias("sports"),
        F.count(F.lit(1)).alias("events"),
        *(F.sum(m).alias(m.lower()) for m in MEDALS),
    )
    names = bio.groupBy("athlete_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return careers.join(names, "athlete_id", "left").select(
        "athlete_id", F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        "games", "first_year", "last_year", "sports", "events", "gold", "silver", "bronze",
    )


def comparable_name(name: Column) -> Column:
    """A name in lower case with single spaces; null if blank."""
    text = F.trim(F.regexp_replace(F.lower(name), " +", " "))
    return F.when(text != "", text)


def relink(results: DataFrame, bio: DataFrame) -> DataFrame:
    """``results`` with unknown athlete ids replaced by that of the one bio of equal name and country.

    Every row stays, with its former id in ``old_athlete_id`` and the outcome in
    ``link``: ``id`` (known already), ``name`` (replaced), ``ambiguous``
    (bios of several ids fit) or ``unknown``.
    """
    known = bio.select(F.col("athlete_id").alias("known_id")).distinct()
    by_name = (
        bio.select(F.col("country_noc").alias("bio_country"), comparable_name(F.col("name")).alias("bio_name"), "athlete_id")
        .where("bio_country IS NOT NULL AND bio_name IS NOT NULL")
        .groupBy("bio_country", "bio_name")
        .agg(F.min("athlete_id").alias("least_id"), F.max("athlete_id").alias("greatest_id"))
    )
    checked = results.join(known, F.col("athlete_id") == F.col("known_id"), "left")
    unknown_name = F.when(F.col("known_id").isNull(), comparable_name(F.col("athlete")))
    matched = checked.withColumn("wanted_name", unknown_name).join(
        by_name, (F.col("wanted_name") == F.col("bio_name")) & (F.col("country_noc") == F.col("bio_country")), "left"
    )
    link = (
        F.when(F.col("known_id").isNotNull(), "id")
        .when(F.col("least_id").isNull(), "unknown")
        .when(F.col("least_id") == F.col("greatest_id"), "name")
        .otherwise("ambiguous")
    )
    new_id = F.when(link == "name", F.col("least_id")).otherwise(F.col("athlete_id"))
    return matched.select(
        new_id.alias("athlete_id"), *spec.RESULT_COLUMNS[1:], F.col("athlete_id").alias("old_athlete_id"), link.alias("link")
    )


def replace_athletes(bio: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``bio`` with all rows of the athletes in ``snapshot`` replaced by its distinct rows."""
    fresh = snapshot.select(*spec.BIO_COLUMNS).distinct()
    kept = bio.join(fresh.select("athlete_id").distinct(), "athlete_id", "left_anti")
    return kept.select(*spec.BIO_COLUMNS).unionByName(fresh)
