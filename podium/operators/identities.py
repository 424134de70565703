"""Who is who: misspelt names on results, and athletes with several ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.athletes import comparable_name
from podium.operators.components import components

#: Most characters to insert, delete or replace between a name and its misspelling.
MOST_EDITS = 2


#: Odd, so that it has an inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def _deletion_hashes(names: list[str]) -> np.ndarray:
    """A row for each of the equally long ``names``: hashes of all texts left when up to two characters are deleted.

    A text's hash is the sum of its characters' hashes times the powers of a base, so those
    of its variants follow from the sums up to each place, and no variant is written out.
    """
    n = len(names[0])
    codes = np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(names), n).astype(np.uint64) + np.uint64(1)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(31)
    codes *= np.uint64(0x94D049BB133111EB)
    powers = np.array([pow(_BASE, k, 1 << 64) for k in range(n)], dtype=np.uint64)
    back = [np.uint64(pow(_BASE, -k, 1 << 64)) for k in (1, 2)]
    upto = np.zeros((len(names), n + 1), dtype=np.uint64)
    np.cumsum(codes * powers, axis=1, out=upto[:, 1:])
    whole = upto[:, n:]
    one = upto[:, :n] + (whole - upto[:, 1:]) * back[0]
    i, j = np.triu_indices(n, 1)
    two = upto[:, i] + (upto[:, j] - upto[:, i + 1]) * back[0] + (whole - upto[:, j + 1]) * back[1]
    return np.concatenate([whole, one, two], axis=1)


def _hashed_variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``names`` (name_key, country, name) once for each different variant, as ``variant`` and ``name_key``."""
    for batch in batches:
        for length, same in batch.groupby(batch["name"].str.len()):
            rows = max(1, _BLOCK // (length * length))
            for start in range(0, len(same), rows):
                part = same.iloc[start : start + rows]
                found = np.sort(_deletion_hashes(part["name"].tolist()), axis=1)
                new = np.ones(found.shape, dtype=bool)
                new[:, 1:] = found[:, 1:] != found[:, :-1]
                variants = (found ^ part["country"].to_numpy().astype(np.uint64)[:, None]).astype(np.int64)
                yield pd.DataFrame({"variant": variants[new], "name_key": np.repeat(part["name_key"].to_numpy(), new.sum(axis=1))})


def _variants(names: DataFrame) -> DataFrame:
    """``names`` (name_key, country_noc, name) once for each deletion variant.

    A name becomes hundreds of rows, so even a few names are dealt to all tasks first,
    and these rows hold two numbers each.
    """
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = names.select("name_key", F.xxhash64("country_noc").alias("country"), "name").repartition(tasks, "name_key")
    return dealt.mapInPandas(_hashed_variants, "variant bigint, name_key bigint")


def match_names(results: DataFrame, bio: DataFrame) -> DataFrame:
    """For each name on results that no bio of its country has, the bio names it probably misspells.

    Returns ``name``, ``country_noc``, ``results`` (rows with them), ``distance`` (1 or
    2 edits to the nearest bio names of the country, else null), ``names`` (all at
    that distance; more than one is ambiguous) and ``athlete_ids`` (of their bios).
    Names are compared by :func:`comparable_name`. Null or blank names and null
    countries are left out.

    Two texts within two edits become equal when up to two characters of either are
    deleted. So names meet on these variants, not with every name of their country, and only
    those that meet are compared. A name of n characters has about n * n / 2 variants.
    Variants and names are hashed for this; as hashes may collide, the texts are compared last.
    """
    named = "name IS NOT NULL AND country_noc IS NOT NULL"
    known = bio.select("country_noc", comparable_name(F.col("name")).alias("name"), "athlete_id").where(named)
    known = known.groupBy("country_noc", "name").agg(F.collect_set("athlete_id").alias("ids"))
    printed = results.select("country_noc", comparable_name(F.col("athlete")).alias("name")).where(named)
    printed = printed.groupBy("country_noc", "name").agg(F.count(F.lit(1)).alias("results"))
    unknown = printed.join(known, ["country_noc", "name"], "left_anti")
    name_key = F.xxhash64("country_noc", "name").alias("name_key")
    misspelt = unknown.select(name_key, "country_noc", "name")
    right = known.select(name_key, "country_noc", "name")
    # Spark takes the variants for as small as the names and would send them all to the driver to broadcast them.
    met = _variants(misspelt).hint("merge").join(_variants(right).withColumnRenamed("name_key", "known_key"), "variant").select("name_key", "known_key").distinct()
    texts = right.select(F.col("name_key").alias("known_key"), "country_noc", F.col("name").alias("known_name"))
    near = met.join(misspelt, "name_key").join(texts, ["known_key", "country_noc"]).withColumn("distance", F.levenshtein("name", "known_name")).where(F.col("distance") <= MOST_EDITS)
    ids = known.select("country_noc", F.col("name").alias("known_name"), "ids")
    found = near.join(ids, ["country_noc", "known_name"]).groupBy("country_noc", "name", "distance").agg(
        F.array_sort(F.collect_list("known_name")).alias("names"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("athlete_ids"),
    )
    nearest = found.groupBy("country_noc", "name").agg(F.min_by(F.struct("distance", "names", "athlete_ids"), "distance").alias("nearest"))
    none = F.array().cast("array<string>")
    return unknown.join(nearest, ["country_noc", "name"], "left").select(
        "name", "country_noc", "results", "nearest.distance",
        F.coalesce("nearest.names", none).alias("names"),
        F.coalesce("nearest.athlete_ids", none.cast("array<bigint>")).alias("athlete_ids"),
    )


def identities(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Each athlete id with the person it belongs to.

    Two ids are linked when a bio or result of each has the same name and country,
    unless both have birth years and none in common. Linked ids are one person, also
    over several links. Returns ``athlete_id``, ``person_id`` (the person's smallest
    id), ``ids`` (the person's number of ids) and ``birth_years`` (the number of
    different years over all of them; more than 1 calls for a look).

    Ids of one name aren't paired up. If one of them has no birth year, it is linked
    to all others and so joins them. Else those of a common year are joined.
    """
    year = F.regexp_extract("born", r"(?<![0-9])[0-9]{4}(?![0-9])", 0)
    rows = bio.select("athlete_id", "name", "country_noc", F.when(year != "", year).alias("year")).unionByName(
        results.select("athlete_id", F.col("athlete").alias("name"), "country_noc", F.lit(None).cast("string").alias("year"))
    ).where("athlete_id IS NOT NULL")
    years = rows.groupBy("athlete_id").agg(F.collect_set("year").alias("years"))
    named = rows.select("athlete_id", comparable_name(F.col("name")).alias("name"), "country_noc").where("name IS NOT NULL AND country_noc IS NOT NULL")
    named = named.distinct().join(years, "athlete_id")
    yearless = named.groupBy("name", "country_noc").agg(F.bool_or(F.size("years") == 0).alias("yearless"))
    joint = F.when(F.col("yearless"), F.array(F.lit("any"))).otherwise(F.col("years"))
    joined = named.join(yearless, ["name", "country_noc"]).select("athlete_id", "name", "country_noc", F.explode(joint).alias("year"))
    hubs = joined.groupBy("name", "country_noc", "year").agg(F.min("athlete_id").alias("b"))
    links = joined.join(hubs, ["name", "country_noc", "year"]).select(F.col("athlete_id").alias("a"), "b")
    person = F.coalesce("component", "athlete_id").alias("person_id")
    people = years.join(components(links), F.col("athlete_id") == F.col("node"), "left").select("athlete_id", person, "years")
    found = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    known = people.select("person_id", F.explode("years").alias("year")).groupBy("person_id").agg(F.count_distinct("year").alias("birth_years"))
    return people.join(found, "person_id").join(known, "person_id", "left").select(
        "athlete_id", "person_id", "ids", F.coalesce("birth_years", F.lit(0)).cast("long").alias("birth_years")
    )
