"""Finding licence notices in texts by the positions of their rarest words.

An index lists, for each notice, the two rarest words of its key phrase with their
places in the phrase. Where both stand in a text at their distance, the phrase is compared
there in full, and then the rest of the notice. Notices are rows of the index, so more of them
make no larger query.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What lies between words once A-Z are in lower case: all ASCII but letters and digits.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's words that must stand in place around its key phrase.
MIN_SHARE = 0.7
#: More than the words of any text: a notice's number times this, plus a place, is one number.
SPAN = 1 << 40


class Notice(NamedTuple):
    """A licence notice: its label, its words, and the key phrase it must contain."""

    label: str
    text: str
    key: str


#: Phrases that name a licence by themselves.
PHRASES = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)

_GPL = "gnu general public license"
#: Names of the GPL with its version, and the headers that it asks files to have. The
#: whole phrase is the key, as the Lesser and Affero licences differ by one word.
GPL_PHRASES = tuple(
    Notice(f"gpl-{version}", phrase, phrase)
    for version in (2, 3)
    for phrase in (
        f"{_GPL} version {version}",
        f"{_GPL} v{version}",
        f"{_GPL} as published by the free software foundation version {version}",
        f"{_GPL} as published by the free software foundation either version {version}",
    )
)

#: Notices as licences ask for them to be written.
NOTICES = (
    *GPL_PHRASES,
    Notice("gpl-2", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "free of charge to any person obtaining a copy"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
           "may not use this file except in compliance with the license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "distribute this software for any purpose with or without fee"),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any"
           " damages arising from the use of this software", "in no event will the authors be held liable for any damages"),
    Notice("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike", "creative commons attribution sharealike"),
)


def _words(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(text, upper, upper.lower()), NOT_WORD), "")


def _strings(values: list[str]) -> Column:
    return F.array(*(F.lit(v) for v in values))


def word_rarity(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts (column ``words``) each of ``words`` occurs."""
    found = texts.select(F.explode(F.array_intersect("words", _strings(words))).alias("word")).groupBy("word").count()
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in found.collect()}


def rarest_words(notice: Notice, rarity: dict[str, int]) -> tuple[str, str]:
    """The two rarest words of the notice's key phrase; the same one twice if it has no other."""
    ordered = sorted(set(notice.key.split()), key=lambda w: (rarity[w], w))
    return ordered[0], ordered[min(1, len(ordered) - 1)]


def posting_index(notices: Sequence[Notice], rarity: dict[str, int]) -> Column:
    """A map from each indexed word to its postings: notice, place in its key phrase, and ``rank`` (0 for the rarest)."""
    postings = defaultdict(list)
    for number, notice in enumerate(notices):
        for rank, word in enumerate(rarest_words(notice, rarity)):
            place = notice.key.split().index(word)
            postings[word].append(F.struct(F.lit(number).alias("notice"), F.lit(place).alias("place"), F.lit(rank).alias("rank")))
    return F.map_from_arrays(_strings(list(postings)), F.array(*(F.array(*p) for p in postings.values())))


def notice_table(notices: Sequence[Notice]) -> Column:
    """An array of the notices: ``label``, ``words``, ``key``, and how many words come ``before`` the key phrase."""
    rows = []
    for notice in notices:
        words, key = notice.text.split(), notice.key.split()
        before = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rows.append(F.struct(
            F.lit(notice.label).alias("label"), _strings(words).alias("words"), _strings(key).alias("key"), F.lit(before).alias("before")))
    return F.array(*rows)


def _meeting_places(hits: str, index: Column) -> Column:
    """Where the two rarest words of a notice stand at their distance, as notice times :data:`SPAN` plus the key phrase's start."""

    def starts(rank: int) -> Column:
        def of_hit(hit: Column) -> Column:
            own = F.filter(F.element_at(index, hit["word"]), lambda p: (p["rank"] == rank) & (p["place"] <= hit["pos"]))
            return F.transform(own, lambda p: p["notice"] * F.lit(SPAN) + hit["pos"] - p["place"])

        return F.flatten(F.transform(hits, of_hit))

    return F.array_intersect(starts(0), starts(1))


def _verified(places: str, notices: Column) -> Column:
    """The places where the key phrase stands: ``notice``, ``start``, ``label`` and the ``share`` of the notice's words in place."""

    def compared(place: Column) -> Column:
        number, start = F.floor(place / SPAN).cast("int"), (place % SPAN).cast("int")
        notice = F.get(notices, number)
        in_place = F.filter(notice["words"], lambda w, i: F.get("words", start - notice["before"] + i) == w)
        has_key = F.slice("words", start + 1, F.size(notice["key"])) == notice["key"]
        share = F.when(has_key, F.size(in_place) / F.size(notice["words"]))
        return F.struct(number.alias("notice"), start.alias("start"), notice["label"].alias("label"), share.alias("share"))

    return F.filter(F.transform(places, compared), lambda f: f["share"] >= MIN_SHARE)


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """One row per document with the licences its text names.

    Columns: ``id_col``, ``n_words``, ``n_base`` (places where a phrase of
    :data:`PHRASES` stands), ``first_word`` and ``last_word`` (smallest and
    largest such place, counted in words from 0; null without one),
    ``base_labels`` (their labels), ``labels`` (with those of ``notices``;
    both distinct, sorted and comma-joined) and ``score`` (best share of a
    notice's words in place, 0 without one).

    A first pass counts how many texts hold each key phrase word, so that the
    second looks up only each phrase's two rarest. No row moves between tasks.
    Null texts count as empty; rows stay apart even if repeated; extra columns
    are not looked at.
    """
    texts = docs.select(
        F.col(f"`{id_col}`").alias("id"), _words(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))).alias("words")
    )
    every = [*PHRASES, *notices]
    rarity = word_rarity(texts, sorted({w for n in every for w in n.key.split()}))
    rarest = [rarest_words(n, rarity) for n in every]

    placed = F.transform("words", lambda w, i: F.struct(i.alias("pos"), w.alias("word")))
    hits = F.filter(placed, lambda h: h["word"].isin(sorted({w for pair in rarest for w in pair})))
    some = F.arrays_overlap("words", _strings(sorted({first for first, _ in rarest})))
    found = (
        texts.withColumn("hits", F.when(some, hits))
        .withColumn("places", _meeting_places("hits", posting_index(every, rarity)))
        .select("id", F.size("words").cast("bigint").alias("n_words"), _verified("places", notice_table(every)).alias("found"))
        .withColumn("found", F.coalesce("found", F.array()))
        .withColumn("base", F.filter("found", lambda f: f["notice"] < len(PHRASES)))
    )

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("bigint").alias("first_word"),
        F.array_max(F.col("base")["start"]).cast("bigint").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0)).alias("score"),
    )
