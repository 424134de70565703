"""Dropping boilerplate lines: those that many of a site's pages hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.permutation import named
from podium.llm.storage import settle

#: A line on more than this share of its site's pages is boilerplate. Headers and
#: footers of one section or language often stand on only 1 to 5 % of the pages;
#: ordinary one-word lines, the most repeated text, stand on 0.5 % at most.
RATIO = 0.01
#: Pages that must hold a line before its share counts, so that small sites keep their text.
MIN_PAGES = 10
#: Lines that program code repeats: marks without a word, and short lines that end in a mark.
CODE = r"^[^\p{L}\p{N}]+$|^.{0,24}[{}()\[\];:,]$"
#: Boilerplate lines, over all sites, that are still sent to every executor.
BROADCAST_LINES = 1_000_000


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(docs: DataFrame, site: str, text: str, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site (``site``), the keys of its boilerplate lines (``lines``).

    Pages with the same text count once, so that a page copied many times
    does not turn its own text into boilerplate. A site has fewer than (lines
    per page / ``ratio``) such lines, which bounds each array.
    """
    lines = F.split(F.col(f"`{text}`"), "\n")
    keyed = docs.select(
        F.coalesce(F.col(f"`{site}`").cast("string"), F.lit("")).alias("site"),
        F.xxhash64(f"`{text}`").alias("page"),
        F.explode(F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), _line_key))).alias("line"),
    ).distinct()
    keyed = settle(keyed)
    totals = keyed.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    common = keyed.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
    return (
        common.join(totals, "site").where(F.col("pages") > F.col("total") * ratio)
        .groupBy("site").agg(F.collect_list("line").alias("lines"))
    )


def _without(lines: Column) -> Column:
    """The text of ``lines`` less the boilerplate named in the column ``lines``."""

    def kind(line: Column) -> Column:
        """2 for boilerplate, 1 if it might also be program code, else 0."""
        found = (F.trim(line) != "") & F.array_contains("lines", _line_key(line))
        return F.when(found, F.when(F.trim(line).rlike(CODE), 1).otherwise(2)).otherwise(0)

    def kept(kinds: Column) -> Column:
        def stays(line: Column, i: Column) -> Column:
            beside = (F.get(kinds, i - 1) == 2) | (F.get(kinds, i + 1) == 2)
            return (F.get(kinds, i) == 0) | ((F.get(kinds, i) == 1) & ~F.coalesce(beside, F.lit(False)))

        return F.array_join(F.filter(lines, stays), "\n")

    return named(F.transform(lines, kind), kept)


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with the boilerplate lines of each row's site cut from its text.

    All rows and columns stay; only ``text`` changes. Lines are compared
    without surrounding spaces; blank lines stay. So do lines that program code
    repeats, such as a closing brace, unless they stand next to other boilerplate. A null text stays null, and
    rows without a site form a site of their own. Texts move only if the
    boilerplate of all sites together is too large to send everywhere; then the
    join splits large sites over tasks.
    """
    found = settle(boilerplate(docs, site, text, ratio, min_pages))
    lines = found.agg(F.sum(F.size("lines"))).first()[0] or 0
    if lines <= BROADCAST_LINES:
        found = F.broadcast(found)
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = row.join(found, F.coalesce(F.col(f"row.`{site}`").cast("string"), F.lit("")) == F.col("site"), "left")
    lines = F.split(F.col(f"row.`{text}`"), "\n")
    cleaned = F.when(F.col("lines").isNull(), F.col(f"row.`{text}`")).otherwise(named(lines, _without))
    return joined.select(*(cleaned.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
