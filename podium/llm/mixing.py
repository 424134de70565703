"""Mixing sources to target weights, with a limit on how often a text repeats.

Each source should give a share of the mix in proportion to its weight, but no
source is repeated more than ``epochs`` times. What a limited source can't give
goes to the others by weight, until none is above its limit. A source then gives
each of its documents a whole number of times, and a seeded random choice of them
once more; the last one chosen is cut, so that a source's words meet its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.storage import BROADCAST_ROWS, settle

#: What separates words: ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the random order that one pass over the documents' sizes resolves.
STEP = 10
#: Passes before the remaining documents are put in order: 2 ** 20 parts of a source.
PASSES = 2


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source of ``sizes`` (source, size).

    The targets add up to ``share`` of all sizes, or to what the limits allow if
    that is less. Sources without a weight get nothing.

    With limits and weights, the final targets are ``level * weight``, cut at the
    limit. In order of limit by weight, the sources cut are the first ones, so the
    level after each of them follows from running sums.
    """
    total = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, 0)
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    found = found.withColumn("wanted", F.sum("source_size").over(total) * F.lit(float(share)))
    known = weights.where("weight > 0").select(F.col("source").alias("__source"), F.col("weight").cast("double").alias("weight"))
    found = found.join(known, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
    found = found.withColumn("limit", F.col("source_size") * F.lit(float(epochs)))
    given = found.where("weight IS NOT NULL")
    given = given.withColumns({"cut": F.sum("limit").over(by_limit), "passed": F.sum("weight").over(by_limit), "all": F.sum("weight").over(total)})
    # The level if all sources before this one are cut; this one is not, if its limit reaches its share of that level.
    level = (F.col("wanted") - (F.col("cut") - F.col("limit"))) / (F.col("all") - F.col("passed") + F.col("weight"))
    given = given.withColumn("level", level).withColumn("level", F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level")))
    target = F.least(F.col("limit"), F.coalesce(F.max("level").over(total) * F.col("weight"), F.col("limit")))
    none = found.where("weight IS NULL").select("source", "source_size", F.lit(0.0).alias("target"))
    return given.select("source", "source_size", target.alias("target")).unionByName(none)


def _bits(place: int) -> Column:
    """The first ``place`` bits of a document's number in the random order."""
    return F.shiftrightunsigned("rank", 64 - place)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.0,
    epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has columns ``source`` and ``weight``; a null source is a source
    too. Returns a row for each document: ``id_col``, ``source``, ``size`` (words;
    0 for a null text), ``source_size`` and ``target`` (words of its source),
    ``copies`` (whole repetitions) and ``part`` (first words of one more, else 0).
    A source's words add up to its target, rounded. The same documents, weights
    and seed give the same plan; documents equal in id and size are
    interchangeable. An empty table gives no rows. Other columns are ignored.

    Only ids, sources and sizes are shuffled. The cut in a source's random order is
    found from sums over ever smaller parts of it, so that no task gets a source.
    """
    size = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = settle(
        docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"), size.alias("size")).withColumn(
            "rank", F.xxhash64(F.lit(seed), "id", "size")
        )
    )
    cuts = settle(source_targets(sized, weights, share, epochs))
    few = cuts.count() <= BROADCAST_ROWS
    wanted = F.round("target").cast("bigint")
    cuts = cuts.withColumn("copies", F.call_function("div", wanted, F.greatest("source_size", F.lit(1).cast("bigint"))))
    cuts = cuts.withColumns({"left": wanted - F.col("copies") * F.col("source_size"), "prefix": F.lit(0).cast("bigint")})
    for step in range(PASSES):
        cuts = settle(_narrowed(_with_source(sized, cuts, few), cuts, step))
    placed = _with_source(sized, cuts, few)
    bits = _bits(STEP * PASSES)
    clear = placed.where(bits != F.col("prefix")).withColumn("part", F.lit(0).cast("bigint"))
    clear = clear.withColumn("copies", F.col("copies") + (bits < F.col("prefix")).cast("bigint"))
    order = Window.partitionBy("source").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum("size").over(order), F.lit(0))
    at_cut = placed.where(bits == F.col("prefix")).withColumn("part", F.greatest(F.lit(0), F.least("size", room)).cast("bigint"))
    full = (F.col("part") == F.col("size")) & (F.col("size") > 0)
    at_cut = at_cut.withColumns({"copies": F.col("copies") + full.cast("bigint"), "part": F.when(full, 0).otherwise(F.col("part"))})
    columns = [F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", "part"]
    return clear.select(columns).unionByName(at_cut.select(columns))


def _with_source(sized: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """Each document with the columns of its source, sent to all executors if the sources are ``few``."""
    known = sources.withColumnRenamed("source", "__source")
    return sized.join(F.broadcast(known) if few else known, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def _narrowed(placed: DataFrame, cuts: DataFrame, step: int) -> DataFrame:
    """``cuts`` with :data:`STEP` more bits of each source's cut.

    ``prefix`` are the first bits of the document at the cut, and ``left`` is how
    many words are taken from the documents that share them.
    """
    here = placed.where(_bits(STEP * step) == F.col("prefix")) if step else placed
    parts = here.groupBy("source", _bits(STEP * (step + 1)).alias("part")).agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    # The cut lies in the last part that starts below it, or in an empty beginning.
    last = F.max(F.struct("part", "before")).alias("last")
    found = parts.where((F.col("before") < F.col("left")) | (F.col("before") == 0)).groupBy(F.col("source").alias("__source")).agg(last)
    rest = [c for c in cuts.columns if c not in ("left", "prefix")]
    return cuts.join(found, F.col("source").eqNullSafe(F.col("__source"))).select(
        *rest, (F.col("left") - F.col("last.before")).alias("left"), F.col("last.part").alias("prefix")
    )


def mixed_texts(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: each document as often as ``plan`` takes it, with ``copy`` from 0.

    A partly taken text is cut after its last word taken, its words joined by
    single spaces. Ids must be unique; documents that aren't taken are left out. A
    column ``copy`` of ``docs`` is replaced.
    """
    taken = plan.where("copies > 0 OR part > 0").select(F.col(id_col).alias("__id"), "copies", F.col("part").alias("__part"))
    rows = docs.drop("copy", "copies").join(taken, docs[id_col] == F.col("__id"))
    times = F.col("copies") + (F.col("__part") > 0).cast("bigint")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), times - 1)))
    words = F.regexp_extract_all(text_col, F.lit(WORD), 0)
    cut = F.array_join(F.slice(words, F.lit(1), F.col("__part").cast("int")), " ")
    text = F.when(F.col("copy") < F.col("copies"), F.col(text_col)).otherwise(cut)
    return rows.withColumn(text_col, text).drop("__id", "__part", "copies")
