"""Finding exact copies of texts with a Bloom filter of repeated hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import settle

#: Independent positions of a text in the filter.
PROBES = 2
#: Filter bits per row; more rows than MAX_BITS / BITS_PER_ROW only make it less selective.
BITS_PER_ROW = 16
MAX_BITS = 1 << 30


def _slot(text_hash: Column, probe: int, bits: int) -> Column:
    return F.xxhash64(text_hash, F.lit(probe)).bitwiseAND(bits - 1)


def repeated_slots(hashes: DataFrame, bits: int) -> DataFrame:
    """The filter: positions that at least two rows hit, 64 to a ``word``.

    ``hashes`` has the column ``hash``. The result has at most ``bits / 64``
    rows of 16 bytes, whatever the input.
    """
    slots = hashes.select(F.explode(F.array(*(_slot(F.col("hash"), i, bits) for i in range(PROBES)))).alias("slot"))
    return (
        slots.groupBy("slot").count().where("count > 1")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits"))
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Columns: ``id_col``, ``keep_id`` (largest id among equal texts),
    ``group_size`` (rows with that text), ``kept``, ``text_sha256``. A first
    pass over the texts builds the filter of possibly repeated hashes. In the
    second, only rows that hit it at every probe are shuffled, as ids and
    digests; all others are their own group.

    Texts are compared unchanged; null counts as empty. Rows equal in id and
    text give one row and count each in ``group_size``. Extra columns are not
    looked at.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    bits = 1 << min(MAX_BITS.bit_length() - 1, max(16, (docs.count() * BITS_PER_ROW).bit_length()))
    words = settle(repeated_slots(rows.select(F.xxhash64("text").alias("hash")), bits))

    probed = rows.select("id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    for i in range(PROBES):
        found = F.broadcast(words.select(F.col("word").alias(f"word{i}"), F.col("bits").alias(f"bits{i}")))
        probed = probed.withColumn(f"slot{i}", _slot(F.col("hash"), i, bits)).join(
            found, F.shiftright(f"slot{i}", 6) == F.col(f"word{i}"), "left"
        )
    hit = F.lit(True)
    for i in range(PROBES):
        hit = hit & F.expr(f"coalesce((shiftrightunsigned(bits{i}, cast(slot{i} & 63 AS int)) & 1) = 1, false)")
    marked = settle(probed.select("id", "text_sha256", hit.alias("hit")))

    alone = marked.where("NOT hit").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"
    )
    maybe = settle(marked.where("hit").groupBy("text_sha256", "id").agg(F.count(F.lit(1)).alias("copies")))
    groups = settle(maybe.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size")))
    shared = maybe.join(groups, "text_sha256").select("id", "keep_id", "group_size", "text_sha256")
    return alone.union(shared).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
