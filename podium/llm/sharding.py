"""Shuffling rows into shards of equal row counts, reproducibly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.permutation import permuted
from podium.llm.storage import settle


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Each row with its 0-based global position in ``order``, and the row count.

    Returns columns ``row`` (the input row) and ``number``. Rows are range
    sorted once; positions inside a sorted partition are shifted by the sizes
    of the partitions before it, of which there is one small row each. Rows
    equal in ``order`` are spread over partitions too and numbered in any order
    among themselves; name enough columns to make the numbering repeatable.
    """
    inner = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    placed = settle(
        rows.select(inner)
        .withColumn("tie", F.monotonically_increasing_id())
        .orderBy(*(F.col(f"row.`{c}`") for c in order), "tie")
        .select("row", F.monotonically_increasing_id().alias("place"))
    ).select("row", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("within"))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = settle(sizes.select("part", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    total = offsets.agg(F.sum("rows")).first()[0] or 0
    number = (F.col("offset") + F.col("within")).alias("number")
    return placed.join(F.broadcast(offsets), "part").select("row", number), total


def shard_rows(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` plus ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The rows' global numbers in ``order`` are permuted by ``seed``; the permuted
    number gives shard and slot by division, so anyone can compute where row
    number i lies. Shards differ by one row at most. Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced. An empty table gives no rows; null keys
    sort first.
    """
    rest = [c for c in rows.columns if c not in ("shard", "slot")]
    found, total = numbered(rows, order)
    place = permuted(F.col("number"), total, seed)
    return found.select("row", place.alias("place")).select(
        *(F.col(f"row.`{c}`") for c in rest),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.call_function("div", "place", F.lit(shards).cast("bigint")).alias("slot"),
    )
