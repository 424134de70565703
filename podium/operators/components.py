"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.sources.lake import scratch_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` with ``least``, the smallest node among ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``a`` and ``b``, nodes of one type) with its component's smallest node.

    Returns ``node`` and ``component``. Two steps alternate until no edge changes.
    First every node links its larger neighbours to the smallest one; then
    every node links itself and its smaller neighbours to the smallest of them.
    Both keep components as they are, and even a long chain becomes a star in a
    number of turns that grows with the logarithm of its length. Each turn is written
    to the shared scratch folder, so a lost executor never repeats earlier ones.
    """
    spark = edges.sparkSession
    work, turn, seen = scratch_dir(spark, "components"), 0, None
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges.write.parquet(f"{work}/{turn}")
        edges = spark.read.schema(edges.schema).parquet(f"{work}/{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen, turn = now, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _with_least(larger)
        edges = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smaller.select("a", F.col("least").alias("b"))
        ).where("a <> b").distinct()
