"""The operations of this subpackage applied to a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm import (
    decontamination,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    pii,
    sharding,
    toxicity,
    vector_clusters,
)
from podium.sources.tables import read_table

SHARDS = 8


def tokenizer_path() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are only used to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from labelled documents outside the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.trained_on(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(docs, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many pages of its source hold."""
    return line_dedup.drop_boilerplate(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    Their key is the number in ``PSEUDONYM_KEY``, so that several runs give equal
    pseudonyms. Without it each run draws its own.
    """
    key = int(os.environ.get("PSEUDONYM_KEY") or secrets.randbits(62))
    return pii.pseudonymise(read_table(spark, tables_dir, "documents"), key)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus.

    Sources weigh 5, 2 and 1 in turn and repeat twice at most.
    """
    docs = read_table(spark, tables_dir, "documents")
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), number % 3 + 1)
    weights = docs.select("source").distinct().select("source", weight.alias("weight"))
    plan = mixing.plan_mix(docs, weights, share=1.5, epochs=2.0)
    taken = F.col("copies") * F.col("size") + F.col("part")
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies", "part")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster, and a digest of the cluster's centroid."""
    found = vector_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    parts = F.transform("centroid", lambda c: c.cast("string"))
    centroids = found.centroids.select(
        "cluster", "cluster_inertia", "inertia", F.sha2(F.array_join(parts, ","), 256).alias("centroid_sha256")
    )
    return found.vectors.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
