"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the documents that the stage before it
kept, and the folder of tables, and returns a DataFrame. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from podium.llm.queries import held_out, tokenizer_path
from podium.llm.storage import settle, without_ids
from podium.sources.tables import read_table


def harmless(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.trained_on(docs, labels)
    return toxicity.score_texts(docs, model, score_col="__score").where("__score < 0.5").drop("__score")


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the lines that many pages of its source hold; ``n_chars`` follows."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    classes = near_dedup.near_duplicates(docs)
    return without_ids(docs, "doc_id", classes.where("NOT kept").select("doc_id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return without_ids(docs, "doc_id", leaks.select("doc_id").distinct())


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", harmless),
    ("line_dedup", without_boilerplate),
    ("near_dedup", one_of_each),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir))
    return docs
