"""Reading named Parquet tables from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    Spark's file stream source needs a directory or a glob; a one-file table
    is streamed through a pattern that matches only that file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
