"""Cutting a job into steps that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.sources.lake import scratch_dir

#: Rows of ids or small keys that are still sent to every executor.
BROADCAST_ROWS = 1_000_000


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint location and read it back.

    Later steps start from these files, so expensive or order-dependent
    columns are computed once and a lost executor costs one task, not the job.
    """
    path = scratch_dir(df.sparkSession, "podium-llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(rows: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``rows`` except those whose id is in the one-column table ``dropped``.

    Up to :data:`BROADCAST_ROWS` ids are sent to every executor, so the texts
    stay where they are; more ids are joined by a shuffle. Rows with a null id
    stay.
    """
    key = dropped.columns[0]
    ids = settle(dropped.select(F.col(key).alias("__dropped_id")))
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return rows.join(ids, rows[id_col] == ids["__dropped_id"], "left_anti")
