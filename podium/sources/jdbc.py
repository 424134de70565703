"""Database tables: parallel range reads and appends over JDBC.

A whole-table JDBC read runs in one task. ``range_predicates`` splits a
numeric column into ``n`` ranges whose predicates cover every row exactly
once: the first range also takes nulls and everything below the lower bound,
the last takes everything from its start upwards. The same predicates drive
``spark.read.jdbc(..., predicates=...)`` and, for tables of files,
:func:`scan_ranges`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where a database lives and how to log in; supplied by the caller."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.options}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def range_bounds(lower: int, upper: int, n: int) -> list[int]:
    """The ``n - 1`` inner boundaries splitting [lower, upper) into ``n`` strides."""
    if n < 1:
        raise ValueError("need at least one range")
    if upper <= lower or n == 1:
        return []
    n = min(n, upper - lower)
    stride = (upper - lower) / n
    return sorted({lower + int(round(i * stride)) for i in range(1, n)})


def range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates for ``n`` ranges of ``column`` that together hold every row once.

    Rows with a null ``column`` and rows outside [lower, upper) are not lost:
    they fall into the first and last range.
    """
    bounds = range_bounds(lower, upper, n)
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def jdbc_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple[int, int]:
    """``[lower, upper)`` of a numeric column, answered by the database.

    One aggregate query is pushed to the database; only its single row
    comes back.
    """
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(dbtable=query, **conn.reader_options()).load().first()
    low, high = row  # by position: some databases change the case of names
    lo = int(low) if low is not None else 0
    hi = int(high) + 1 if high is not None else lo + 1
    return lo, hi


def scan_jdbc(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` if given.

    Each range is one parallel read; without ``lower`` and ``upper`` the
    bounds come from :func:`jdbc_bounds`. Null ids and ids outside the
    bounds still land in the first and last range.
    """
    opts = {**conn.reader_options(), "fetchsize": str(fetchsize)}
    if partition_column is None or num_partitions <= 1:
        return spark.read.format("jdbc").options(dbtable=table, **opts).load()
    if lower is None or upper is None:
        lower, upper = jdbc_bounds(spark, conn, table, partition_column)
    preds = range_predicates(partition_column, lower, upper, num_partitions)
    props = {k: v for k, v in opts.items() if k != "url"}
    return spark.read.jdbc(conn.url, table, predicates=preds, properties=props)


def scan_ranges(df: DataFrame, column: str, lower: int, upper: int, n: int) -> DataFrame:
    """All rows of ``df``, read as one filtered scan per range of ``column``.

    The filters reach the files. Where these are sorted by ``column``, each
    range reads its own part; otherwise each range reads the whole table, so
    choose ``n`` accordingly.
    """
    parts = [df.where(p) for p in range_predicates(column, lower, upper, n)]
    return reduce(DataFrame.unionAll, parts)


def append_jdbc(df: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 1_000) -> None:
    """Append rows to a database table, creating it if missing; never upserts."""
    (
        df.write.format("jdbc")
        .options(dbtable=table, batchsize=str(batch_size), **conn.reader_options())
        .mode("append")
        .save()
    )
