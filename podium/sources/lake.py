"""A layered Parquet lake whose tables change atomically, whole or by bucket.

Each write of a table goes to a fresh version folder
``<root>/<layer>/<table>/run_id=<run>-<attempt>`` and becomes visible only when a small
manifest naming it is committed under ``<root>/_manifest``. Readers resolve a
table through the latest committed manifest entry of it, so files of an
interrupted write never show up in a table, and replacing a table never
deletes anything: superseded versions stay until an operator vacuums them.

A table can be dealt to buckets by the hash of a key. A commit then replaces all of
the table, adds to it, or replaces some of its buckets; the files of all others
stay in use as they are. One commit can change several tables of several layers at once.

Manifests also record which stages of which run completed, which is what a
resumed medallion run consults.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

#: ``versions`` are a table's folders, each with the buckets that later commits replaced.
MANIFEST_SCHEMA = (
    "layer string, tbl string, versions array<struct<path string, replaced array<int>>>, columns string, buckets int, "
    "rows bigint, run_id string, committed_at timestamp"
)
#: Partition column of bucketed tables; readers don't see it.
BUCKET = "key_bucket"


@dataclass(frozen=True)
class Change:
    """New versions (path and row count) of a table, and what they replace.

    ``replaces`` is None for the whole table, or the buckets that go; none for an addition.
    """

    versions: Sequence[tuple[str, int]]
    replaces: Collection[int] | None = None


def scratch_dir(spark: SparkSession, prefix: str = "podium") -> str:
    """A new folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only a local-mode session without one gets a
    machine-local temporary folder; a cluster session without one is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job scratch space")
        base = tempfile.mkdtemp(prefix=f"{prefix}-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def read_if_present(read: Callable[[], DataFrame], empty: Callable[[], DataFrame]) -> DataFrame:
    """``read()``, or ``empty()`` when the path it reads does not exist yet."""
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return empty()
        raise


def new_run_id() -> str:
    """A sortable, unique run id."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class Lake:
    """Versioned Parquet tables under one root, by layer.

    ``buckets`` is the number of buckets of the tables that have them. It counts
    for a new lake only; an existing one keeps its own. A change of one key
    rewrites one bucket, so choose it so that a bucket is a few files at most.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self._buckets = buckets
        self._schemas: dict[str, StructType] = {}
        self._latest: dict[tuple[str, str], dict] | None = None

    @property
    def buckets(self) -> int:
        return next((e["buckets"] for e in self.current().values()), self._buckets)

    def bucket_of(self, key: str) -> Column:
        """The bucket of a key column's value."""
        return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(self.buckets)).cast("int")

    def version_path(self, layer: str, table: str, run_id: str) -> str:
        """A new folder for one write attempt; a retried write never meets old files."""
        return f"{self.root}/{layer}/{table}/run_id={run_id}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, layer: str, table: str, run_id: str, key: str | None = None) -> tuple[str, int]:
        """Write one table version and return its path and row count.

        With ``key`` the rows are dealt to buckets by it; rows with a column
        ``key_bucket`` already are. A bucket far larger than others, as a hot key
        makes it, is written by several tasks.

        The count is gathered while writing, with no second pass over the data.
        The version stays invisible until :meth:`commit` names it.
        """
        path = self.version_path(layer, table, run_id)
        self._schemas[path] = df.drop(BUCKET).schema
        rows = df.withColumn(BUCKET, self.bucket_of(key)) if key else df
        by = [BUCKET] if BUCKET in rows.columns else []
        if by:
            rows = rows.hint("rebalance", BUCKET)
        obs = Observation(f"{layer}_{table}_{run_id}")
        rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("errorifexists").partitionBy(*by).parquet(path)
        return path, int(obs.get["rows"])

    def read_version(self, path: str) -> DataFrame:
        """The rows of a version that this instance wrote, committed or not."""
        return self.spark.read.schema(self._schemas[path]).parquet(path).select(self._schemas[path].names)

    def commit(self, layer: str, tables: dict[str, tuple[str, int]], run_id: str) -> None:
        """Make the given versions the layer's current tables, all at once."""
        self.commit_changes({(layer, t): Change([version]) for t, version in tables.items()}, run_id)

    def commit_changes(self, changes: dict[tuple[str, str], Change], run_id: str) -> None:
        """Apply changes of tables, given by layer and name, all at once."""
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = []
        for (layer, table), change in sorted(changes.items()):
            old = self.current().get((layer, table)) if change.replaces is not None else None
            schema, count, versions = StructType(), sum(n for _, n in change.versions), []
            if old:
                schema = StructType.fromJson(json.loads(old["columns"]))
                gone = set(change.replaces)
                count += old["rows"] - (self.read(layer, table, gone).count() if gone else 0)
                kept = [(path, sorted({*replaced, *gone})) for path, replaced in old["versions"]]
                versions = [v for v in kept if len(v[1]) < old["buckets"]]
            for path, _ in change.versions:
                schema = StructType(schema.fields + [f for f in self._schemas[path].fields if f.name not in schema.names])
            versions = versions + [(path, []) for path, n in change.versions if n] or [(change.versions[0][0], [])]
            rows.append((layer, table, versions, schema.json(), self.buckets, count, run_id, now))
        entries = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        name = "-".join(sorted({layer for layer, _ in changes}))
        entries.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_manifest/{name}-{run_id}-{uuid.uuid4().hex[:8]}")
        if self._latest is not None:
            self._latest |= {(row[0], row[1]): dict(zip(entries.columns, row)) for row in rows}

    def manifest(self) -> DataFrame:
        """Every committed manifest entry; empty when nothing was committed."""
        return read_if_present(
            lambda: self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifest/*"),
            lambda: self.spark.createDataFrame([], MANIFEST_SCHEMA),
        )

    def current(self) -> dict[tuple[str, str], dict]:
        """Latest committed entry per (layer, table). Manifests are tiny.

        Read from storage once, then kept up to date by this instance's
        commits; :meth:`refresh` rereads after commits by other writers.
        """
        if self._latest is None:
            latest: dict[tuple[str, str], dict] = {}
            for r in self.manifest().collect():
                key = (r.layer, r.tbl)
                if key not in latest or r.committed_at > latest[key]["committed_at"]:
                    latest[key] = r.asDict(recursive=False)
            self._latest = latest
        return dict(self._latest)

    def refresh(self) -> None:
        """Forget the cached manifest so the next lookup rereads it."""
        self._latest = None

    def completed_layers(self, run_id: str) -> set[str]:
        """Layers whose stage committed within run ``run_id``."""
        return {layer for (layer, _), e in self.current().items() if e["run_id"] == run_id}

    def read(self, layer: str, table: str, buckets: Collection[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its buckets; only their files are read."""
        entry = self.current().get((layer, table))
        if entry is None:
            raise FileNotFoundError(f"no committed {layer} table {table} under {self.root}")
        schema = StructType.fromJson(json.loads(entry["columns"]))
        folders = StructType.fromDDL(f"run_id string, {BUCKET} int")
        reader = self.spark.read.schema(StructType(schema.fields + folders.fields)).option("basePath", f"{self.root}/{layer}/{table}")
        rows = reader.parquet(*(path for path, _ in entry["versions"]))
        for path, replaced in entry["versions"]:
            if replaced:
                version = path.rsplit("run_id=", 1)[1]
                rows = rows.where(~((F.col("run_id") == version) & F.col(BUCKET).isin(replaced)))
        if buckets is not None:
            rows = rows.where(F.col(BUCKET).isin(sorted(buckets)))
        return rows.select(schema.names)

    def table_rows(self) -> DataFrame:
        """One row per current table: layer, table and rows."""
        latest = self.current()
        data = [(k[0], k[1], v["rows"]) for k, v in sorted(latest.items())]
        return self.spark.createDataFrame(data, "layer string, table string, rows bigint")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` rows in no defined order, as each stage prints."""
    return df.limit(n)


def report(label: str, df: DataFrame | None = None, rows: int | None = None, n: int = 10) -> None:
    """Print a stage report to the driver's output: a row count and a preview.

    The preview reads only as much as ``n`` rows need.
    """
    if rows is not None:
        print(f"{label}: {rows} rows")
        log.info("%s: %d rows", label, rows)
    if df is not None:
        print(f"{label}, {n}-row preview:")
        preview(df, n).show(n, truncate=40)
