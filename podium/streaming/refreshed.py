"""Running means that follow the bio table.

The plain enrichment stream joins each message to the bios of its time. Here the
means always are those of all messages read so far with the bios of now:

1. Changes of the bio table are a stream of their own, one record for each changed
   athlete (:func:`publish_bio_changes`).
2. A first query keeps, per athlete, how many messages of each sport and medal
   came, and the athlete's bios. When either changes, it writes what the athletes'
   shares of each group gained or lost (:func:`run_shares`).
3. A second query adds these changes up per group and sends each changed group to
   both sinks (:func:`run_refreshed_means`). ``joined_rows`` tells how many rows
   stand behind the means; 0 says that the group no longer exists.

No query reads the topic again, and both resume from their checkpoints. Neither the
moment of a refresh nor the size of micro-batches changes the final means.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from podium import spec
from podium.functions.messages import stamp_time
from podium.functions.numbers import id_key
from podium.operators.aggregates import means, measure_sums, sum_columns
from podium.operators.messages import decode_results
from podium.sources.topic import FILES_PER_TRIGGER, Topic, stream_topic
from podium.streaming.atomic import AtomicFanOut
from podium.streaming.enrichment import valid_bio

SUMS = sum_columns(spec.MEASURES)
#: An athlete's bios, as JSON: a list of sex, country, rows, and each measure's sum and count.
BIO_CHANGE_SCHEMA = "id bigint, bios string"
SHARE_SCHEMA = "sport string, medal string, sex string, country_noc string, joined_rows bigint, " + ", ".join(
    f"{c} {'double' if c.startswith('_sum') else 'bigint'}" for c in SUMS
)

#: What is kept of a bucket's athletes: their messages by sport and medal, and their bios.
COUNT_STATE = pa.schema({"id": pa.int64(), "sport": pa.string(), "medal": pa.string(), "messages": pa.int64()})
BIO_STATE = pa.schema(
    {"id": pa.int64(), "sex": pa.string(), "country_noc": pa.string(), "bio_rows": pa.int64()}
    | {c: pa.float64() if c.startswith("_sum") else pa.int64() for c in SUMS}
)
#: Buckets that athletes are dealt to. Each is worked on as a whole, as a call for each athlete takes far longer.
BUCKETS = 1024


def athlete_bios(bio: DataFrame) -> DataFrame:
    """Each athlete's valid bios with a sex and a country, summarised as one JSON text."""
    usable = valid_bio(bio).where("sex IS NOT NULL AND country_noc IS NOT NULL")
    keyed = usable.withColumn("id", id_key(usable, "athlete_id"))
    keys = ["id", "sex", "country_noc"]
    summary = measure_sums(keyed, keys, spec.MEASURES).join(keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("bio_rows")), keys)
    parts = F.array_sort(F.collect_list(F.struct("sex", "country_noc", "bio_rows", *SUMS)))
    return summary.groupBy("id").agg(F.to_json(parts).alias("bios"))


def publish_bio_changes(old: DataFrame | None, new: DataFrame, path: str) -> None:
    """Append a record for each athlete whose bios differ between two versions of the bio table.

    ``old`` is None at the start. Publishing a change twice does no harm.
    """
    now = athlete_bios(new)
    if old is not None:
        before = athlete_bios(old).withColumnRenamed("bios", "old_bios")
        now = now.join(before, "id", "full_outer").where(~F.col("bios").eqNullSafe(F.col("old_bios")))
    now.select("id", F.coalesce("bios", F.lit("[]")).alias("bios")).write.mode("append").parquet(path)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Messages counted before they are shuffled, so that a hot athlete is a few rows."""
    for batch in batches:
        yield batch.groupby(["id", "sport", "medal"], dropna=False, as_index=False).agg(messages=("messages", "sum"))


def _packed(frame: pd.DataFrame, schema: pa.Schema) -> bytes:
    table, out = pa.Table.from_pandas(frame, schema, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(data: bytes | None, schema: pa.Schema) -> pd.DataFrame:
    return (schema.empty_table() if data is None else pa.ipc.open_stream(data).read_all()).to_pandas()


def _bio_rows(changed: pd.DataFrame) -> pd.DataFrame:
    """The bios of changed athletes, one row each."""
    held = json.loads(f"[{','.join(changed['bios'])}]")
    rows = [(i, b["sex"], b["country_noc"], b["bio_rows"], *(b.get(c) or 0 for c in SUMS)) for i, bios in zip(changed["id"], held) for b in bios]
    return pd.DataFrame(rows, columns=BIO_STATE.names)


def _share_changes(key: tuple, records: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the athletes of a bucket gained or lost in each group by new messages and changed bios."""
    packed = state.get if state.exists else (None, None)
    counts, bios = _unpacked(packed[0], COUNT_STATE), _unpacked(packed[1], BIO_STATE)
    arrived = pd.concat(list(records), ignore_index=True)
    is_bio = arrived["bios"].notna()
    changed = arrived[is_bio].drop_duplicates("id", keep="last")
    messages = arrived.loc[~is_bio, COUNT_STATE.names].astype({"messages": "int64"})
    pieces = []
    if len(changed):
        moved, old = counts[counts["id"].isin(changed["id"])], bios["id"].isin(changed["id"])
        new = _bio_rows(changed)
        # Earlier messages count with the new bios and no longer with the old ones.
        pieces += [moved.assign(messages=-moved["messages"]).merge(bios[old], on="id"), moved.merge(new, on="id")]
        bios = pd.concat([x for x in (bios[~old], new) if len(x)] or [new], ignore_index=True)
    if len(messages):
        pieces.append(messages.merge(bios, on="id"))
        counts = pd.concat([counts, messages] if len(counts) else [messages])
        counts = counts.groupby(["id", "sport", "medal"], dropna=False, as_index=False, sort=False)["messages"].sum()
    state.update((_packed(counts, COUNT_STATE), _packed(bios, BIO_STATE)))
    pieces = [p for p in pieces if len(p)]
    if pieces:
        shares = pd.concat(pieces, ignore_index=True).rename(columns={"bio_rows": "joined_rows"})
        added = ["joined_rows", *SUMS]
        shares[added] = shares[added].mul(shares["messages"], axis=0)
        total = shares.groupby(list(spec.GROUP_KEYS), dropna=False, as_index=False, sort=False)[added].sum()
        yield total[(total[added] != 0).any(axis=1)]


def run_shares(
    spark: SparkSession, source: Topic, bio_changes: str, shares: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = False,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the query that writes changes of athletes' shares to the table at ``shares``.

    A bucket's state is read and written as a whole, so many millions of athletes want
    more ``buckets``. A checkpoint keeps the number that it began with.
    """
    decoded = decode_results(stream_topic(spark, source, files_per_trigger=files_per_trigger))
    messages = decoded.select(id_key(decoded, "athlete_id").alias("id"), "sport", "medal", F.lit(1).cast("long").alias("messages"))
    messages = messages.where("id IS NOT NULL AND sport IS NOT NULL")
    counted = messages.mapInPandas(_counted, messages.schema).withColumn("bios", F.lit(None).cast("string"))
    changes = spark.readStream.schema(BIO_CHANGE_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger or FILES_PER_TRIGGER)).parquet(bio_changes)
    changes = changes.select("id", *(F.lit(None).cast(t).alias(c) for c, t in (("sport", "string"), ("medal", "string"), ("messages", "long"))), "bios")
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets))
    found = counted.unionByName(changes).withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _share_changes, SHARE_SCHEMA, "counts binary, bios binary", "append", GroupStateTimeout.NoTimeout
    )
    writer = found.writeStream.outputMode("append").format("parquet").option("path", shares).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_refreshed_means(spark: SparkSession, shares: str, sinks: AtomicFanOut, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the query that adds up the shares and sends each changed group to both sinks."""
    changes = spark.readStream.schema(SHARE_SCHEMA).parquet(shares)
    total = changes.groupBy(*spec.GROUP_KEYS).agg(*(F.sum(c).alias(c) for c in ("joined_rows", *SUMS)))
    averages = means(total, (*spec.GROUP_KEYS, "joined_rows"), spec.MEASURES).withColumn("timestamp", stamp_time())
    writer = averages.writeStream.outputMode("update").foreachBatch(sinks).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def standing_groups(visible: DataFrame) -> DataFrame:
    """The newest version of each group that still exists."""
    columns = ["avg_height", "avg_weight", "timestamp", "joined_rows"]
    newest = visible.groupBy(*spec.GROUP_KEYS).agg(F.max_by(F.struct(*columns), "batch_id").alias("newest"))
    return newest.where("newest.joined_rows > 0").select(*spec.GROUP_KEYS, *(f"newest.{c}" for c in columns[:3]))
