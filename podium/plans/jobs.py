"""Runnable jobs over a folder of tables.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet`` (``athlete_bio``, ``athlete_event_results``,
``result_messages``, ``enriched_messages``, ``landing_lines``) and returns a
DataFrame. Jobs that write (lake stages, quarantines, topics, stream sinks)
write under a new folder in the session's shared checkpoint location.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import spec
from podium.functions.messages import encode_json
from podium.functions.numbers import id_key
from podium.operators import athletes, identities
from podium.operators import messages as msg
from podium.operators import profiling, rollups
from podium.operators.cleaning import map_text_columns, silver_rows
from podium.operators.measures import (
    measures_valid,
    quarantine_numeric,
    with_lenient_doubles,
    with_lenient_ints,
)
from podium.plans import medallion
from podium.plans.publish import decode_changes, decode_published, publish_changes, publish_table
from podium.sources import landing
from podium.sources.jdbc import scan_ranges
from podium.sources.lake import Lake, new_run_id, scratch_dir
from podium.sources.tables import read_table
from podium.sources.topic import Topic, read_topic
from podium.streaming import enrichment, hourly, medians

log = logging.getLogger(__name__)


def _bio(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, spec.BIO_TABLE)


def _results(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, spec.RESULTS_TABLE)


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "landing_lines")


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table string, rows bigint")


# ---------------------------------------------------------------- lake stages


def build_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze tables from the landing lines; one row per table with its count."""
    lake = Lake(spark, scratch_dir(spark, "lake"))
    counts = medallion.build_bronze(lake, _lines(spark, tables_dir), new_run_id())
    return _counts_frame(spark, counts)


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver tables (after bronze); one row per table with its count."""
    lake = Lake(spark, scratch_dir(spark, "lake"))
    counts = medallion.run_medallion(lake, _lines(spark, tables_dir), stop_after="silver")
    return _counts_frame(spark, counts["silver"])


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold avg_stats after bronze and silver, read back from the lake."""
    return run_medallion(spark, tables_dir)


def run_medallion(spark: SparkSession, tables_dir: str, landing_path: str | None = None, lake_path: str | None = None) -> DataFrame:
    """Bronze, silver and gold in one job; returns the gold rows.

    ``landing_path`` holds one folder of CSV files per table; without it the
    ``landing_lines`` table is read. ``lake_path`` is the lake to write; without
    it a new one is made in the shared scratch location.
    """
    lake = Lake(spark, lake_path or scratch_dir(spark, "lake"))
    medallion.run_medallion(lake, landing_path or _lines(spark, tables_dir))
    return lake.read("gold", spec.GOLD_TABLE)


# ----------------------------------------------------------- landing profiles


def landing_records(
    spark: SparkSession, tables_dir: str, table: str = spec.BIO_TABLE, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Records of one table's landing files parsed as standard CSV.

    ``columns`` limits the fields extracted (all of the table's by default).
    """
    lines = _lines(spark, tables_dir).where(F.col("file").startswith(f"{table}/"))
    head = landing.headers(lines, "standard")
    records = landing.standard_records(lines).where(F.col("record_no") >= 1)
    cols = columns or spec.LANDING_COLUMNS[table]
    return landing.records_to_columns(records, head, cols, "standard", keep=("file", "record_no"))


def parse_landing_bio_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing bio files as standard CSV, one row per record."""
    return landing_records(spark, tables_dir, spec.BIO_TABLE)


def parse_landing_results_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing results files as standard CSV, one row per record."""
    return landing_records(spark, tables_dir, spec.RESULTS_TABLE)


def malformed_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard-CSV records whose field count differs from their header's."""
    lines = _lines(spark, tables_dir)
    head = landing.headers(lines, "standard").select("file", F.size("header_names").alias("expected"))
    records = landing.standard_records(lines).where(F.col("record_no") >= 1)
    counted = records.withColumn("fields", F.size(landing.split_fields(F.col("raw"), "standard")))
    return (
        counted.join(head, "file")
        .where(F.col("fields") != F.col("expected"))
        .select("file", "record_no", "first_line_no", "fields", "expected", "raw")
    )


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's header checked against the columns its table needs."""
    per_file = _lines(spark, tables_dir).groupBy("file").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count(F.lit(1)).alias("lines"),
    )
    table = landing.table_of_file(F.col("file"), spec.LANDING_COLUMNS)
    names = F.split(F.coalesce(F.col("header"), F.lit("")), ",")
    missing = F.lit(None)
    for t, cols in spec.LANDING_COLUMNS.items():
        needed = F.array(*[F.lit(c) for c in cols])
        missing = F.when(F.col("table") == t, F.filter(needed, lambda c: ~F.array_contains(names, c))).otherwise(missing)
    missing = F.coalesce(missing, F.array().cast("array<string>"))
    return (
        per_file.withColumn("table", table)
        .withColumn("missing", missing)
        .withColumn("ok", (F.size("missing") == 0) & F.col("table").isNotNull())
        .select("file", "table", "header", "missing", "ok", "lines")
    )


def landing_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, empty lines and records under both dialects."""
    lines = _lines(spark, tables_dir)
    per_file = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("default_records"),
    )
    standard = (
        landing.standard_records(lines)
        .where(F.col("record_no") >= 1)
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("standard_records"))
    )
    return per_file.join(standard, "file", "left").select(
        "file", "lines", "empty_lines", "default_records",
        F.coalesce("standard_records", F.lit(0)).cast("long").alias("standard_records"),
    )


def id_text_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result id texts that equal a bio id text only as numbers.

    Both tables' id texts are gathered in one aggregate (per text: whether a
    bio holds it and how many results do); its numeric value joins result
    texts no bio holds to the bio texts of the same value.
    """
    bio = landing_records(spark, tables_dir, spec.BIO_TABLE, ("athlete_id",)).select(
        F.col("athlete_id").alias("text"), F.lit(1).alias("_bio"), F.lit(0).alias("_res")
    )
    res = landing_records(spark, tables_dir, spec.RESULTS_TABLE, ("athlete_id",)).select(
        F.col("athlete_id").alias("text"), F.lit(0).alias("_bio"), F.lit(1).alias("_res")
    )
    trimmed = F.trim(F.col("text"))
    per_text = (
        bio.unionByName(res)
        .where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.max("_bio").alias("_in_bio"), F.sum("_res").cast("long").alias("results"))
        .withColumn("value", F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("long")))
        .where(F.col("value").isNotNull())
    )
    r = per_text.where((F.col("_in_bio") == 0) & (F.col("results") > 0)).select(
        F.col("text").alias("result_id"), "value", "results"
    )
    b = per_text.where(F.col("_in_bio") == 1).select(F.col("text").alias("bio_id"), F.col("value").alias("_bio_value"))
    return r.join(b, (r["value"] == b["_bio_value"]) & (r["result_id"] != b["bio_id"])).select(
        "result_id", "bio_id", "value", "results"
    )


# -------------------------------------------------------------- table scans


def scan_bio_table(
    spark: SparkSession, tables_dir: str, lower: int = 0, upper: int = 100_000, ranges: int = 4
) -> DataFrame:
    """The whole bio table, read in parallel ranges of athlete_id."""
    return scan_ranges(_bio(spark, tables_dir), "athlete_id", lower, upper, ranges)


def scan_results_table(
    spark: SparkSession, tables_dir: str, lower: int = 0, upper: int = 100_000, ranges: int = 4
) -> DataFrame:
    """The whole results table, read in parallel ranges of athlete_id, null ids included."""
    return scan_ranges(_results(spark, tables_dir), "athlete_id", lower, upper, ranges)


def preview_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the bio table, in no defined order."""
    return _bio(spark, tables_dir).limit(10)


# ---------------------------------------------------------------- silver rules


def scrub_bio_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bio table with its seven text columns scrubbed."""
    return map_text_columns(_bio(spark, tables_dir), spec.BIO_TEXT_COLUMNS)


def scrub_results_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table with its seven text columns scrubbed."""
    return map_text_columns(_results(spark, tables_dir), spec.RESULT_TEXT_COLUMNS)


def dedup_scrubbed_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bio rows: scrubbed, then distinct."""
    return silver_rows(_bio(spark, tables_dir), spec.BIO_TEXT_COLUMNS)


def dedup_scrubbed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver result rows: scrubbed, then distinct."""
    return silver_rows(_results(spark, tables_dir), spec.RESULT_TEXT_COLUMNS)


def _silver_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Silver bio and results from the database tables, ids as decimal text."""
    bio = _bio(spark, tables_dir).withColumn("athlete_id", F.col("athlete_id").cast("string"))
    res = _results(spark, tables_dir).withColumn("athlete_id", F.col("athlete_id").cast("string"))
    return silver_rows(bio, spec.BIO_TEXT_COLUMNS), silver_rows(res, spec.RESULT_TEXT_COLUMNS)


def silver_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver result row paired with the silver bio rows of its id and country."""
    bio, res = _silver_tables(spark, tables_dir)
    joined = res.join(bio, list(spec.BATCH_JOIN_KEYS), "inner")
    return joined.select(
        "athlete_id", "country_noc",
        "name", "sex", "born", "height", "weight", "country", "description", "special_notes",
        "edition", "sport", "event", "athlete", "pos", "medal",
    )


def gold_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch gold means computed straight from the two database tables."""
    bio, res = _silver_tables(spark, tables_dir)
    return medallion.gold_frame(bio, res)


# ---------------------------------------------------------- measure validation


def lenient_int_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio height and weight with their lenient integer readings."""
    return with_lenient_ints(_bio(spark, tables_dir).select("athlete_id", *spec.MEASURES), spec.MEASURES)


def lenient_double_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio height and weight with their lenient double readings."""
    return with_lenient_doubles(_bio(spark, tables_dir).select("athlete_id", *spec.MEASURES), spec.MEASURES)


def valid_measure_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio rows whose height and weight both pass the lenient integer test."""
    return enrichment.valid_bio(_bio(spark, tables_dir))


def quarantine_bad_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio rows the measure test rejects, with the reason, written to a quarantine table."""
    rejected = quarantine_numeric(_bio(spark, tables_dir), spec.MEASURES)
    path = scratch_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def bio_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio rows before and after the measure filter."""
    return profiling.filter_counts(_bio(spark, tables_dir), spec.MEASURES)


def bad_measure_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure texts failing the lenient integer test, with their frequency."""
    return profiling.bad_measure_values(_bio(spark, tables_dir), spec.MEASURES)


# -------------------------------------------------------------- table profiles


def duplicate_bio_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio ids held by several distinct rows, with the differing columns."""
    return profiling.duplicate_ids(_bio(spark, tables_dir), "athlete_id", spec.BIO_COLUMNS)


def duplicate_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct scrubbed rows of both database tables."""
    bio = profiling.duplicate_counts(_bio(spark, tables_dir), spec.BIO_TEXT_COLUMNS, spec.BIO_TABLE)
    res = profiling.duplicate_counts(_results(spark, tables_dir), spec.RESULT_TEXT_COLUMNS, spec.RESULTS_TABLE)
    return bio.unionByName(res)


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows whose athlete has no bio row."""
    return profiling.orphan_rows(_results(spark, tables_dir), _bio(spark, tables_dir), "athlete_id")


def country_mismatch_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows whose country matches none of the athlete's bio countries."""
    return profiling.country_mismatches(_results(spark, tables_dir), _bio(spark, tables_dir))


def medal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold, silver and bronze medals per edition and country from silver results."""
    _, res = _silver_tables(spark, tables_dir)
    return profiling.medal_table(res)


def athlete_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One career line per athlete with results."""
    return athletes.careers(_results(spark, tables_dir), _bio(spark, tables_dir))


def relink_orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result row, unknown athlete ids replaced where name and country tell the athlete."""
    return athletes.relink(_results(spark, tables_dir), _bio(spark, tables_dir))


def match_misspelt_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names on results that no bio of their country has, with the bio names they probably misspell."""
    return identities.match_names(_results(spark, tables_dir), _bio(spark, tables_dir))


def athlete_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every athlete id with the person it belongs to."""
    return identities.identities(_bio(spark, tables_dir), _results(spark, tables_dir))


def athlete_count_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows and distinct athletes for every cut by edition, sport and country.

    A summary per edition, sport and country is written first; all cuts come from it.
    """
    path = scratch_dir(spark, "summaries")
    silver = silver_rows(_results(spark, tables_dir), spec.RESULT_TEXT_COLUMNS)
    rollups.athlete_summaries(silver).write.parquet(path)
    return rollups.roll_up(spark.read.parquet(path))


def refresh_bio_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bio table with the athletes of the landing bio files replaced by what those hold.

    Records of the wrong width or without a whole-number id are written to a
    table of their own, with their text, and replace nothing.
    """
    work = scratch_dir(spark, "refresh")
    lines = _lines(spark, tables_dir).where(F.col("file").startswith(f"{spec.BIO_TABLE}/"))
    landing.checked_records(lines, spec.BIO_COLUMNS, "athlete_id").write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    records.where("whole_id IS NULL").select("file", "record_no", "raw").write.parquet(f"{work}/rejected")
    snapshot = records.where("whole_id IS NOT NULL").withColumn("athlete_id", F.col("whole_id"))
    athletes.replace_athletes(_bio(spark, tables_dir), snapshot).write.parquet(f"{work}/{spec.BIO_TABLE}")
    return spark.read.parquet(f"{work}/{spec.BIO_TABLE}")


def scrub_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the scrub changes in each scrubbed column of both tables."""
    bio = profiling.scrub_impact(_bio(spark, tables_dir), spec.BIO_TEXT_COLUMNS, spec.BIO_TABLE)
    res = profiling.scrub_impact(_results(spark, tables_dir), spec.RESULT_TEXT_COLUMNS, spec.RESULTS_TABLE)
    return bio.unionByName(res)


# ------------------------------------------------------------ topic profiles


def _result_records(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "result_messages")


def _enriched_records(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "enriched_messages")


def decode_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results-topic records decoded into key text and the four fields."""
    return msg.decode_results(_result_records(spark, tables_dir))


def malformed_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results-topic records whose key is not a JSON-quoted UUID."""
    return msg.malformed_keys(_result_records(spark, tables_dir))


def message_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results-topic records that are not usable messages, written to a quarantine table."""
    bad = msg.message_problems(_result_records(spark, tables_dir))
    path = scratch_dir(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def repeated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results-topic records sent more than once."""
    return msg.repeated_records(_result_records(spark, tables_dir))


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges, gaps and time ranges per partition of both topics."""
    return msg.partition_offsets(_result_records(spark, tables_dir), _enriched_records(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results-topic records stamped earlier than a lower offset of their partition."""
    return msg.late_records(_result_records(spark, tables_dir))


def stream_lag_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each micro-batch's oldest and newest record waited for its averages."""
    ranges, enriched = read_table(spark, tables_dir, "enrichment_offsets"), read_table(spark, tables_dir, "athlete_enriched")
    return msg.batch_lags(ranges, _result_records(spark, tables_dir), enriched)


def read_enriched_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched topic decoded record by record."""
    return msg.decode_enriched(_enriched_records(spark, tables_dir)).drop("decodable")


def latest_enriched_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every group on the enriched topic."""
    return msg.latest_versions(msg.decode_enriched(_enriched_records(spark, tables_dir)))


def enriched_replayed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group versions received more than once on the enriched topic."""
    return msg.replayed_versions(msg.decode_enriched(_enriched_records(spark, tables_dir)))


def enriched_batch_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates, groups and emitted times per micro-batch key of the enriched topic."""
    return msg.batch_updates(msg.decode_enriched(_enriched_records(spark, tables_dir)))


def enriched_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table as a history of each group's averages, written as a table."""
    path = scratch_dir(spark, "history")
    msg.group_history(read_table(spark, tables_dir, "athlete_enriched")).write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------- enrichment, as batch


def enrich_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded results message with the fields of its matching valid bios."""
    decoded = msg.decode_results(_result_records(spark, tables_dir))
    return enrichment.enrich_messages(decoded, _bio(spark, tables_dir))


def _bio_by_id(bio: DataFrame) -> DataFrame:
    """Per numeric bio id key: all rows, valid rows, valid rows with sex and country."""
    ok = measures_valid(spec.MEASURES)
    return bio.groupBy(id_key(bio, "athlete_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_bio_rows"),
        F.count_if(ok).alias("_valid_rows"),
        F.count_if(ok & F.col("sex").isNotNull() & F.col("country_noc").isNotNull()).alias("_kept_rows"),
    )


def _decoded_with_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = msg.decode_results(_result_records(spark, tables_dir))
    return decoded.withColumn("_id", id_key(decoded, "athlete_id"))


def orphan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded results messages matching no valid bio, with the cause."""
    joined = _decoded_with_key(spark, tables_dir).join(_bio_by_id(_bio(spark, tables_dir)), "_id", "left")
    cause = (
        F.when(F.col("athlete_id").isNull(), F.lit("no_id"))
        .when(F.col("_bio_rows").isNull(), F.lit("no_bio"))
        .when(F.col("_valid_rows") == 0, F.lit("bad_measures"))
    )
    return joined.select("partition", "offset", "athlete_id", cause.alias("cause")).where(F.col("cause").isNotNull())


def enrichment_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the stream's input thins out from records read to rows averaged."""
    joined = _decoded_with_key(spark, tables_dir).join(_bio_by_id(_bio(spark, tables_dir)), "_id", "left")
    valid = F.coalesce(F.col("_valid_rows"), F.lit(0))
    kept = F.coalesce(F.col("_kept_rows"), F.lit(0))
    return joined.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("athlete_id").isNotNull()).alias("with_id"),
        F.count_if(valid > 0).alias("matched"),
        F.coalesce(F.sum(valid), F.lit(0)).cast("long").alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.col("sport").isNotNull(), kept)), F.lit(0)).cast("long").alias("kept_rows"),
    )


# --------------------------------------------------------- publish and stream


def publish_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table published as messages, read back and decoded."""
    topic = Topic("athlete_results", path=scratch_dir(spark, "topic"))
    publish_table(_results(spark, tables_dir), topic)
    return decode_published(read_topic(spark, topic))


def publish_result_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What relinking unknown athletes changes in the published fields, sent to a topic of its own and read back."""
    old = _results(spark, tables_dir)
    topic = Topic("athlete_result_changes", path=scratch_dir(spark, "topic"))
    publish_changes(old, athletes.relink(old, _bio(spark, tables_dir)), topic)
    return decode_changes(read_topic(spark, topic))


def _drain(
    spark: SparkSession,
    source: Topic,
    bio: DataFrame,
    files_per_trigger: int | None = None,
    on_progress=None,
    work: str | None = None,
) -> tuple[enrichment.TableSink, Topic]:
    """Run the enrichment stream over ``source`` until it has read everything.

    Without ``files_per_trigger`` a micro-batch is as large as the bio table asks for.
    """
    work = work or scratch_dir(spark, "enrichment")
    sink_topic = Topic("athlete_enriched", path=f"{work}/enriched_topic")
    table = enrichment.TableSink("athlete_enriched", path=f"{work}/enriched_table")
    query = enrichment.run_enrichment(
        spark, source, bio, sink_topic, table, checkpoint=f"{work}/checkpoint",
        files_per_trigger=files_per_trigger or enrichment.segments_per_batch(spark, source, bio),
        available_now=True, on_progress=on_progress,
    )
    query.awaitTermination()
    return table, sink_topic


def sink_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the enrichment stream over the recorded results topic, then pair
    its enriched-topic records with its enriched-table rows per micro-batch
    and group."""
    work = scratch_dir(spark, "enrichment")
    source = Topic("athlete_results", path=f"{tables_dir.rstrip('/')}/result_messages.parquet")
    table, sink_topic = _drain(spark, source, _bio(spark, tables_dir), work=work)
    return enrichment.compare_sinks(read_topic(spark, sink_topic), table.read(spark), stream_id=f"{work}/checkpoint")


def run_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment stream drained over the recorded results topic; final rows per group."""
    source = Topic("athlete_results", path=f"{tables_dir.rstrip('/')}/result_messages.parquet")
    table, _ = _drain(spark, source, _bio(spark, tables_dir))
    return enrichment.final_versions(table.read(spark)).drop("batch_id")


def running_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded results topic streamed to its end; median height and weight per group."""
    work = scratch_dir(spark, "medians")
    source = Topic("athlete_results", path=f"{tables_dir.rstrip('/')}/result_messages.parquet")
    table = enrichment.TableSink("athlete_medians", path=f"{work}/medians")
    medians.run_medians(spark, source, _bio(spark, tables_dir), table, f"{work}/checkpoint", available_now=True).awaitTermination()
    return medians.latest_medians(table.read(spark))


def results_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded results topic streamed to its end; messages and medals per hour and sport."""
    work = scratch_dir(spark, "hourly")
    source = Topic("athlete_results", path=f"{tables_dir.rstrip('/')}/result_messages.parquet")
    hourly.record_results(spark, source, f"{work}/received", f"{work}/checkpoint", available_now=True).awaitTermination()
    return hourly.hourly_counts(spark.read.parquet(f"{work}/received"))


def stream_means_from_tables(
    spark: SparkSession, tables_dir: str, segment_records: int = 20_000, segments_per_trigger: int | None = None
) -> DataFrame:
    """Publish the results table, drain the enrichment stream, return final means.

    ``segment_records`` bounds a topic segment and ``segments_per_trigger`` a
    micro-batch; without it, micro-batches grow with the bio table.
    """
    work = scratch_dir(spark, "enrichment")
    source = Topic("athlete_results", path=f"{work}/results_topic")
    publish_table(_results(spark, tables_dir), source, records_per_segment=segment_records)
    table, _ = _drain(spark, source, _bio(spark, tables_dir), files_per_trigger=segments_per_trigger, work=work)
    return enrichment.final_versions(table.read(spark)).drop("batch_id")


def _table_as_messages(results: DataFrame) -> DataFrame:
    """Result rows as decoded messages, which is what publishing round-trips to."""
    return results.select("country_noc", F.col("athlete_id").cast("double").alias("athlete_id"), "sport", "medal")


def stream_final_means(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Final stream means computed as one batch over the results table.

    Equal to draining the stream over the published table, since the means
    do not depend on micro-batch boundaries.
    """
    return enrichment.running_means(_table_as_messages(_results(spark, tables_dir)), _bio(spark, tables_dir), at)


def encode_enriched_values(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Each final stream group encoded as an enriched-topic JSON value, all stamped ``at`` (now by default)."""
    final = stream_final_means(spark, tables_dir, at)
    return final.select(*spec.GROUP_KEYS, encode_json(*spec.AVERAGE_COLUMNS).alias("value"))


def batch_vs_stream_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch gold and final stream means side by side per group."""
    batch = gold_from_tables(spark, tables_dir).select(
        *[F.col(k).alias(f"b_{k}") for k in spec.GROUP_KEYS],
        F.col("avg_height").alias("batch_height"),
        F.col("avg_weight").alias("batch_weight"),
    )
    stream = stream_final_means(spark, tables_dir).select(
        *[F.col(k).alias(f"s_{k}") for k in spec.GROUP_KEYS],
        F.coalesce(F.col("medal"), F.lit("None")).alias("s_medal_key"),
        F.col("avg_height").alias("stream_height"),
        F.col("avg_weight").alias("stream_weight"),
    )
    cond = (
        (batch["b_sport"] == stream["s_sport"])
        & (batch["b_medal"] == stream["s_medal_key"])
        & (batch["b_sex"] == stream["s_sex"])
        & (batch["b_country_noc"] == stream["s_country_noc"])
    )
    joined = batch.join(stream, cond, "full_outer")
    in_batch = F.col("b_sport").isNotNull()
    in_stream = F.col("s_sport").isNotNull()
    side = F.when(in_batch & in_stream, "both").when(in_batch, "batch_only").otherwise("stream_only")
    return joined.select(
        *[F.when(in_batch, F.col(f"b_{k}")).otherwise(F.col(f"s_{k}")).alias(k) for k in spec.GROUP_KEYS],
        "batch_height", "batch_weight", "stream_height", "stream_weight", side.alias("side"),
    )

