"""Lake replacement and resume, publishing round trips, stream restarts,
and the shape of the physical plans."""

from __future__ import annotations

import os
import tempfile

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from podium import spec
from podium.functions import KAFKA_RECORD_SCHEMA
from podium.plans import jobs, medallion
from podium.plans.publish import decode_published, publish_table
from podium.sources.lake import Lake, new_run_id
from podium.sources.tables import read_table
from podium.sources.topic import Topic, read_topic
from podium.streaming import enrichment


def _lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="lake-"))


def test_uncommitted_version_is_invisible(spark):
    lake = _lake(spark)
    run = new_run_id()
    path, n = lake.write(spark.range(5), "silver", "t", run)
    assert n == 5
    try:
        lake.read("silver", "t")
        raise AssertionError("an uncommitted table was visible")
    except FileNotFoundError:
        pass
    lake.commit("silver", {"t": (path, n)}, run)
    assert lake.read("silver", "t").count() == 5
    path2, n2 = lake.write(spark.range(2), "silver", "t", new_run_id())
    assert lake.read("silver", "t").count() == 5
    lake.commit("silver", {"t": (path2, n2)}, "later")
    assert Lake(spark, lake.root).read("silver", "t").count() == 2


def test_resumed_medallion_equals_one_run(spark, tiny):
    lines = read_table(spark, tiny, "landing_lines")
    straight = _lake(spark)
    medallion.run_medallion(straight, lines)
    resumed = _lake(spark)
    medallion.run_medallion(resumed, lines)
    run = new_run_id()
    medallion.run_medallion(resumed, lines, run_id=run, stop_after="bronze")
    resumed.write(resumed.read("bronze", spec.BIO_TABLE).limit(2), "silver", spec.BIO_TABLE, run)
    counts = medallion.run_medallion(resumed, lines, run_id=run)
    assert set(counts) == {"silver", "gold"}
    a = {(r.layer, r.table): r.rows for r in straight.table_rows().collect()}
    b = {(r.layer, r.table): r.rows for r in Lake(spark, resumed.root).table_rows().collect()}
    assert a == b
    cols = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]
    assert sorted(straight.read("gold", "avg_stats").select(cols).collect()) == sorted(
        resumed.read("gold", "avg_stats").select(cols).collect()
    )


def test_failed_stage_stops_the_run(spark, tiny):
    lines = read_table(spark, tiny, "landing_lines").where(F.col("file").startswith("athlete_bio/"))
    lake = _lake(spark)
    try:
        medallion.run_medallion(lake, lines)
        raise AssertionError("expected a failure")
    except medallion.StageFailed as exc:
        assert exc.stage == "bronze"
    assert lake.current() == {}


def test_publish_round_trip(spark, tiny):
    topic = Topic("athlete_results", path=tempfile.mkdtemp(prefix="topic-") + "/t")
    results = read_table(spark, tiny, spec.RESULTS_TABLE)
    publish_table(results, topic, partitions=3)
    publish_table(results, topic, partitions=3)
    records = read_topic(spark, topic)
    decoded = decode_published(records)
    want = results.select(*spec.MESSAGE_FIELDS)
    assert decoded.select(*spec.MESSAGE_FIELDS).exceptAll(want.unionAll(want)).count() == 0
    assert want.unionAll(want).exceptAll(decoded.select(*spec.MESSAGE_FIELDS)).count() == 0
    assert decoded.select("key").distinct().count() == 2 * results.count()


def _final(table, spark):
    cols = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]
    rows = enrichment.final_versions(table.read(spark)).select(cols).collect()
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_stream_final_state_ignores_batching_and_failures(spark, small):
    work = tempfile.mkdtemp(prefix="stream-")
    recorded = spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(os.path.join(small, "result_messages.parquet"))
    segmented = Topic("athlete_results", path=os.path.join(work, "segments"))
    recorded.write.option("maxRecordsPerFile", 700).parquet(segmented.path)
    bio = read_table(spark, small, spec.BIO_TABLE)

    def drain(source, name, files=None, hook=None, legs=1):
        table = enrichment.TableSink("t", path=os.path.join(work, name, "table"))
        sink = Topic("athlete_enriched", path=os.path.join(work, name, "topic"))
        for _ in range(legs):
            q = enrichment.run_enrichment(spark, source, bio, sink, table, os.path.join(work, name, "ck"),
                                          files_per_trigger=files, available_now=True, on_progress=hook)
            try:
                q.awaitTermination()
                break
            except StreamingQueryException:
                continue
        return table

    one = drain(Topic("r", path=os.path.join(small, "result_messages.parquet")), "one")
    failures = {1: "topic", 3: "table"}

    def hook(batch_id, step):
        if failures.get(batch_id) == step:
            del failures[batch_id]
            raise RuntimeError("failure made up for the test")

    many = drain(segmented, "many", files=1, hook=hook, legs=4)
    assert not failures
    batches = many.read(spark).select("batch_id").distinct().count()
    assert batches > 3
    assert _final(one, spark) == _final(many, spark)
    batch = jobs.enrichment.running_means(jobs.msg.decode_results(recorded), bio)
    want = sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r)
         for r in batch.select("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight").collect()),
        key=repr,
    )
    assert _final(one, spark) == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_without_python_workers(spark, tiny):
    plan = _plan(jobs.dedup_scrubbed_bio(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profiles_read_only_needed_columns(spark, tiny):
    plan = _plan(jobs.bio_filter_counts(spark, tiny))
    assert "ReadSchema: struct<height:string,weight:string>" in plan


def test_filters_reach_the_scan(spark, tiny):
    lines = read_table(spark, tiny, "landing_lines").where(F.col("file").startswith("athlete_bio/"))
    plan = _plan(medallion.landing.default_record_lines(lines))
    assert "PushedFilters: [" in plan and "StringStartsWith(file,athlete_bio/)" in plan


def test_gold_needs_no_python(spark, tiny):
    plan = _plan(jobs.gold_from_tables(spark, tiny))
    assert "Python" not in plan


def test_sinks_agree_after_a_failure_between_them(spark, small):
    work = tempfile.mkdtemp(prefix="sinks-")
    recorded = spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(os.path.join(small, "result_messages.parquet"))
    source = Topic("athlete_results", path=os.path.join(work, "segments"))
    recorded.repartition(4).write.parquet(source.path)
    bio = read_table(spark, small, spec.BIO_TABLE)
    sink = Topic("athlete_enriched", path=os.path.join(work, "topic"))
    table = enrichment.TableSink("t", path=os.path.join(work, "table"))
    checkpoint = os.path.join(work, "ck")
    failures = {1: "topic"}

    def hook(batch_id, step):
        if failures.get(batch_id) == step:
            del failures[batch_id]
            raise RuntimeError("failure made up for the test")

    for _ in range(2):
        q = enrichment.run_enrichment(spark, source, bio, sink, table, checkpoint, files_per_trigger=1,
                                      available_now=True, on_progress=hook)
        try:
            q.awaitTermination()
            break
        except StreamingQueryException:
            continue
    rows = enrichment.compare_sinks(read_topic(spark, sink), table.read(spark), checkpoint).collect()
    assert rows and all(r.status == "same" for r in rows)
    redone = [r for r in rows if r.batch_id == 1]
    assert redone and all(r.topic_copies == 2 and r.table_copies == 1 for r in redone)
    assert all(r.topic_copies == 1 and r.table_copies == 1 for r in rows if r.batch_id != 1)


def test_frozen_dimension_gives_the_same_means_and_no_dimension_shuffle(spark, tiny):
    recorded = spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(os.path.join(tiny, "result_messages.parquet"))
    bio = read_table(spark, tiny, spec.BIO_TABLE)
    work = tempfile.mkdtemp(prefix="frozen-")
    table = enrichment.TableSink("t", path=os.path.join(work, "table"))
    q = enrichment.run_enrichment(
        spark, Topic("r", path=os.path.join(tiny, "result_messages.parquet")), bio,
        Topic("e", path=os.path.join(work, "topic")), table, os.path.join(work, "ck"),
        available_now=True, cache_dimension=True,
    )
    q.awaitTermination()
    batch = jobs.enrichment.running_means(jobs.msg.decode_results(recorded), bio)
    want = sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r)
         for r in batch.select("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight").collect()),
        key=repr,
    )
    assert _final(table, spark) == want
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frozen = enrichment.cached_bio_sums(bio)
        df = enrichment.running_means(jobs.msg.decode_results(recorded), bio, dim_sums=frozen)
        df.collect()
        lines = _plan(df).splitlines()
        scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
        assert "Exchange" not in lines[scan - 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_scratch_folders_live_under_the_session_checkpoint_location(spark):
    from podium.sources.lake import scratch_dir

    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b
    assert a.startswith(base.rstrip("/") + "/x-") and b.startswith(base.rstrip("/") + "/x-")


def test_restart_of_a_drained_stream_emits_nothing_old(spark, tiny):
    work = tempfile.mkdtemp(prefix="drained-")
    source = Topic("r", path=os.path.join(tiny, "result_messages.parquet"))
    bio = read_table(spark, tiny, spec.BIO_TABLE)
    sink = Topic("e", path=os.path.join(work, "topic"))
    table = enrichment.TableSink("t", path=os.path.join(work, "table"))
    counts = []
    for _ in range(2):
        q = enrichment.run_enrichment(spark, source, bio, sink, table, os.path.join(work, "ck"), available_now=True)
        q.awaitTermination()
        counts.append((table.read(spark).count(), read_topic(spark, sink).count()))
    assert counts[0][0] > 0 and counts[1] == counts[0]


def test_publishing_to_a_topic_of_many_partitions(spark, tiny, tmp_path):
    topic = Topic("athlete_results", path=str(tmp_path / "topic"))
    spark.range(5000).select(F.lit("athlete_results").alias("topic"), F.col("id").cast("int").alias("partition")).coalesce(1).write.parquet(topic.path)
    results = read_table(spark, tiny, spec.RESULTS_TABLE)
    publish_table(results, topic)
    assert read_topic(spark, topic).count() == 5000 + results.count()


def test_resume_rebuilds_everything_after_the_first_stale_stage(spark, tmp_path):
    """Run A stops after silver, run B replaces bronze, and A is resumed. The landing rows are made up."""
    head = {"athlete_bio": "athlete_id,name,sex,born,height,weight,country,country_noc,description,special_notes",
            "athlete_event_results": "athlete_id,edition,country_noc,sport,event,athlete,pos,medal"}

    def lines(height):
        bio, results = "athlete_bio/p.csv", "athlete_event_results/p.csv"
        rows = [(bio, 1, head["athlete_bio"]), (bio, 2, f"1,Ann,Female,,{height},50,Here,AAA,,"),
                (results, 1, head["athlete_event_results"]), (results, 2, "1,2000 Summer Games,AAA,Judo,E,Ann,1,Gold")]
        return spark.createDataFrame(rows, "file string, line_no bigint, line string")

    lake = Lake(spark, str(tmp_path / "lake"))
    medallion.run_medallion(lake, lines(150), run_id="a", stop_after="silver")
    medallion.run_medallion(lake, lines(160), run_id="b", stop_after="bronze")
    medallion.run_medallion(lake, lines(170), run_id="a")
    gold = lake.read("gold", "avg_stats").collect()
    assert [(r.sport, r.avg_height, r.avg_weight) for r in gold] == [("Judo", 170.0, 50.0)]


def test_ids_above_the_exact_double_range_meet(spark):
    big = 9007199254740993
    bio = spark.createDataFrame([(big, "Female", "AAA", "170", "60")], "athlete_id bigint, sex string, country_noc string, height string, weight string")
    messages = spark.createDataFrame([(float(big), "Judo", None)], "athlete_id double, sport string, medal string")
    assert [r.avg_height for r in enrichment.running_means(messages, bio).collect()] == [170.0]
