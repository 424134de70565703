"""Streams that follow the bio table, keep medians, and commit both sinks at once. All rows are made up for the tests."""

from __future__ import annotations

import json
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from podium import spec
from podium.functions import KAFKA_RECORD_SCHEMA
from podium.operators.messages import decode_results
from podium.plans import jobs
from podium.sources.topic import Topic, read_topic
from podium.streaming import atomic, enrichment, medians, refreshed

BIO = "athlete_id bigint, sex string, country_noc string, height string, weight string"
AVERAGES = (*spec.GROUP_KEYS, "avg_height", "avg_weight")


def send(spark, topic: Topic, messages: list[tuple]) -> None:
    values = [json.dumps({"country_noc": "x", "athlete_id": i, "sport": s, "medal": m}) for i, s, m in messages]
    rows = [(None, v.encode(), "results", 0, n, None, 0) for n, v in enumerate(values)]
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic.path)


def rounded(df) -> set:
    return {tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.select(*AVERAGES).collect()}


@pytest.fixture
def sinks(tmp_path):
    return Topic("enriched", path=f"{tmp_path}/topic"), enrichment.TableSink("enriched", path=f"{tmp_path}/table"), f"{tmp_path}/commits"


def test_means_follow_a_refreshed_bio(spark, tmp_path, sinks):
    topic, table, commits = sinks
    source = Topic("results", path=f"{tmp_path}/results")
    old = [(1, "Male", "NOR", "180", "80"), (1, "Male", "NOR", "182", "80"), (2, "Female", "SWE", "170.5", "."), (3, "Male", "NOR", "x", "1"), (4, "Male", "FIN", "150", "50")]
    new = [(1, "Female", "NOR", "181", "70"), (2, "Female", "SWE", "170.5", "."), (3, "Male", "NOR", "190", "90"), (4, "Male", "FIN", "tall", "50")]
    rng = random.Random(2)
    events = [(rng.choice([1, 2, 3, 4, 9, None]), rng.choice(["Judo", "Golf", None]), rng.choice(["Gold", None])) for _ in range(60)]
    before, after = spark.createDataFrame(old, BIO), spark.createDataFrame(new, BIO)
    for messages, versions in ((events[:40], (None, before)), (events[40:], (before, after)), ([(1, "Judo", None)], (after, after))):
        send(spark, source, messages)
        refreshed.publish_bio_changes(*versions, f"{tmp_path}/bios")
        refreshed.run_shares(spark, source, f"{tmp_path}/bios", f"{tmp_path}/shares", f"{tmp_path}/one", 1, available_now=True).awaitTermination()
        fan_out = atomic.AtomicFanOut(topic, table, commits)
        refreshed.run_refreshed_means(spark, f"{tmp_path}/shares", fan_out, f"{tmp_path}/two", available_now=True).awaitTermination()
        want = enrichment.running_means(decode_results(read_topic(spark, source)), versions[1])
        visible = atomic.visible_table(spark, table, commits)
        assert rounded(refreshed.standing_groups(visible)) == rounded(want)
    gone = visible.where("joined_rows = 0")
    assert {r.country_noc for r in gone.collect()} == {"FIN"}
    told = read_topic(spark, topic).where(F.col("value").cast("string").contains('"joined_rows":0')).count()
    assert told == gone.count()


def test_athletes_of_a_bucket_share_one_change(spark, tmp_path):
    source = Topic("results", path=f"{tmp_path}/results")
    paths = [f"{tmp_path}/{x}" for x in ("bios", "shares", "one")]
    old = spark.createDataFrame([(i, "Male", "NOR", "180", "70") for i in range(40)], BIO)
    new = spark.createDataFrame([(i, "Male", "NOR" if i else "SWE", "190", "70") for i in range(40)], BIO)
    for versions in ((None, old), (old, new)):
        send(spark, source, [(i, "Judo", None) for i in range(40)])
        refreshed.publish_bio_changes(*versions, paths[0])
        refreshed.run_shares(spark, source, *paths, 64, available_now=True, buckets=1).awaitTermination()
    shares = spark.read.parquet(paths[1]).select("country_noc", "joined_rows", "_sum_height").collect()
    assert {tuple(r) for r in shares} == {("NOR", 40, 7200.0), ("NOR", 38, 78 * 190.0 - 7200), ("SWE", 2, 380.0)} and len(shares) == 3


def test_both_sinks_show_the_same_batches(spark, tmp_path, sinks):
    topic, table, commits = sinks
    source = Topic("results", path=f"{tmp_path}/results")
    bio = spark.createDataFrame([(i, "Male", "NOR", str(170 + i), "70") for i in range(5)], BIO)
    steps = ["topic", "table", "commit"]
    for step in range(4):
        send(spark, source, [(i, "Judo", None) for i in range(step, 5)])
    failures = dict(enumerate(steps))

    def fail(batch_id, step):
        if failures.get(batch_id) == step:
            del failures[batch_id]
            raise RuntimeError("failure made up for the test")

    means = enrichment.running_means(decode_results(enrichment.stream_topic(spark, source, files_per_trigger=1)), bio)
    for attempt in range(4):
        fan_out = atomic.AtomicFanOut(topic, table, commits, fail)
        writer = means.writeStream.outputMode("update").foreachBatch(fan_out).option("checkpointLocation", f"{tmp_path}/checkpoint")
        query = writer.trigger(availableNow=True).start()
        if attempt < 3:
            with pytest.raises(StreamingQueryException):
                query.awaitTermination()
        else:
            query.awaitTermination()
        if table_exists := (tmp_path / "table").exists():
            shown = [{r.batch_id for r in rows.collect()} for rows in (atomic.visible_topic(spark, topic, commits), atomic.visible_table(spark, table, commits))]
            assert shown[0] == shown[1] == set(range(attempt if attempt < 2 else 3 if attempt == 2 else 4))
    assert table_exists
    newest = [atomic.newest_versions(rows, "").collect() for rows in (atomic.visible_topic(spark, topic, commits), atomic.visible_table(spark, table, commits))]
    assert newest[0] == newest[1] and newest[0][0].versions == newest[0][0].batches == 4
    assert table.read(spark).count() > 4  # Attempts that failed are there, but hidden.


def test_a_drain_reads_the_bio_table_few_times(spark, tmp_path):
    source = Topic("results", path=f"{tmp_path}/results")
    messages = [json.dumps({"athlete_id": i, "sport": "Judo"}).encode() for i in range(60)]
    rows = [(None, v, "results", 0, n, None, 0) for n, v in enumerate(messages)]
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).coalesce(1).write.option("maxRecordsPerFile", 2).parquet(source.path)
    bio = spark.createDataFrame([(i, "Male", "NOR", "180", "70") for i in range(50)], BIO)
    batches = []
    table, _ = jobs._drain(spark, source, bio, on_progress=lambda batch_id, step: batches.append(batch_id), work=f"{tmp_path}/work")
    assert set(batches) == {0, 1}
    assert [r.avg_height for r in enrichment.final_versions(table.read(spark)).collect()] == [180.0]


def test_a_stream_broadcasts_neither_messages_nor_bios(spark, tmp_path, sinks):
    topic, table, _ = sinks
    source = Topic("results", path=f"{tmp_path}/results")
    send(spark, source, [(1, "Judo", None)])
    bio = spark.createDataFrame([(1, "Male", "NOR", "180", "70")], BIO)
    query = enrichment.run_enrichment(spark, source, bio, topic, table, f"{tmp_path}/checkpoint", available_now=True)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_stream_parses_each_message_in_one_place(spark, tmp_path, sinks):
    topic, table, _ = sinks
    source = Topic("results", path=f"{tmp_path}/results")
    send(spark, source, [(1, "Judo", None)])
    bio = spark.createDataFrame([(1, "Male", "NOR", "180", "70")], BIO)
    query = enrichment.run_enrichment(spark, source, bio, topic, table, f"{tmp_path}/checkpoint", available_now=True)
    query.awaitTermination()
    # Once to see that the value is one whole object, once for its fields.
    assert query._jsq.explainInternal(False).count("from_json(") == 2


def test_state_has_no_more_partitions_than_cores(spark, tmp_path, sinks):
    topic, table, _ = sinks
    source = Topic("results", path=f"{tmp_path}/results")
    send(spark, source, [(1, "Judo", None), (2, "Golf", "Gold")])
    bio = spark.createDataFrame([(1, "Male", "NOR", "180", "70"), (2, "Male", "NOR", "170", "60")], BIO)
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 3))
    try:
        enrichment.run_enrichment(spark, source, bio, topic, table, f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]) == cores
    assert {r.avg_height for r in enrichment.final_versions(table.read(spark)).collect()} == {180.0, 170.0}


def test_medians_of_stream_and_table_agree(spark, tmp_path):
    rng = random.Random(6)
    bios = [(i, rng.choice(["Male", "Female"]), "NOR", str(rng.choice([150 + i % 60, 1800])), rng.choice(["70.5", "."])) for i in range(300)]
    bio = spark.createDataFrame(bios + [(300, None, "NOR", "1", "1")], BIO)
    source = Topic("results", path=f"{tmp_path}/results")
    events = [(rng.randrange(310), rng.choice(["Judo"] * 9 + ["Golf"]), None) for _ in range(900)]
    for part in range(3):
        send(spark, source, events[part::3])
    table = enrichment.TableSink("medians", path=f"{tmp_path}/medians")
    medians.run_medians(spark, source, bio, table, f"{tmp_path}/checkpoint", 1, available_now=True).awaitTermination()
    values = defaultdict(lambda: ([], []))
    for i, sport, _ in events:
        if i < 300:
            _, sex, _, height, weight = bios[i]
            values[sport, sex][0].append(float(height))
            values[sport, sex][1].extend([float(weight)] if weight != "." else [])
    for rows in (medians.latest_medians(table.read(spark)), medians.running_medians(decode_results(read_topic(spark, source)), bio)):
        got = rows.collect()
        assert {(r.sport, r.sex) for r in got} == set(values)
        for r in got:
            heights, weights = values[r.sport, r.sex]
            assert (r.heights, r.weights) == (len(heights), len(weights))
            assert sum(h < r.median_height for h in heights) <= 0.51 * len(heights) >= sum(h > r.median_height for h in heights)
            assert r.median_weight == (statistics.median(weights) if weights else None)
