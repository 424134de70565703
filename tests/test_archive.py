"""Archiving a topic by day. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from podium import spec
from podium.functions import KAFKA_RECORD_SCHEMA
from podium.operators.messages import decode_results
from podium.sources.topic import Topic, read_topic
from podium.streaming import archive as archives
from podium.streaming import enrichment

UTC = dt.timezone.utc


def records(count: int) -> list[tuple]:
    """Records of four days in no order, with null, empty, cut-off and repeated values."""
    rng = random.Random(count)
    start = dt.datetime(2026, 5, 1, 18, 29, tzinfo=UTC)
    values = [None, b"", b'{"cut', b"\xff\x00", *(json.dumps({"country_noc": "x", "athlete_id": i, "sport": "Judo", "medal": None}).encode() for i in range(4))]
    times = [start + dt.timedelta(minutes=rng.randrange(4000)) for _ in range(count)]
    return [(rng.choice([None, b"k"]), rng.choice(values), "results", n % 3, n // 3, t, 0) for n, t in enumerate(times)]


def as_set(rows) -> Counter:
    def plain(v):
        return bytes(v) if isinstance(v, bytearray) else v.timestamp() if isinstance(v, dt.datetime) else v

    return Counter(tuple(plain(v) for v in r) for r in rows)


@pytest.fixture
def kolkata(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def drain(archive, source, failures=()) -> None:
    """Run the archive to the source's end, with a failure after each given step of a micro-batch."""
    left = dict(failures)

    def fail(batch_id: int, step: str) -> None:
        if left.get(batch_id) == step:
            del left[batch_id]
            raise RuntimeError("stopped by the test")

    for _ in range(len(left) + 1):
        try:
            archives.run_archive(archive, source, files_per_trigger=1, available_now=True, on_progress=fail).awaitTermination()
        except StreamingQueryException as failure:
            assert "stopped by the test" in str(failure)
    assert not left


def test_each_record_is_archived_once_despite_failures(spark, tmp_path, monkeypatch, kolkata):
    monkeypatch.setattr(archives, "MERGED", 3)
    sent = records(90)
    source = Topic("results", path=f"{tmp_path}/topic")
    archive = archives.TopicArchive(spark, f"{tmp_path}/archive")
    assert archive.read().count() == 0
    spark.createDataFrame(sent, KAFKA_RECORD_SCHEMA).repartition(9).write.parquet(source.path)
    drain(archive, source, {1: "records", 3: "commit", 5: "merge"})

    want = as_set((r[5].date(), *r) for r in sent)
    assert as_set(archive.read().collect()) == want
    per_day = Counter(w.day for w in archive.writes())
    assert len(per_day) == 4 and max(per_day.values()) <= 4  # Nine micro-batches: at most two writes of two levels.
    assert len(archive.merge(archive.writes())) == len(archive.writes()) == 4
    assert as_set(archive.read().collect()) == want
    assert {r.day.isoformat() for r in archive.read("2026-05-02", "2026-05-03").collect()} == {"2026-05-02", "2026-05-03"}

    late = [(None, b"late", "results", 0, 99, sent[0][5], 0), (None, b"no time", "results", 0, 100, None, 0)]
    spark.createDataFrame(late, KAFKA_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source.path)
    drain(archive, source)
    assert as_set(archive.read().collect()) == want + as_set([(late[0][5].date(), *late[0]), (None, *late[1])])


def test_an_archive_replays_like_its_topic(spark, tmp_path):
    source = Topic("results", path=f"{tmp_path}/topic")
    spark.createDataFrame(records(60), KAFKA_RECORD_SCHEMA).repartition(2).write.parquet(source.path)
    archive = archives.TopicArchive(spark, f"{tmp_path}/archive")
    with pytest.raises(FileNotFoundError):
        archive.as_topic("results")
    drain(archive, source)
    bio = spark.createDataFrame(
        [(1, "Male", "NOR", "180", "80"), (2, "Male", "NOR", "171", "64")], "athlete_id bigint, sex string, country_noc string, height string, weight string"
    )
    table = enrichment.TableSink("enriched", path=f"{tmp_path}/table")
    enrichment.run_enrichment(
        spark, archive.as_topic("results"), bio, Topic("enriched", path=f"{tmp_path}/enriched"), table, f"{tmp_path}/checkpoint", available_now=True
    ).awaitTermination()
    columns = [*spec.GROUP_KEYS, "avg_height", "avg_weight"]
    want = enrichment.running_means(decode_results(read_topic(spark, source)), bio).select(columns).collect()
    assert len(want) == 1 and enrichment.final_versions(table.read(spark)).select(columns).collect() == want
