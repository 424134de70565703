"""Hand-derived golden results on a ten-row input.

The bio rows cover scrubbing, a duplicate that only appears after
scrubbing, fractional and bad measures, a null sex and missing measures; the
result rows cover an unknown athlete, repeats, a country that differs from
the bio's and a null sport.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from podium import spec
from podium.operators.cleaning import silver_rows
from podium.plans.medallion import gold_frame
from podium.plans.publish import publish_table
from podium.sources.topic import Topic
from podium.streaming import enrichment

# Bio and result rows made up for the test.
BIO = [
    (1, "Zoë O'Neil-Ray", "Female", "171", "60.5", "UKR"),
    (1, "Zo O'NeilRay", "Female", "171", "60.5", "UKR"),
    (2, "Ann", "Female", "180", "72.5", "UKR"),
    (3, "Bo", "Male", "190", "60-65", "USA"),
    (4, "Cy", None, "160", "50", "FRA"),
    (5, "Di", "Female", None, None, "GER"),
]

RESULTS = [
    (1, "UKR", "Judo", "A", "Gold"),
    (2, "UKR", "Judo", "A", "Gold"),
    (3, "USA", "Cross-Country", "A", None),
    (9, "UKR", "Judo", "A", "Gold"),
    (2, "UKR", "Judo", "B", "Gold"),
    (2, "UKR", "Judo", "B", "Gold"),
    (2, "POL", "Cross-Country", "A", None),
    (4, "FRA", "Judo", "A", "Silver"),
    (5, "GER", "Judo", "A", "Bronze"),
    (1, "UKR", None, "A", "Gold"),
]


def bio_frame(spark, id_type="string"):
    rows = [(str(i) if id_type == "string" else i, n, s, None, h, w, None, c, None, None) for i, n, s, h, w, c in BIO]
    schema = ", ".join(f"{c} {id_type if c == 'athlete_id' else 'string'}" for c in spec.BIO_COLUMNS)
    return spark.createDataFrame(rows, schema)


def results_frame(spark, id_type="string"):
    rows = [(str(i) if id_type == "string" else i, None, c, s, e, None, None, m) for i, c, s, e, m in RESULTS]
    schema = ", ".join(f"{c} {id_type if c == 'athlete_id' else 'string'}" for c in spec.RESULT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_golden_gold(spark):
    bio = silver_rows(bio_frame(spark), spec.BIO_TEXT_COLUMNS)
    res = silver_rows(results_frame(spark), spec.RESULT_TEXT_COLUMNS)
    assert bio.count() == 5 and res.count() == 9
    got = {
        (r.sport, r.medal, r.sex, r.country_noc): (r.avg_height, r.avg_weight)
        for r in gold_frame(bio, res).collect()
    }
    assert got == {
        ("Judo", "Gold", "Female", "UKR"): (177.0, 68.5),
        ("CrossCountry", "None", "Male", "USA"): (190.0, None),
        ("Judo", "Silver", "None", "FRA"): (160.0, 50.0),
        ("Judo", "Bronze", "Female", "GER"): (None, None),
        ("None", "Gold", "Female", "UKR"): (171.0, 60.5),
    }


def test_golden_stream_changelog(spark):
    """Four messages per micro-batch; each leg restarts from the checkpoint."""
    work = tempfile.mkdtemp(prefix="golden-stream-")
    source = Topic("athlete_results", path=os.path.join(work, "results"))
    sink = Topic("athlete_enriched", path=os.path.join(work, "enriched"))
    table = enrichment.TableSink("athlete_enriched", path=os.path.join(work, "table"))
    bio = bio_frame(spark, "bigint")
    results = results_frame(spark, "bigint").withColumn("_pos", F.monotonically_increasing_id())
    ordered = [r for r in results.orderBy("_pos").drop("_pos").collect()]
    schema = results_frame(spark, "bigint").schema
    for start in range(0, len(ordered), 4):
        publish_table(spark.createDataFrame(ordered[start:start + 4], schema), source, partitions=1)
        query = enrichment.run_enrichment(
            spark, source, bio, sink, table, checkpoint=os.path.join(work, "checkpoint"), available_now=True
        )
        query.awaitTermination()
    rows = table.read(spark).collect()
    got = sorted((r.batch_id, r.sport, r.medal, r.sex, r.country_noc, round(r.avg_height, 6), round(r.avg_weight, 6))
                 for r in rows)
    assert got == sorted([
        (0, "Judo", "Gold", "Female", "UKR", 174.0, 64.5),
        (1, "Judo", "Gold", "Female", "UKR", 176.4, 67.7),
        (1, "Cross-Country", None, "Female", "UKR", 180.0, 72.5),
    ])
    topic_rows = spark.read.parquet(sink.path).collect()
    assert len(topic_rows) == 3
    keys = {r.key.decode() for r in topic_rows}
    assert len(keys) == 2 and all(len(k) == 36 for k in keys)
