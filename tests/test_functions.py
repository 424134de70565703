"""Edge vectors for the scalar rules: lenient numbers, the scrub, JSON."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions import (
    batch_key,
    decode_json,
    encode_json,
    encode_json_with_nulls,
    is_quoted_uuid,
    lenient_double,
    lenient_int,
    row_key,
    scrub_text,
)

INT_VECTORS = [
    ("180", 180), (" 182", 182), ("180 ", 180), ("\t72\n", 72), ("72.5", 72), ("72.", 72), (".5", 0),
    (".", 0), ("-3", -3), ("+7", 7), ("-.5", 0), ("+.", 0), ("007", 7), ("1e2", None), ("NaN", None),
    ("72d", None), ("1_000", None), ("2147483647", 2147483647), ("2147483648", None),
    ("-2147483648", -2147483648), ("60-65", None), ("60, 65", None), ("1,80", None), ("72 kg", None),
    ("", None), ("+", None), ("n/a", None), (None, None),
]

DOUBLE_VECTORS = [
    ("180", 180.0), ("72.5", 72.5), (".5", 0.5), ("1e2", 100.0), ("72d", 72.0), ("72f", 72.0), (" 182", 182.0),
    ("-3", -3.0), ("Infinity", math.inf), ("-inf", -math.inf), ("INF", math.inf), ("60-65", None),
    ("60, 65", None), ("72 kg", None), ("1,80", None), ("1_000", None), (".", None), ("", None), (None, None),
]


def test_lenient_int_vectors(spark):
    df = spark.createDataFrame(INT_VECTORS, "v string, want int")
    for r in df.select("v", "want", lenient_int("v").alias("got")).collect():
        assert r.got == r.want, r.v


def test_lenient_double_vectors(spark):
    df = spark.createDataFrame(DOUBLE_VECTORS, "v string, want double")
    for r in df.select("v", "want", lenient_double("v").alias("got")).collect():
        assert r.got == r.want, r.v
    nan = spark.createDataFrame([("NaN",), ("nan",)], "v string").select(lenient_double("v").alias("x")).collect()
    assert all(math.isnan(r.x) for r in nan)


SCRUB_VECTORS = [
    ("Zoë O'Neil-Ray", "Zo O'NeilRay"),
    ("4 × 100 m, Men", "4  100 m, Men"),
    ("=5", "5"),
    ("5 r1/3", "5 r13"),
    ("3x3 (A/B)", "3x3 AB"),
    ("a\tb\nc", "abc"),
    ("Київ", ""),
    ('say "hi", ok.', 'say "hi", ok.'),
    (None, "None"),
]


def test_scrub_vectors_and_idempotence(spark):
    df = spark.createDataFrame(SCRUB_VECTORS, "v string, want string")
    rows = df.select("want", scrub_text("v").alias("once"), scrub_text(scrub_text("v")).alias("twice")).collect()
    for r in rows:
        assert r.once == r.want
        assert r.twice == r.once


def test_scrub_keeps_null_when_asked(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(scrub_text("v", None).alias("s")).first().s is None


SCHEMA = T.StructType([T.StructField("k", T.DoubleType()), T.StructField("g", T.StringType())])


@pytest.mark.parametrize(
    "text,want",
    [
        ('{"k":7,"g":"a"}', (7.0, "a")),
        ('{"k":7.0,"g":"a"}', (7.0, "a")),
        ('{"k":"7","g":"a"}', (None, "a")),
        ('{"K":7,"g":"a"}', (None, "a")),
        ('{"g":"a","z":1}', (None, "a")),
        ('{"k":9007199254740993}', (9007199254740992.0, None)),
        ("{bad", (None, None)),
        ("", None),
        (None, None),
    ],
)
def test_decode_json_vectors(spark, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(decode_json("v", SCHEMA).alias("m")).first().m
    if want is None:
        assert got is None or (got.k is None and got.g is None)
    else:
        assert (got.k, got.g) == want


def test_json_encodings_differ_on_nulls(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    row = df.select(encode_json("x", "y").alias("dropped"), encode_json_with_nulls("x", "y").alias("kept")).first()
    assert row.dropped == '{"x":"a"}'
    assert row.kept == '{"x":"a","y":null}'


def test_row_keys_are_quoted_uuids_and_distinct(spark):
    keys = spark.range(500).select(row_key().alias("k"))
    rows = keys.select("k", is_quoted_uuid("k").alias("ok"), F.length("k").alias("n")).collect()
    assert all(r.ok and r.n == 38 for r in rows)
    assert len({r.k for r in rows}) == 500


def test_batch_key_column_equals_python_keys(spark):
    from podium.functions.messages import batch_key_column

    stream = "s3a://checkpoints/enrichment"
    ids = [0, 1, 2, 9, 10, 255, 4096, 10**12]
    df = spark.createDataFrame([(i,) for i in ids], "b long")
    got = {r.b: r.k for r in df.select("b", batch_key_column(stream, "b").alias("k")).collect()}
    assert got == {i: batch_key(stream, i) for i in ids}
