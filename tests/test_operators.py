"""Operators checked against brute-force versions on small built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from podium.operators.aggregates import joined_group_means
from podium.operators.prefix import running_before
from podium.sources.jdbc import range_predicates, scan_ranges


@pytest.mark.parametrize("lower,upper,n", [(0, 100, 4), (10, 20, 7), (5, 6, 3), (0, 1000, 1), (50, 10, 3)])
def test_range_predicates_cover_every_row_once(spark, lower, upper, n):
    ids = [None, None, -5, 0, 4, 5, 9, 10, 11, 19, 20, 21, 99, 100, 101, 10**6, 5, 5]
    df = spark.createDataFrame([(i,) for i in ids], "athlete_id bigint")
    preds = range_predicates("athlete_id", lower, upper, n)
    hits = [df.where(p).count() for p in preds]
    assert sum(hits) == len(ids)
    scanned = [r.athlete_id for r in scan_ranges(df, "athlete_id", lower, upper, n).collect()]
    assert sorted(scanned, key=repr) == sorted(ids, key=repr)


def test_running_before_matches_python(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b"):
        for pos in range(0, 40):
            rows.append((key, pos, rng.randint(-5, 50)))
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    for how in ("sum", "max"):
        got = {(r.k, r.pos): r.out for r in running_before(df, ["k"], "pos", "v", "out", how, chunk=3).collect()}
        for key in ("a", "b"):
            seen = [v for k, p, v in sorted(rows) if k == key]
            for pos in range(40):
                before = seen[:pos]
                want = sum(before) if how == "sum" else (max(before) if before else None)
                assert got[(key, pos)] == want


def test_joined_group_means_equal_join_then_average(spark):
    rng = random.Random(3)
    facts = [(rng.choice([1, 2, 3, None]), rng.choice(["X", "Y"]), rng.choice(["s1", "s2", None])) for _ in range(300)]
    dims = [
        (i, c, rng.choice(["F", "M", None]), rng.choice(["170", "72.5", "junk", None, "1e2"]), rng.choice(["60", None]))
        for i in (1, 2, 3, 4) for c in ("X", "Y") for _ in range(rng.randint(0, 3))
    ]
    f = spark.createDataFrame(facts, "id int, c string, sport string")
    d = spark.createDataFrame(dims, "id int, c string, sex string, height string, weight string")
    got = joined_group_means(f, d, ["id", "c"], ["sport"], ["sex", "c"], ["height", "weight"])
    want = (
        f.join(d, ["id", "c"])
        .groupBy("sport", "sex", "c")
        .agg(F.avg(F.col("height").try_cast("double")).alias("avg_height"),
             F.avg(F.col("weight").try_cast("double")).alias("avg_weight"))
    )
    def key(r):
        return (str(r.sport), str(r.sex), str(r.c))

    g = {key(r): (r.avg_height, r.avg_weight) for r in got.collect()}
    w = {key(r): (r.avg_height, r.avg_weight) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        for a, b in zip(g[k], w[k]):
            assert (a is None and b is None) or abs(a - b) < 1e-9
