"""Mixing sources, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium.llm import mixing

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def filled(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    """Targets by cutting one round of sources after another."""
    cut: dict = {s: 0.0 for s in sizes if not weights.get(s)}
    while True:
        rest = total - sum(cut.values())
        free = {s: weights[s] for s in sizes if s not in cut}
        target = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: epochs * sizes[s] for s, t in target.items() if t > epochs * sizes[s]}
        if not over:
            return cut | target
        cut |= over


@pytest.mark.parametrize("share,epochs", [(1.5, 2.0), (0.3, 1.0), (2.9, 3.0), (9.0, 2.0)])
def test_sources_meet_their_targets(spark, share, epochs):
    rng = random.Random(7)
    sources = ["a", "b", "é", "", None, "unweighted"]
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 80])), rng.choice([*sources, "a", "a"])) for i in range(400)]
    rows += [(500, None, "b"), (501, "\t \n", "empty"), (502, "one word\x1cstill\x0btwo", "é")]
    weights = {"a": 5.0, "b": 2.0, "é": 1.0, "": 5.0, None: 0.5, "empty": 3.0}
    docs = spark.createDataFrame(rows, DOCS).withColumns({"size": F.lit("mine"), "copies": F.lit(1), "weight": F.lit(None)})
    table = spark.createDataFrame(list(weights.items()), WEIGHTS)
    plan = {r.doc_id: r for r in mixing.plan_mix(docs, table, share=share, epochs=epochs, seed=2).collect()}
    assert len(plan) == len(rows) and plan[500].size == plan[501].size == 0 and plan[502].size == 2
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, _, source in rows:
        sizes[source] += 0
    for r in plan.values():
        words = r.copies * r.size + r.part
        assert 0 <= words <= epochs * r.size and r.part < max(r.size, 1)
        sizes[r.source] += r.size
        taken[r.source] += words
    want = filled(sizes, weights, share * sum(sizes.values()), epochs)
    for r in plan.values():
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert taken[r.source] == pytest.approx(want[r.source], abs=0.51)
    again = {r.doc_id: r for r in mixing.plan_mix(docs.repartition(5), table, share=share, epochs=epochs, seed=2).collect()}
    assert again == plan


def test_mixed_texts_hold_the_planned_words(spark):
    docs = spark.createDataFrame([(i, f"a{i}  b{i}\nc{i}", "s") for i in range(9)] + [(9, None, "s")], DOCS).withColumn("copy", F.lit("x"))
    plan = mixing.plan_mix(docs, spark.createDataFrame([("s", 1.0)], WEIGHTS), share=1.5, epochs=2.0)
    mix = mixing.mixed_texts(docs, plan).collect()
    assert sum(len(r.text.split()) for r in mix if r.text) == 41  # 1.5 * 27 words, rounded up.
    assert {r.doc_id for r in mix if r.copy == 0 and r.text} == set(range(9))
    assert all(r.text in (f"a{r.doc_id}  b{r.doc_id}\nc{r.doc_id}", f"a{r.doc_id}", f"a{r.doc_id} b{r.doc_id}") for r in mix if r.text)


def test_no_documents_and_no_weights(spark):
    docs = spark.createDataFrame([(1, "a b", "s")], DOCS)
    weights = spark.createDataFrame([("s", 1.0)], WEIGHTS)
    assert mixing.plan_mix(docs.limit(0), weights).count() == 0
    (row,) = mixing.plan_mix(docs, weights.limit(0)).collect()
    assert (row.copies, row.part, row.target) == (0, 0, 0.0)
