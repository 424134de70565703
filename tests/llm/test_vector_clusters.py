"""Clusters of vectors, against plain Python with exact integers. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from podium.llm import vector_clusters

ROWS = "vec_id bigint, embedding array<float>"


def clustered(kept: dict[int, list[int]], clusters: int, rounds: int) -> tuple[dict, list]:
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for v in kept.values():
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


@pytest.mark.parametrize("dimensions,clusters,spread", [(3, 5, 4), (24, 6, 1), (2, 4, 0.002)])
def test_clusters_match_plain_python(spark, dimensions, clusters, spread):
    rng = random.Random(dimensions)
    rows = []
    for i in range(300):
        centre = rng.randint(-2, 2)
        rows.append((i, [round(rng.gauss(centre, spread), 3) for _ in range(dimensions)]))
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # One vector many times.
    odd = [None, [], [1.0] * (dimensions + 1), [None] + [1.0] * (dimensions - 1), [math.nan] * dimensions, [math.inf] * dimensions]
    table = spark.createDataFrame(rows + [(2000 + i, v) for i, v in enumerate(odd)], ROWS)
    table = table.withColumns({"cluster": F.lit("mine"), "whole": F.lit(1), "id": F.lit(None)})
    kept = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in table.where("vec_id < 2000").collect()}
    got = vector_clusters.cluster_vectors(table, dimensions=dimensions, clusters=clusters, rounds=6)
    want, centroids = clustered(kept, clusters, 6)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.vectors.collect()} == want
    for r in got.centroids.collect():
        mine = [d for c, d in want.values() if c == r.cluster]
        assert r.centroid == centroids[r.cluster] and (r.vectors, r.cluster_inertia) == (len(mine), sum(mine))
        assert r.inertia == sum(d for _, d in want.values())


def test_few_vectors_none_and_too_large_ones(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 4.0])], ROWS)
    got = vector_clusters.cluster_vectors(table, dimensions=2)
    assert got.vectors.count() == got.centroids.count() == 2
    none = vector_clusters.cluster_vectors(table.limit(0), dimensions=2)
    assert none.vectors.count() == none.centroids.count() == 0
    with pytest.raises(Exception, match="component beyond"):
        vector_clusters.cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], ROWS), dimensions=2)
