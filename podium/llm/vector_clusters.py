"""Clusters of vectors around moving centroids, in whole numbers.

All distances and means are exact integers, so a run gives the same clusters
however the rows are spread over tasks. To compare a vector with few centroids,
both are turned to the principal axes of the data. A vector is stored with its
first coordinates there and the length of the rest. The distance of the first
coordinates plus the squared difference of the rests' lengths never exceeds the
true distance, so a centroid whose bound lies above the best distance found is
out. All others are compared in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import settle

#: Principal coordinates stored with each vector; the rest is one length.
LEADING = 16
#: Greatest whole component: squared distances of up to 128 components fit 64 bits.
MOST = 1 << 27
#: What rounding may add to a bound, relative to the squared lengths.
SLACK = 1e-9

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Clusters:
    """``vectors``: id, cluster, distance (squared). ``centroids``: a row for each
    cluster with its centroid, the number of its vectors, the sum of their
    distances (``cluster_inertia``) and that sum over all clusters (``inertia``)."""

    vectors: DataFrame
    centroids: DataFrame


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``whole``, the integers floor(scale * x), of all usable vectors.

    Vectors that are null, hold a null, NaN or infinite component, or have another
    number of components are left out. Raises for components beyond :data:`MOST`.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        too_large = F.raise_error(F.lit(f"a vector has a component beyond {MOST} / {scale}")).cast("int")
        return F.when(F.abs(x) * scale < MOST, scaled.cast("int")).otherwise(too_large)

    vector = rows[vector_col]
    usable = rows.where((F.size(vector) == dimensions) & F.forall(vector, finite))
    return usable.select(rows[id_col].alias("id"), F.transform(vector, whole).alias("whole"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _summed(rows: DataFrame, partial: Callable[[Batches], np.ndarray], shape: tuple[int, int], kind: str) -> np.ndarray:
    """The sum over all tasks of the small matrix that ``partial`` makes of a task's rows."""

    def task(batches: Batches) -> Batches:
        found = partial(batches)
        yield pa.RecordBatch.from_pydict(
            {"line": pa.array(range(len(found)), pa.int32()), "cells": pa.array(found.tolist(), pa.list_(pa.from_numpy_dtype(found.dtype)))}
        )

    cells = rows.mapInArrow(task, f"line int, cells array<{kind}>").select("line", F.posexplode("cells"))
    total = np.zeros(shape, np.int64 if kind == "bigint" else np.float64)
    for line, place, value in cells.groupBy("line", "pos").agg(F.sum("col")).collect():
        total[line, place] = value
    return total


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The axes of all vectors' covariance as columns, the one of most variance first."""

    def moments(batches: Batches) -> np.ndarray:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            x = _matrix(batch.column("whole"), dimensions)
            x = np.hstack([np.ones((len(x), 1)), x])
            total += x.T @ x
        return total

    found = _summed(vectors, moments, (dimensions + 1, dimensions + 1), "double")
    count = max(found[0, 0], 1.0)
    mean = found[0, 1:] / count
    return np.linalg.eigh(found[1:, 1:] / count - np.outer(mean, mean))[1][:, ::-1]


def _turned(whole: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    turned = whole @ axes
    return turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1))


def nearest(
    whole: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of several) and their squared distance."""
    c_lead, c_rest = _turned(centroids, axes, lead.shape[1])
    size, c_size = (lead**2).sum(axis=1), (c_lead**2).sum(axis=1)
    bound = size[:, None] + c_size - 2 * (lead @ c_lead.T) + (rest[:, None] - c_rest) ** 2
    bound -= SLACK * (1 + size[:, None] + rest[:, None] ** 2 + c_size + c_rest**2)
    whole = whole.astype(np.int64)
    first = bound.argmin(axis=1)
    chosen, best = first.copy(), ((whole - centroids[first]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= best) & (first != number))
        distance = ((whole[rows] - centroid) ** 2).sum(axis=1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
        chosen[rows[closer]], best[rows[closer]] = number, distance[closer]
    return chosen, best


def cluster_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> Clusters:
    """Lloyd's algorithm over the whole numbers floor(scale * x) of each vector.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:id``
    (a null id counts as empty).
    In each round all vectors go to their nearest centroid, the one with the
    smaller number if two are equally near, and each centroid moves to the floor
    of its vectors' mean; one without vectors stays. ``rounds`` rounds are made, or
    fewer if no centroid moves any more, and all vectors are assigned once more.

    :func:`whole_vectors` tells which vectors take part. Repeated vectors count
    each time. With fewer vectors than ``clusters`` there are fewer clusters, and
    none for an empty table. Other columns are ignored.

    The driver holds the centroids and one square matrix of ``dimensions``.
    """
    leading = min(LEADING, dimensions)
    usable = whole_vectors(rows, id_col, vector_col, dimensions, scale)
    axes = principal_axes(usable, dimensions)

    def turn(batches: Batches) -> Batches:
        for batch in batches:
            lead, rest = _turned(_matrix(batch.column("whole"), dimensions), axes, leading)
            columns = [*batch.columns, pa.array(list(lead), pa.list_(pa.float64())), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "whole", "lead", "rest"])

    id_type = usable.schema["id"].dataType.simpleString()
    stored = settle(usable.mapInArrow(turn, f"id {id_type}, whole array<int>, lead array<double>, rest double"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = stored.select("id", "whole").orderBy(order, "whole").limit(clusters).collect()
    centroids = np.array([r["whole"] for r in first], np.int64).reshape(-1, dimensions)

    def assigned(batch: pa.RecordBatch, to: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _matrix(batch.column("whole"), dimensions)
        lead, rest = _matrix(batch.column("lead"), leading), batch.column("rest").to_numpy()
        return (whole, *nearest(whole, lead, rest, to, axes))

    def sums(to: np.ndarray) -> Callable[[Batches], np.ndarray]:
        """For each cluster the number of its vectors, the sum of their distances, and the sum of each component."""

        def partial(batches: Batches) -> np.ndarray:
            total = np.zeros((len(to), dimensions + 2), np.int64)
            for batch in batches:
                whole, cluster, distance = assigned(batch, to)
                for number in np.unique(cluster):
                    mine = cluster == number
                    total[number, :2] += (mine.sum(), distance[mine].sum())
                    total[number, 2:] += whole[mine].sum(axis=0, dtype=np.int64)
            return total

        return partial

    shape = (len(centroids), dimensions + 2)
    for _ in range(rounds if len(centroids) else 0):
        found = _summed(stored, sums(centroids), shape, "bigint")
        held = found[:, 0] > 0
        moved = centroids.copy()
        moved[held] = found[held, 2:] // found[held, :1]
        if (moved == centroids).all():
            break
        centroids = moved

    def label(batches: Batches) -> Batches:
        for batch in batches:
            if len(batch):
                _, cluster, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    vectors = settle(stored.mapInArrow(label, f"id {id_type}, cluster int, distance bigint"))
    per_cluster = vectors.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()
    found = {cluster: (count, distance) for cluster, count, distance in per_cluster}
    inertia = sum(distance for _, distance in found.values())
    table = [(i, c, *found.get(i, (0, 0)), inertia) for i, c in enumerate(centroids.tolist())]
    schema = "cluster int, centroid array<bigint>, vectors bigint, cluster_inertia bigint, inertia bigint"
    return Clusters(vectors.withColumnRenamed("id", id_col), rows.sparkSession.createDataFrame(table, schema))
