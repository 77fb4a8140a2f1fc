"""Clustering of vectors around centroids, with exact integer arithmetic.

Comparing every vector with every centroid in full is the cost of each round. Here the
distances of a vector to a few fixed pivots are measured once and kept. The pivots span a simplex,
and the distances place the vector as the apex over it: its coordinates inside the pivots' space, and its
height above it. Two apexes on the same side give the least distance that two vectors can have, on
opposite sides the greatest. A centroid whose least distance exceeds another one's greatest is out
without a look at the components; those left are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.llm.common import schema_with, stored
from citescope.llm.integer_vectors import first_of_each, floored, matrix, tallies

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SIZE = 64
#: A pivot that lies almost in the space of those before it says little and makes the heights inexact.
LEAST_HEIGHT = 0.1
#: Rounding errors of the bounds, as a share of the squared distances they come from, stay far below this.
SLACK = 1e-5
#: Vectors are compared in blocks of this many, which bounds a task's memory.
BLOCK = 1 << 13


class Simplex:
    """Pivots and the apex coordinates of vectors over them."""

    def __init__(self, candidates: np.ndarray) -> None:
        self.pivots = candidates[:1]
        self.base = np.zeros((0, 0))
        for c in candidates[1:]:
            apex = self.apexes(c[None])[0]
            if apex[-1] > LEAST_HEIGHT * np.linalg.norm(apex):
                size = len(self.base)
                self.base = np.vstack([np.hstack([self.base, np.zeros((size, 1))]), apex])
                self.pivots = np.vstack([self.pivots, c])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector in the pivots' space, then its height over it."""
        squared = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(float)
        inside = (squared[:, :1] + (self.base**2).sum(axis=1) - squared[:, 1:]) / 2
        if len(self.base):
            inside = np.linalg.solve(self.base, inside.T).T
        height = np.sqrt(np.maximum(squared[:, 0] - (inside**2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def nearest_centroid(
    vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid, the lowest number of equal ones."""
    found, distances = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    for start in range(0, len(vectors), BLOCK):
        rows = slice(start, start + BLOCK)
        v, a = vectors[rows], apexes[rows]
        inside = ((a[:, None, :-1] - centroid_apexes[:, :-1]) ** 2).sum(axis=2)
        least = inside + (a[:, None, -1] - centroid_apexes[:, -1]) ** 2
        greatest = inside + (a[:, None, -1] + centroid_apexes[:, -1]) ** 2
        slack = SLACK * ((a**2).sum(axis=1)[:, None] + (centroid_apexes**2).sum(axis=1) + 1)
        row, centroid = np.nonzero(least - slack <= (greatest + slack).min(axis=1)[:, None])
        exact = ((v[row] - centroids[centroid]) ** 2).sum(axis=1)
        found[rows], distances[rows] = first_of_each(row, centroid, exact)
    return found, distances


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, size: int = SIZE, seed: int = 3
) -> DataFrame:
    """Cluster of every vector: (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    ``vectors`` has vec_id and embedding; other columns are ignored. Components become floor(scale * x).
    The first centroids are the vectors whose vec_id, after the seed and a colon, has the smallest SHA-256.
    In each round every vector joins its nearest centroid, and every centroid with vectors moves
    to their floored mean. ``distance`` is squared, and ``cluster_inertia`` and ``inertia`` are its sums over the
    cluster and over all. ``centroid_sha256`` identifies the centroid's final components.

    Left out are vectors that are null, have another length than ``size`` or hold a null, non-finite or
    very large component. Repeated rows count and are returned as often as they occur; fewer vectors than
    ``clusters`` give fewer clusters, and an empty table an empty result.
    """
    fitting = vectors.where(F.size("embedding") == size)
    kept = stored(
        fitting.select("vec_id", floored(F.col("embedding"), scale).alias("v")).where("v is not null"), "integer_vectors"
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = [r.v for r in kept.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()]
    if not start:
        return kept.selectExpr(
            "vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256"
        )
    centroids = np.array(start, np.int64)
    simplex = Simplex(centroids)

    def with_apexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(matrix(batch, "v"))
            yield batch.append_column("apex", pa.array(list(apexes), pa.list_(pa.float64())))

    placed = stored(kept.mapInArrow(with_apexes, schema_with(kept, "apex array<double>")), "apexes")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nearest_centroid(matrix(batch, "v"), matrix(batch, "apex"), centroids, simplex.apexes(centroids))

    for _ in range(rounds):
        def members(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            yield assigned(batch, centroids)[0], matrix(batch, "v")

        centroids = centroids.copy()
        for group, (n, sums) in tallies(placed.select("v", "apex"), members, len(centroids)).items():
            centroids[group] = [total // n for total in sums]

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    schema = schema_with(placed.select("vec_id"), "cluster int, distance long")
    members_of = stored(placed.mapInArrow(final, schema), "clusters")
    sums = members_of.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row per cluster
    total = sum(r.cluster_inertia for r in sums)
    facts = members_of.sparkSession.createDataFrame(
        [(r.cluster, r.cluster_inertia, total, digests[r.cluster]) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return members_of.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
