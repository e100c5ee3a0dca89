"""Exact k-means on whole-number vectors with a table of pivot distances.

The distances of every vector to a few fixed pivots are computed once and stored beside it.
In each round, the difference between a vector's and a centroid's distance to
a pivot is the least that the two can be apart. Only centroids that this bound leaves in the
race get an exact distance. What the driver sees are centroids and sums of clusters, never vectors.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.vectors import usable, whole_numbers
from skillscope.session import written

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
WIDTH = 64
PIVOTS = 8
PIVOT_SAMPLE = 1000  # vectors that pivots are picked from


@dataclass
class Clustering:
    rows: DataFrame  # vec_id, cluster, distance
    centroids: np.ndarray  # one row of whole numbers per cluster


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to n different vectors, each as far as possible from those picked before it."""
    picked, gap = [], np.full(len(vectors), np.inf)
    while len(picked) < n and gap.any():
        picked.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(vectors, vectors[picked[-1]][None])[:, 0])
    return vectors[picked]


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of every vector to every point."""
    return np.stack([np.sqrt(squared(vectors, p)) for p in points], axis=1)


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) of every vector; of equally near centroids the first."""
    slack = 1e-9 * (1 + to_pivots.max() + from_pivots.max())  # more than the rounding of distances
    least = np.stack([np.abs(to_pivots - own).max(axis=1) for own in from_pivots], axis=1) - slack
    cluster = least.argmin(axis=1)
    best = squared(vectors, centroids[cluster])
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((least[:, c] <= np.sqrt(best)) & (cluster != c))
        exact = squared(vectors[left], centroid)
        closer = (exact < best[left]) | ((exact == best[left]) & (c < cluster[left]))
        cluster[left[closer]], best[left[closer]] = c, exact[closer]
    return cluster, best


def cluster(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, width: int = WIDTH, pivots: int = PIVOTS) -> Clustering:
    """Clusters of the rows of vectors (vec_id, embedding) with exactly ``width`` finite components.

    Each component x counts as floor(scale * x). The first centroids are the k vectors with the
    smallest SHA-256 of ``1:<vec_id>``, those with one vec_id in the order of their components; fewer
    vectors make fewer clusters, none an empty result. A centroid moves to the mean of its vectors,
    rounded down; without vectors it stays. Repeated rows count each time. Other columns are ignored.
    """
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == width) & usable(F.col("embedding")))
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    sample = kept.orderBy(order, "embedding").limit(max(k, PIVOT_SAMPLE)).select("embedding").toArrow()
    first = whole_numbers(sample.column(0).combine_chunks(), scale, width)
    if not len(first):
        return Clustering(kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), first)
    fixed, centroids = far_apart(first, pivots), first[:k]

    def pivot_rows(batches):
        for batch in batches:
            table = distances(whole_numbers(batch.column("embedding"), scale, width), fixed)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(table), pa.list_(pa.float64()))], ["vec_id", "embedding", "to_pivots"])

    kind = kept.schema["embedding"].dataType.simpleString()
    table = written(kept.mapInArrow(pivot_rows, f"vec_id long, embedding {kind}, to_pivots array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numbers = whole_numbers(batch.column("embedding"), scale, width)
        to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(len(numbers), -1)
        return numbers, *nearest(numbers, to_pivots, centroids, distances(centroids, fixed))

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches):
            total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                numbers, own, _ = assigned(batch, centroids)
                for c in np.unique(own).tolist():
                    total[c] += numbers[own == c].sum(axis=0)
                    count[c] += (own == c).sum()
            filled = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(filled, width)), pa.array(np.tile(np.arange(width), len(filled))),
                                              pa.array(total[filled].ravel()), pa.array(np.repeat(count[filled], width))], ["cluster", "place", "total", "n"])

        means = centroids.copy()
        for row in table.mapInArrow(sums, "cluster long, place long, total long, n long").groupBy("cluster", "place").agg(F.sum("total"), F.sum("n")).collect():
            means[row[0], row[1]] = row[2] // row[3]
        return means

    for _ in range(rounds):
        centroids = moved(centroids)

    def final(batches):
        for batch in batches:
            _, own, apart = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(own.astype(np.int32)), pa.array(apart)], ["vec_id", "cluster", "distance"])

    return Clustering(table.mapInArrow(final, "vec_id long, cluster int, distance long"), centroids)


def with_inertia(clustering: Clustering) -> DataFrame:
    """Every vector's cluster with its summed squared distances, those of all clusters, and a digest of the centroid.

    A sum too large for 64 bits is null.
    """
    rows = written(clustering.rows, "clusters")
    sums = dict(rows.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    facts = [(c, sums.get(c), total, hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()) for c, numbers in enumerate(clustering.centroids.tolist())]
    facts = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return rows.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
