"""Clusters and exact search of vectors against plain numpy versions. All vectors are made up."""

import hashlib
import math

import numpy as np
import pytest

from skillscope.llm import centroid_clusters, top_matches

SCHEMA = "vec_id long, embedding array<float>, cluster string, rank int, score double"  # with extra columns whose names clash


def odd_vectors(width=6, n=400):
    """Vectors around three points, a third of them equal, with null, short, empty and non-finite ones and repeated rows."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3, width))
    rows = [(i, (points[i % 3] + 0.3 * rng.normal(size=width) * (i % 3 > 0)).astype("f4").tolist()) for i in range(n)]
    rows += [(n, None), (n + 1, [None] * width), (n + 2, [math.nan] * width), (n + 3, [math.inf] + [0.0] * (width - 1)), (n + 4, [0.0] * width), (10, rows[10][1]), rows[20]]
    return [(*r, "mine", 1, 0.5) for r in rows]


def whole(rows, scale, width):
    good = [(r[0], r[1]) for r in rows if r[1] is not None and len(r[1]) == width and all(x is not None and math.isfinite(x) for x in r[1])]
    return np.array([g[0] for g in good]), np.array([[math.floor(scale * x) for x in g[1]] for g in good])


@pytest.mark.parametrize("settings", [{}, {"group_queries": 7, "chunk_rows": 40, "pivots": 5}])
def test_search_finds_what_comparing_everything_finds(spark, settings):
    rows = odd_vectors()
    ids, numbers = whole(rows, 1024, 6)
    want = []
    for query in sorted({i for i in ids.tolist() if i % 10 == 0}):
        scores = numbers @ numbers[ids.tolist().index(query)]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:10]
        want += [(query, rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, top_matches.top_matches(vectors.where("vec_id % 10 = 0"), vectors, **settings).collect())) == want


def test_search_of_few_rows_none_and_large_numbers(spark):
    vectors = spark.createDataFrame([(1, [3e5, 1.0]), (2, [2.0]), (3, [-1e5, 5.0])], "vec_id long, embedding array<double>")
    found = top_matches.top_matches(vectors, vectors).collect()
    a, b = int(3e5 * 1024), int(-1e5 * 1024)
    assert sorted(map(tuple, found)) == [(1, 1, 2, a * 2048), (1, 2, 3, a * b + 1024 * 5120), (2, 1, 1, a * 2048), (2, 2, 3, b * 2048),
                                         (3, 1, 2, b * 2048), (3, 2, 1, a * b + 1024 * 5120)]
    assert top_matches.top_matches(vectors.limit(0), vectors).collect() == []
    assert top_matches.top_matches(vectors, vectors.limit(0)).collect() == []


def test_clusters_equal_plain_k_means(spark):
    rows = odd_vectors()
    ids, numbers = whole(rows, 64, 6)
    first = sorted(range(len(ids)), key=lambda j: (hashlib.sha256(f"1:{ids[j]}".encode()).hexdigest(), numbers[j].tolist()))[:16]
    centroids = numbers[first].copy()
    for step in range(4):
        apart = ((numbers[:, None] - centroids[None]) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        for c in np.unique(own) if step < 3 else []:
            centroids[c] = numbers[own == c].sum(axis=0) // (own == c).sum()
    apart = apart.min(axis=1)
    want = sorted((int(i), int(c), int(d), int(apart[own == c].sum()), int(apart.sum()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
                  for i, c, d in zip(ids, own, apart))
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, centroid_clusters.with_inertia(centroid_clusters.cluster(vectors, width=6)).collect())) == want


def test_clusters_of_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [0.0, 9.0])], "vec_id long, embedding array<float>")
    found = centroid_clusters.cluster(vectors, width=2)
    rows = {r["vec_id"]: r for r in found.rows.collect()}
    assert rows[1]["cluster"] == rows[2]["cluster"] != rows[None]["cluster"] and all(r["distance"] == 0 for r in rows.values())
    assert centroid_clusters.with_inertia(centroid_clusters.cluster(vectors.limit(0), width=2)).collect() == []


def test_pivot_bounds_leave_out_far_centroids_only():
    rng = np.random.default_rng(1)
    vectors, centroids = (rng.integers(-99, 99, (n, 4)) for n in (500, 12))
    pivots = centroid_clusters.far_apart(vectors, 5)
    own, best = centroid_clusters.nearest(vectors, centroid_clusters.distances(vectors, pivots), centroids, centroid_clusters.distances(centroids, pivots))
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (own == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()
