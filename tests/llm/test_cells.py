"""Clusters from cells against all distances, on small vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np

from starling.llm.cells import LARGEST, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _all_distances(rows, clusters, rounds):
    vectors = np.clip(np.floor(64 * np.array([v for _, v in rows])), -LARGEST, LARGEST).astype(np.int64)
    named = [i for i in range(len(rows)) if rows[i][0] is not None]
    centroids = vectors[sorted(named, key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), vectors[i].tolist()))[:clusters]]
    for _ in range(rounds):
        best = ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.stack([vectors[best == i].sum(0) // max(1, (best == i).sum()) if (best == i).any() else c for i, c in enumerate(centroids)])
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    return sorted((str(i), int(c), int(d)) for (i, _), c, d in zip(rows, distances.argmin(1), distances.min(1))), centroids


def _found(spark, rows, width, **kwargs):
    found, centroids = cluster_vectors(spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA), width, **kwargs)
    return sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()), centroids


def test_clusters_equal_all_distances(spark):
    random = np.random.default_rng(5)
    centres = random.normal(0, 1, (6, 7))
    rows = [(i, (centres[i % 6] + random.normal(0, 0.3, 7)).tolist()) for i in range(500)]
    rows += [(i, rows[0][1]) for i in range(1000, 1300)]  # copies of one vector
    rows += [rows[3], rows[3], (None, rows[5][1]), (2000, [1e300] * 7), (2001, [0.0] * 7), (2002, [-0.0] * 7)]
    odd = [(3000, None), (3001, []), (3002, [1.0] * 6), (3003, [float("nan")] + [1.0] * 6), (3004, [float("-inf")] * 7), (3005, [None] + [1.0] * 6)]
    expected, centroids = _all_distances(rows, 9, 4)
    found, own = _found(spark, rows + odd, 7, clusters=9, rounds=4)
    assert found == expected and (own == centroids).all()


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 2.0])]
    assert _found(spark, rows, 2)[0] == _all_distances(rows, 16, 3)[0]
    for nothing in ([(1, None)], [(None, [1.0, 2.0])]):
        found, centroids = _found(spark, nothing, 2)
        assert found == [] and centroids.shape == (0, 2)
