"""Clustering of vectors: the same clusters as plain k-means that measures every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from loglens.llm.centroids import Centroids, cluster_vectors, integer_vectors, starting_vectors


def test_nearest_centroid_is_exact():
    rng = np.random.default_rng(2)
    for scale, count in ((3, 40), (1000, 200), (1 << 27, 17)):
        centroids = rng.integers(-scale, scale, (count, 64), endpoint=scale < 1000)
        centroids[5] = centroids[2]  # a tie for every vector near it
        rows = np.concatenate([rng.integers(-scale, scale, (500, 64)), centroids, np.zeros((1, 64), np.int64)])
        distances = ((rows[:, None].astype(object) - centroids[None]) ** 2).sum(axis=2).astype(float)
        exact = ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, distance = Centroids(centroids).nearest(rows)
        assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
        assert distances.max() < 2**63


def plain_clusters(vectors, k, seed, rounds):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    rows.sort(key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in rows[:k]]
    for last in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in rows]
        if last == rounds:
            return sorted(((i, n, d) for (i, _), (d, n) in zip(rows, near, strict=True)), key=repr), centroids
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(rows, near, strict=True) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]


def test_clusters_equal_plain_ones(spark):
    rng = random.Random(8)
    good = [(n, [rng.gauss(n % 5, 1.5) for _ in range(4)]) for n in range(200)] + [(None, [0.5] * 4), (3, [9.0] * 4), (3, [9.0] * 4)]
    bad = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [math.nan] * 4), (904, [math.inf] * 4), (905, [1e30] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in good + bad], "vec_id long, embedding array<double>, cluster string")
    vectors = integer_vectors(table, "embedding", size=4)
    found = cluster_vectors(vectors, starting_vectors(vectors, 6, seed=1), rounds=4).collect()
    want, centroids = plain_clusters(good, 6, 1, 4)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=repr) == want
    for r in found:
        assert r.inertia == sum(d for _, _, d in want)
        assert r.cluster_inertia == sum(d for _, n, d in want if n == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    one = integer_vectors(spark.createDataFrame([(1, [0.25, -0.3])], "vec_id long, v array<float>"), "v", size=2)
    assert [(r.cluster, r.distance) for r in cluster_vectors(one, starting_vectors(one, 8, seed=3)).collect()] == [(0, 0)]
    none = one.where("vec_id = 2")
    assert cluster_vectors(none, starting_vectors(none, 8, seed=3)).collect() == []
