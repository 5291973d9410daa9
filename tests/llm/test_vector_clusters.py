"""Clusters with bounds against plain rounds over all vectors.  The vectors are made up for the test."""

import hashlib
import math

import numpy as np
import pytest

from aerolake.llm import vector_clusters

ROWS = "vec_id long, embedding array<double>, cluster string, block long"  # the last two names clash with inner ones


def expected(rows, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in e]) for i, e, *_ in rows if e and len(e) == 4 and all(x is not None and math.isfinite(x) for x in e)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"0:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids, vectors = [v for _, v in start], [v for _, v in kept]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        cluster = [near(v)[1] for v in vectors]
        for c in range(len(centroids)):
            own = [v for v, n in zip(vectors, cluster, strict=True) if n == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centroids[c]
    found = [near(v) for v in vectors]
    total = lambda c=None: sum(d for d, n in found if c in (None, n))
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i, n, d, total(n), total(), digest(n)) for (i, _), (d, n) in zip(kept, found, strict=True))


@pytest.mark.parametrize("rounds", [0, 1, 12])
def test_bounds_change_nothing(spark, monkeypatch, rounds):
    """Clouds that overlap, a grid with many ties, copies, repeated rows and vectors that can't be used."""
    monkeypatch.setattr(vector_clusters, "BLOCK", 50)
    rng = np.random.default_rng(3)
    cloud = rng.normal(size=(300, 4)) + rng.integers(0, 3, (300, 1))
    rows = [(k, v, "x", 1) for k, v in enumerate([*cloud.tolist(), *rng.integers(0, 2, (200, 4)).astype(float).tolist(), *[[0.5] * 4] * 60])]
    rows += [rows[7], (900, None, "", 0), (901, [], "", 0), (902, [1.0] * 3, "", 0), (903, [1.0, None, 1.0, 1.0], "", 0), (904, [math.nan] * 4, "", 0), (905, [math.inf] * 4, "", 0)]
    found = vector_clusters.cluster_vectors(spark.createDataFrame(rows, ROWS), k=5, rounds=rounds, dims=4)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, rounds)


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0] * 4, "", 0), (2, [2.0] * 4, "", 0)]
    few = spark.createDataFrame(rows, ROWS)
    assert sorted(map(tuple, vector_clusters.cluster_vectors(few, dims=4).collect())) == expected(rows, 8, 10)
    assert vector_clusters.cluster_vectors(few.limit(0), dims=4).count() == 0


def test_only_expired_vectors_are_popped():
    heaps = vector_clusters.Heaps(np.arange(5), np.array([1.0, 3.0, 0.5, 2.0, 9.0]), np.array([2, 3]))
    members, cluster = heaps.pop_expired(np.array([1.0, 2.0]))
    assert (members.tolist(), cluster.tolist(), heaps.members.tolist()) == ([0, 2, 3], [0, 1, 1], [1, 4])
    heaps.push(np.array([0, 3, 2]), np.array([1, 0, 0]), np.array([5.0, 4.0, 3.5]))
    assert (heaps.members.tolist(), heaps.sizes.tolist()) == ([1, 2, 3, 0, 4], [3, 2])
