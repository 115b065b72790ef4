"""K-means over bit planes against plain integer arithmetic. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from rillet.llm import bit_planes

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, planes int, centroid int"


def frame(spark, vectors, ids=None):
    rows = [(i, v, "x", 1, 2) for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def vector(seed, reach=1.0, size=64):
    rng = random.Random(seed)
    return [float(np.float32(rng.uniform(-reach, reach))) for _ in range(size)]


def brute(rows, k, rounds):
    """Cluster and distance of each (id, vector), and the final centroids."""
    whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows]
    first = sorted(whole, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda v: min((apart(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in whole:
            members.setdefault(place(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    return {i: place(v) for i, v in whole}, centroids


@pytest.mark.parametrize("reach, count", [(1.0, 60), (9000.0, 30), (0.2, 3)])
def test_clusters_match_plain_arithmetic(spark, reach, count):
    vectors = [vector(i // 2, reach) for i in range(count)] + [[0.0] * 64, [-reach] * 64]
    expected, centroids = brute(list(enumerate(vectors)), 5, 3)
    got = bit_planes.cluster_vectors(frame(spark, vectors), k=5, rounds=3).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == expected
    total = sum(d for d, _ in expected.values())
    for r in got:
        assert r.centroid == centroids[r.cluster] and r.inertia == total
        assert r.cluster_inertia == sum(d for d, n in expected.values() if n == r.cluster)


def test_unusable_vectors_are_left_out(spark):
    good = vector(1)
    odd = [None, [], good[:63], good + [0.0], [None] + good[1:], [float("nan")] + good[1:], [float("inf")] + good[1:], good, good]
    got = bit_planes.cluster_vectors(frame(spark, odd, [0, 1, 2, 3, 4, 5, 6, 7, None]), k=4).collect()
    assert sorted((r.vec_id is None, r.distance) for r in got) == [(False, 0), (True, 0)]
    assert bit_planes.cluster_vectors(frame(spark, odd[:7])).count() == 0
    assert bit_planes.cluster_vectors(frame(spark, [])).count() == 0


def test_numbers_too_large_for_exact_distances_raise(spark):
    with pytest.raises(ValueError, match="too large"):
        bit_planes.cluster_vectors(frame(spark, [[1e9] * 64]))
