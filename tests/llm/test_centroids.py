"""Clusters against a plain version in Python's integers."""

import hashlib
import math
import random

import pytest

from tidemark.llm.centroids import LARGEST, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"
NAN, INF = float("nan"), float("inf")


def plain(rows, k, rounds, dimensions):
    whole = [
        (i, [math.floor(x * 1024) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(whole, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    return [(i, nearest(v)[1], min(LARGEST, nearest(v)[0])) for i, v in whole], centroids


def check(spark, rows, k=4, rounds=3, dimensions=3):
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(3)
    members, centroids = cluster_vectors(df, k, rounds, dimensions)
    found = members.collect()
    expected, centres = plain(rows, k, rounds, dimensions)
    key = str
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    about = {r.cluster: r for r in centroids.collect()}
    assert [about[c].centroid for c in range(len(centres))] == centres
    for c in about:
        assert about[c].cluster_inertia == min(LARGEST, sum(d for _, own, d in expected if own == c))
        assert about[c].inertia == min(LARGEST, sum(d for *_, d in expected))
    return found


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice((-0.5, 0.25, 1.0)) + rng.gauss(0, 0.1) // 2**-20 * 2**-20 for _ in range(3)]) for i in range(400)]
    rows = [(i, [float(f"{x:.4f}") // 2**-12 * 2**-12 for x in v]) for i, v in rows]  # exact as 32-bit floats
    assert {r.cluster for r in check(spark, rows)} == {0, 1, 2, 3}


def test_odd_vectors(spark):
    odd = [(1, None), (2, []), (3, [1.0, 2.0]), (4, [1.0, None, 0.0]), (5, [NAN, 0.0, 0.0]), (6, [0.0, INF, 0.0])]
    good = [(7, [1.0, 2.0, 3.0]), (7, [1.0, 2.0, 3.0]), (8, [-0.0, 0.0, -0.5]), (None, [4.0, 0.0, 0.0]), (9, [0.25, 0.25, 0.25])]
    assert len(check(spark, odd + good)) == len(good)
    assert len(check(spark, odd + good[:2])) == 2


def test_distances_beyond_64_bits(spark):
    check(spark, [(1, [2.0**40, 0.0, 0.0]), (2, [-(2.0**40), 1.0, 0.0]), (3, [0.5, 0.0, 2.0**30]), (4, [0.0, 0.0, 0.0])], k=2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_whole_vectors(spark, rows):
    members, centroids = cluster_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA))
    assert members.collect() == centroids.collect() == []
