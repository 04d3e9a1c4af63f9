"""Centroid clustering against plain exact k-means, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tyrelens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(vectors: list[tuple], clusters: int) -> dict:
    kept = {i: [math.floor(256 * x) for x in v] for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    chosen = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    means = [kept[i] for i in chosen]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, mean)), n) for n, mean in enumerate(means))

    for _ in range(5):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, own in members.items():
            means[n] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = {n: sum(d for d, own in found.values() if own == n) for n in range(len(means))}
    digests = [hashlib.sha256(",".join(map(str, mean)).encode()).hexdigest() for mean in means]
    return {i: (n, d, inertia[n], sum(inertia.values()), digests[n]) for i, (d, n) in found.items()}


@pytest.mark.parametrize("clusters", [3, 40])
def test_clusters_equal_exact_means(spark, clusters):
    rng = random.Random(clusters)
    rows = [(i, [float(np.float32(rng.gauss(i % 7 / 5, 0.2))) for _ in range(64)]) for i in range(150)]
    rows += [(200 + i, [0.5] * 64) for i in range(20)] + [(230 + i, [float(i % 2)] * 64) for i in range(20)]
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [1.0] * 65), (304, [None] + [1.0] * 63), (305, [float("nan")] * 64), (306, [float("-inf")] * 64)]
    found = centroids.cluster_vectors(spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA).repartition(3), clusters).collect()
    assert len(found) == 190
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == brute_force(rows, clusters)


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(4)
    for count in (1, 2, 4, 5, 40, 41):
        means = rng.integers(-3, 3, (count, 64)) * (rng.random((count, 64)) < 0.05)
        vectors = rng.integers(-3, 3, (300, 64)) * (rng.random((300, 64)) < 0.05)
        away = ((vectors[:, None] - means) ** 2).sum(axis=2)
        best, least = centroids.nearest_centroids(vectors, means, centroids.build_tree(means))
        assert (best == away.argmin(axis=1)).all() and (least == away.min(axis=1)).all()


def test_few_vectors_missing_ids_and_large_values(spark):
    rows = [(None, [0.0] * 64), (1, [3e38] * 64), (1, [-3e38] * 64)]
    found = centroids.cluster_vectors(spark.createDataFrame([(*row, "") for row in rows], SCHEMA)).collect()
    assert sorted(r["cluster"] for r in found) == [0, 1, 2] and {r["inertia"] for r in found} == {0}


def test_empty_table(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
