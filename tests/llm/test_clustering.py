"""Clusters equal those of a plain search over all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from farelake.llm import clustering

VECTORS = "vec_id long, embedding array<double>, cluster string"


def _rows(count: int, size: int) -> list[tuple]:
    """Coarse components, so that many distances are equal; a third of the rows are one vector."""
    pick = random.Random(count)
    rows = [(i, [pick.randint(-2, 2) / 2 if i % 3 else 0.25] * (size - 2) + [pick.random(), -1.0], "x") for i in range(count)]
    odd = [None, [], [1.0] * (size + 1), [None, *[1.0] * (size - 1)], [math.nan] * size, [math.inf] * size, [1e30] * size]
    return [*rows, rows[1], *[(1000 + i, v, None) for i, v in enumerate(odd)], (None, [0.5] * size, None)]


def _expected(rows: list[tuple], size: int, k: int, rounds: int) -> list[tuple]:
    kept = [
        (i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v)
    ]
    start = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in start]
    for done in range(rounds + 1):
        nearest = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]
        if done == rounds:
            return [(i, j, d) for (i, _), (d, j) in zip(kept, nearest)]
        for j in range(len(centroids)):
            members = [v for (_, v), (_, near) in zip(kept, nearest) if near == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return []


@pytest.mark.parametrize("count, size, k", [(300, 3, 30), (60, 8, 12), (4, 3, 40)])
def test_clusters_equal_a_plain_search(spark, count, size, k):
    rows = _rows(count, size)
    found = clustering.described_clusters(spark.createDataFrame(rows, VECTORS).repartition(3), k=k, rounds=3, size=size).collect()
    expected = _expected(rows, size, k, 3)
    assert sorted(map(str, [tuple(r)[:3] for r in found])) == sorted(map(str, expected))
    assert {r["inertia"] for r in found} == {sum(d for _, _, d in expected)}
    assert all(r["cluster_inertia"] == sum(d for _, j, d in expected if j == r["cluster"]) for r in found)


def test_search_finds_the_nearest_of_equal_centroids():
    pick = np.random.default_rng(3)
    for leaf in (1, 2, 8):
        centroids = pick.integers(-3, 4, (50, 2))
        vectors = pick.integers(-5, 6, (500, 2))
        nearest, distance = clustering.nearest_centroids(vectors, centroids, clustering.vantage_point_tree(centroids, leaf))
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert nearest.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_no_vectors(spark):
    assert clustering.described_clusters(spark.createDataFrame([], VECTORS)).count() == 0
