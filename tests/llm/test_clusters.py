"""Clusters of vectors against plain loops over whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from adlens.llm.clusters import cluster


def plain_result(rows: list[tuple], dimensions: int, count: int, rounds: int) -> list[tuple]:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and None not in v and all(map(math.isfinite, v))]
    by_hash = sorted(kept, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [v for _, v in by_hash[:count]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        members = [[v for (_, v), n in zip(kept, near) if n == k] for k in range(len(centroids))]
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    return sorted((i, k, distance, sum(d for _, d, n in found if n == k), sum(d for _, d, _ in found),
                   hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                  for i, distance, k in found)


@pytest.mark.parametrize(("dimensions", "count", "size"), [(64, 16, 90), (3, 5, 200), (3, 16, 9)])
def test_equals_plain_loops(spark, dimensions, count, size):
    rng = np.random.default_rng(size)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(size, dimensions)) / 4)]
    rows += rows[:4] + [(900, [0.0] * dimensions), (901, [0.0] * dimensions), (902, [-3000.5] * dimensions)]
    odd = [(1000, None), (1001, []), (1002, [0.5]), (1003, [None] * dimensions),
           (1004, [float("nan")] * dimensions), (1005, [float("-inf")] * dimensions)]
    table = (spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<double>, cluster string")
             .repartition(4))
    found = cluster(table, centroids=count, dimensions=dimensions).collect()
    assert sorted(map(tuple, found)) == plain_result(rows + odd, dimensions, count, 3)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    expected = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    for rows in (table, table.limit(0)):
        found = cluster(rows)
        assert found.columns == expected and found.count() == 0


def test_components_beyond_the_range_keep_their_distance_within_a_long(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [1e300, 0.0])],
                                  "vec_id long, embedding array<double>")
    found = cluster(table, centroids=1, dimensions=2, rounds=0).collect()
    assert sorted(r.distance for r in found) in ([0, 0, 1 << 56], [0, 1 << 56, 1 << 56])
