"""k-means with loosened bounds against comparing every vector with every centroid."""

from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pytest

from dronewatch.llm import centroids

SIZE = 6


def plain(rows, k, rounds):
    """Assignments by comparing all, in whole numbers of Python."""
    kept = [(i, [floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == SIZE and all(x is not None and np.isfinite(x) for x in v)]
    starts = sorted(kept, key=lambda r: (r[0] is None, sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    points = [v for _, v in starts[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), i) for i, p in enumerate(points))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        points = [[sum(x) // own.count(i) for x in zip(*(v for (_, v), o in zip(kept, own) if o == i))] if i in own else p
                  for i, p in enumerate(points)]
    found = [(key, *nearest(v)[::-1]) for key, v in kept]
    inertia = [sum(d for _, c, d in found if c == i) for i in range(len(points))]
    return sorted(((key, c, d, inertia[c], sum(inertia), sha256(",".join(map(str, points[c])).encode()).hexdigest())
                   for key, c, d in found), key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(7, SIZE))
    made = [(i, (middles[i % 7] + rng.normal(size=SIZE) * 0.2).tolist()) for i in range(600)]
    odd = [None, [], [1.0] * 5, [nan] + [0.0] * 5, [0.0] * 5 + [-inf], [None] + [1.0] * 5, [0.0] * SIZE, [-3.7] * SIZE]
    # Ties: many equal vectors, and vectors half way between others.
    ties = [[1.0] * SIZE] * 30 + [[0.5] * SIZE] * 5
    return made + [(1000 + i, v) for i, v in enumerate(odd + ties)] + [(None, [0.25] * SIZE), (5, [0.25] * SIZE)]


@pytest.mark.parametrize("k", [1, 8, 30])
def test_clusters_equal_comparing_all(spark, rows, k):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "0 AS v", "1 AS key").repartition(5)
    compared = []
    got = centroids.cluster(df, k, rounds=4, size=SIZE, seed=2, watch=compared)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain(rows, k, 4)
    if k == 8:
        assert compared[-1] < compared[0] / 2


def test_bounds_hold_for_every_vector_of_a_sphere():
    rng = np.random.default_rng(9)
    for _ in range(300):
        old = rng.integers(-50, 50, (4, 3))
        new = old + rng.integers(-20, 20, (4, 3))
        radius = rng.uniform(0, 60, 4)
        loss = centroids.bound_losses(old, new, radius)
        for i in range(4):
            way = rng.normal(size=(200, 3))
            x = old[i] + way / np.linalg.norm(way, axis=1)[:, None] * radius[i] * rng.uniform(0, 1, (200, 1)) ** 0.3
            for j in {0, 1, 2, 3} - {i}:
                shrunk = np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)
                assert (shrunk <= loss[i]).all()
            assert loss[i] <= np.linalg.norm(new - old, axis=1).max() + 1e-5


def test_few_or_no_vectors(spark, rows):
    df = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert {r.distance for r in centroids.cluster(df, 8, 2, SIZE).collect()} == {0}
    none = centroids.cluster(df.limit(0), 8, 2, SIZE)
    assert none.count() == 0 and none.columns == centroids.cluster(df, 8, 2, SIZE).columns
