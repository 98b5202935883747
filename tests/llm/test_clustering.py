"""Vector clusters against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from roadstats.llm import clustering


def plain(rows, centroids, rounds, seed=3):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows]
    points = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:centroids]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(points)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for c in range(len(points)):
            own = [v for (_, v), (_, own) in zip(kept, found) if own == c]
            if own:
                points[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(kept, assign())), points


def test_clusters_match_a_plain_version(spark):
    draw = random.Random(4)
    for size, spread in ((300, 1.0), (40, 0.01), (5, 1.0)):
        middles = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
        rows = [(i, [x + draw.gauss(0, spread) for x in draw.choice(middles)]) for i in range(size)]
        rows += [(size + i, rows[0][1]) for i in range(20 if size > 5 else 0)]
        odd = [(-1, None), (-2, [1.0] * 5), (-3, [None] + [1.0] * 5), (-4, [float("nan")] * 6), (-5, [float("-inf")] * 6), (-6, [3e38] * 6), (-7, [])]
        found = clustering.cluster_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3), dimensions=6)
        want, points = plain(rows, 8, 10)
        assert sorted(map(tuple, found.members.collect())) == want
        assert found.centroids == points


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>, cluster string")
    assert clustering.cluster_vectors(nothing).members.count() == 0


def test_ties_go_to_the_smaller_number():
    rows = np.array([[0, 0], [4, 0], [2, 9]])
    points = np.array([[4, 0], [0, 0], [4, 0]])
    cluster, distance = clustering.nearest(rows, clustering.to_points(rows, points), points, clustering.to_points(points, points))
    assert cluster.tolist() == [1, 0, 0] and distance.tolist() == [0, 0, 85]
