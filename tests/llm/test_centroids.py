"""Centroid clustering against plain rounds over all vectors."""

import hashlib
import math
import random

import numpy as np

from hirescope.llm.centroids import cluster_vectors, hilbert_keys


def expected(rows, clusters, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_equals_plain_rounds(spark):
    draw = random.Random(1)
    middles = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.05 if i % 2 else 0.5) for x in draw.choice(middles)]) for i in range(3000)]
    rows += [(i, [0.25] * 6) for i in range(3000, 4000)]  # many equal vectors, and odd ones
    rows += [(5000, None), (5001, []), (5002, [1.0] * 5), (5003, [None] + [1.0] * 5), (5004, [math.nan] * 6), (5005, [math.inf] * 6), (7, [0.5] * 6)]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5), clusters=4, rounds=6, size=6)
    assigned, final = expected(rows, 4, 6, 6, 1024)
    assert centroids.tolist() == final
    assert sorted(map(tuple, found.collect())) == assigned


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [9.0, -9.0])]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), size=2)
    assigned, final = expected(rows, 8, 10, 2, 1024)
    assert (sorted(map(tuple, found.collect())), centroids.tolist()) == (assigned, final)
    found, centroids = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), size=2)
    assert found.collect() == [] and centroids.shape == (0, 2)


def test_hilbert_order_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    order = sorted(range(len(cells)), key=lambda i: hilbert_keys(cells, 2)[i].tobytes())
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()
