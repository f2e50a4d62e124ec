"""Clustering of vectors against comparing each with every centroid."""

import math

import numpy as np
from pyspark.sql import functions as F

from posada.llm import centroids

ODD = [None, [], [1.0] * 3, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]


def test_tree_finds_the_nearest_with_the_smaller_number_of_equals():
    draw = np.random.default_rng(3)
    for n in (1, 2, 5, 40, 300):
        points = draw.integers(-3, 4, (n, 3))  # few places, so many are equal or equally near
        vectors = draw.integers(-5, 6, (500, 3))
        distance = ((vectors[:, None] - points) ** 2).sum(axis=2)
        number, nearest = centroids.VantageTree(points).nearest(vectors)
        assert (number == distance.argmin(axis=1)).all() and (nearest == distance.min(axis=1)).all()
    far = np.array([[centroids.LIMIT] * 64, [-centroids.LIMIT] * 64])
    assert centroids.VantageTree(far[:1]).nearest(far)[1].tolist() == [0, 4 * 64 * centroids.LIMIT ** 2]


def plain_clusters(rows, k, rounds):
    vectors = np.array([[math.floor(256 * x) for x in v] for _, v in rows])
    middle = vectors[:k].copy()
    for step in range(rounds + 1):
        distance = ((vectors[:, None] - middle) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in set(cluster) if step < rounds else ():
            middle[c] = vectors[cluster == c].sum(axis=0) // (cluster == c).sum()
    nearest = distance.min(axis=1)
    return sorted((i, c, d, nearest[cluster == c].sum(), nearest.sum(), middle[c].tolist())
                  for (i, _), c, d in zip(rows, cluster, nearest))


def clusters(spark, rows, k=7, rounds=3):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, vector string, cluster int")
    return sorted(tuple(r) for r in centroids.cluster_vectors(df.repartition(3), k, rounds, F.col("vec_id"), width=4).collect())


def test_clusters_equal_a_plain_loop(spark):
    draw = np.random.default_rng(5)
    rows = [(k, (draw.integers(-8, 9, 4) / 8 + k % 3).tolist()) for k in range(200)]
    rows += [(200 + k, rows[k % 4][1]) for k in range(60)]  # copies, also of the first centroids
    rows[1] = (1, rows[0][1])
    odd = [(900 + k, v) for k, v in enumerate(ODD)]
    assert clusters(spark, rows + odd) == plain_clusters(rows, 7, 3)
    assert clusters(spark, rows[:3] + odd) == plain_clusters(rows[:3], 7, 3)
    assert clusters(spark, odd) == []


def test_rows_without_an_id_repeated_ids_and_huge_components(spark):
    got = clusters(spark, [(3, [0.0] * 4), (3, [0.0] * 4), (5, [1e30, 0.0, 0.0, 0.0])], k=1, rounds=0)
    assert [r[:3] for r in got] == [(3, 0, 0), (3, 0, 0), (5, 0, centroids.LIMIT ** 2)]
    df = spark.createDataFrame([(None, [0.0] * 4), (2, [1.0] * 4)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.distance for r in centroids.cluster_vectors(df, 1, 0, F.col("vec_id"), width=4).collect()}
    assert found == {None: 4 * 256 ** 2, 2: 0}
