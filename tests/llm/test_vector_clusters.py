"""Clustering against plain k-means in Python integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from adlens.llm.vector_clusters import cells_of, cell_edges, certain_clusters, cluster_vectors, distance_tables, nearest_clusters


def expected(rows: list[tuple[int, list[int]]], k: int, rounds: int):
    centroids = [list(v) for _, v in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda j: (apart(v, centroids[j]), j))
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(nearest(v), []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    return [(i, nearest(v), apart(v, centroids[nearest(v)])) for i, v in rows], [tuple(c) for c in centroids]


def run(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("cluster", F.lit("clash"))
    assigned, centroids = cluster_vectors(df.repartition(3), start_order=F.col("vec_id"), **options)
    return sorted(map(tuple, assigned.collect()), key=str), centroids


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(3)
    middles = rng.integers(-300, 300, (5, 6))
    rows = [(i, (middles[i % 5] + rng.integers(-40, 40, 6)).tolist()) for i in range(300)]
    rows += [(1000, [10**6, -10**6, 0, 0, 0, 0]), (None, rows[0][1]), rows[7], rows[7]]  # an outlier, no id, repeats
    odd = [(2000, None), (2001, [1, 2]), (2002, [1, None, 3, 4, 5, 6]), (2003, [])]
    for bits in (1, 4, 8):
        got, centroids = run(spark, rows + odd, k=7, rounds=3, dimensions=6, bits=bits, sample_rows=50)
        wanted, final = expected(rows, 7, 3)
        assert got == sorted(wanted, key=str) and centroids == final


def test_ties_and_few_vectors(spark):
    rows = [(0, [0]), (1, [2]), (2, [1]), (3, [1])]
    got, centroids = run(spark, rows, k=2, rounds=0, dimensions=1)
    assert got == [(0, 0, 0), (1, 1, 0), (2, 0, 1), (3, 0, 1)] and centroids == [(0,), (2,)]
    assert len(run(spark, rows[:2], k=5, rounds=2, dimensions=1)[1]) == 2
    assert run(spark, [(5, [1, 2])], k=5, rounds=2, dimensions=1) == ([], [])


def test_approximation_decides_most_vectors_of_separate_clusters():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (20, 16))
    vectors = centroids[rng.integers(0, 20, 2000)] + rng.integers(-50, 50, (2000, 16))
    edges = cell_edges(vectors[:500], vectors.min(0), vectors.max(0), 5)
    found = certain_clusters(cells_of(vectors, edges), distance_tables(edges, centroids))
    sure = found >= 0
    assert sure.mean() > 0.9 and (found == nearest_clusters(vectors, centroids))[sure].all()
