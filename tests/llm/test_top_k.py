"""Exact top-k against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from adlens.llm import top_k as module
from adlens.llm.top_k import top_k


@pytest.mark.parametrize("blocks", [(16_384, 2_048), (40, 7)])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "VECTOR_BLOCK", blocks[0])
    monkeypatch.setattr(module, "QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 10, (300, 8))
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (None, [1] * 8, 1), (901, [1, None, 1, 1, 1, 1, 1, 1], 1), (902, [1, 2], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, rank int")
    got = sorted(tuple(r) for r in top_k(table.where("vec_id % 20 = 0"), table, k=20).collect())
    expected = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert got == expected


def test_exact_beside_a_far_outlier():
    """Along a line the bounds are tight, so rounding errors would show."""
    rng = np.random.default_rng(5)
    vectors = np.vstack([np.stack([rng.integers(-2000, 2000, 4000), rng.integers(-2, 3, 4000)], 1), [[-10**8, 0]]])
    ids, pivots = np.arange(len(vectors)), module.choose_pivots(vectors[-600:], 8)
    distances = module.pivot_distances(vectors, pivots)
    table, norms = np.ascontiguousarray(distances.T, np.float32), (vectors.astype(float) ** 2).sum(1)
    for q in range(0, 4000, 20):
        scores = vectors @ vectors[q]
        wanted = np.lexsort((ids, -scores))[:20]
        at, found = module.best_of_block(vectors[q], distances[q], vectors, table, norms, ids, 20)
        assert at.tolist() == wanted.tolist() and found.tolist() == scores[wanted].tolist()


def test_repeated_query_rows_count_once(spark):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(9)], "vec_id long, vector array<long>")
    asked = table.where("vec_id = 0")
    rows = top_k(asked.union(asked), table.union(table.where("vec_id = 1")), k=4).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 1, 1), (0, 2, 1, 1), (0, 3, 2, 1), (0, 4, 3, 1)]


def test_fewer_rows_than_k_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k(table.where("vec_id = 0"), table).collect()] == [(0, 1, 1, 11)]
    assert top_k(table, table.where("false")).count() == 0
