"""Exact top-k search by inner product with a pivot table.

Every vector stores its distances to a few dozen pivots.  By the triangle
inequality the largest difference between a query's and a candidate's pivot
distances is a lower bound on their own distance, and so gives an upper bound
on their inner product.  A query scores candidates in growing steps, the best bounds
first, and stops once no bound reaches its k-th best score, so the answer is
exact.  If most candidates are still open after a step, the bounds tell little and
all of them are scored at once.

Queries and vectors meet block by block, in groups of bounded size.  Each
group returns at most k rows per query, and the best of those are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.plans.workspace import materialize

VECTOR_BLOCK, QUERY_BLOCK = 16_384, 2_048
#: Relative error of the difference of two distances in 32 bits.
ROUNDING = np.float32(2 ** -22)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows far from each other: each is the farthest from those before it."""
    chosen = [0] if len(sample) else []
    near = np.full(len(sample), np.inf)
    while chosen and len(chosen) < min(count, len(sample)):
        near = np.minimum(near, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(near.argmax()))
    return sample[chosen].astype(float)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each vector to each pivot."""
    x = vectors.astype(float)
    squares = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None, :] - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_of_block(query: np.ndarray, from_pivots: np.ndarray, vectors: np.ndarray, table: np.ndarray,
                  norms: np.ndarray, ids: np.ndarray, k: int, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best vectors; of equal scores the smaller ids.

    ``table`` has a row for each pivot.  ``skip`` is the id of the query
    itself, which is no candidate.
    """
    apart, one, error = np.zeros(len(ids), np.float32), np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
    for distances, own in zip(table, from_pivots.astype(np.float32)):
        # Both distances were rounded in proportion to their size, so a far pivot says less.
        np.multiply(np.add(distances, own, out=error), ROUNDING, out=error)
        np.subtract(distances, own, out=one)
        np.maximum(apart, np.subtract(np.abs(one, out=one), error, out=one), out=apart)
    own = float((query.astype(float) ** 2).sum())
    bound = (own + norms - apart.astype(float) ** 2) / 2 + 3e-6 * (own + norms) + 1e-6  # slack for rounding
    if skip is not None:
        bound[ids == skip] = -np.inf
    left = np.flatnonzero(bound > -np.inf)
    at, scores = left[:0], np.empty(0, vectors.dtype)
    query = query.astype(vectors.dtype)
    step = max(256, k)
    while len(left):
        if len(at) >= k:
            left = left[bound[left] >= scores[-1]]
        if len(left) > step and (len(at) < k or 4 * len(left) <= len(ids)):
            order = np.argpartition(-bound[left], step - 1)
            now, left, step = left[order[:step]], left[order[step:]], 4 * step
        else:
            now, left = left, left[:0]
        # Picking out rows costs more than scoring, so many rows are scored in place.
        new = (vectors @ query)[now] if 4 * len(now) > len(ids) else vectors[now] @ query
        at, scores = np.concatenate([at, now]), np.concatenate([scores, new])
        if len(at) > k:
            good = scores >= np.partition(scores, -k)[-k]
            at, scores = at[good], scores[good]
        best = np.lexsort((ids[at], -scores))[:k]
        at, scores = at[best], scores[best]
    return at, scores.astype(np.int64)


def exact_type(norms: np.ndarray) -> type:
    """The fastest number type in which all inner products of integer vectors are
    exact: no partial sum exceeds the largest squared length."""
    largest = norms.max(initial=0)
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, pivots: int = 32, sample_rows: int = 2048,
          id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``[query_id, rank, id, score]``: the ``k`` vectors with the largest inner
    product for every query, or all if there are fewer.

    Both tables hold ids and ``array<long>`` vectors whose products fit 64
    bits.  Of equal scores the smaller id comes first.  A vector with the query's own id
    is no candidate.  Null ids and null vectors, vectors that hold a null and those
    of another length than most take no part.  Repeated query rows count once;
    each repeated row of ``vectors`` is a candidate of its own and takes its own
    rank.  One id must not stand for different vectors.
    Pivots come from the ``sample_rows`` vectors with the smallest id hashes.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))
    sizes = pick(vectors).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    held, asked = pick(vectors).where(F.size("v") == sizes["n"]), pick(queries).where(F.size("v") == sizes["n"]).distinct()
    sample = held.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()["v"]
    chosen = choose_pivots(np.stack(sample), pivots)

    def with_distances(batches):
        for batch in batches:
            if batch.num_rows:
                v = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
                table = pivot_distances(v, chosen)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(table), pa.list_(pa.float64()))], ["id", "v", "d"])

    measured = [materialize(df.mapInArrow(with_distances, "id long, v array<long>, d array<double>"), name)
                for df, name in ((held, "pivot-table"), (asked, "query-pivots"))]
    blocks = [max(1, -(-df.count() // size)) for df, size in zip(measured, (VECTOR_BLOCK, QUERY_BLOCK))]
    hashed = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    table = measured[0].select("*", hashed(blocks[0]).alias("block"), every(blocks[1]).alias("query_block"))
    asked = measured[1].select("*", every(blocks[0]).alias("block"), hashed(blocks[1]).alias("query_block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            matrix = lambda t, c: t.column(c).combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            ids, vectors = right.column("id").to_numpy(), matrix(right, "v")
            distances = np.ascontiguousarray(matrix(right, "d").T, np.float32)
            asked, norms = matrix(left, "v"), (vectors.astype(float) ** 2).sum(1)
            vectors = vectors.astype(exact_type(np.append(norms, (asked.astype(float) ** 2).sum(1))))
            for q, query, d in zip(left.column("id").to_pylist(), asked, matrix(left, "d")):
                at, scores = best_of_block(query, d, vectors, distances, norms, ids, k, skip=q)
                out.append((np.full(len(at), q), ids[at], scores))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "id", "score"])

    keys = ["block", "query_block"]
    found = asked.groupBy(*keys).cogroup(table.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
