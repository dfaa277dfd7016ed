"""K-means over integer vectors with a vector-approximation file.

Every vector is stored beside an approximation: one small cell number per
dimension.  For each centroid a lookup table gives the least and the greatest
squared difference within each cell, so the sums over all dimensions enclose the
distance to the centroid.  A vector whose least possible distance to every other
centroid exceeds the greatest possible one to some centroid is assigned from its
approximation alone.  Full vectors go to the Python workers only where the
intervals overlap.

Sums, counts and distances are exact integers, so the result does not depend on
how the table is partitioned.  Only centroids and per-dimension limits reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adlens.plans.workspace import materialize

#: Vectors compared with all centroids at once.
ROWS_AT_ONCE = 4096


def cell_edges(sample: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int) -> np.ndarray:
    """``[dimension, 2 ** bits + 1]`` cell limits: cell c holds integers from edge c up to edge c + 1.

    Cells hold about equally many sample values; the outermost reach to the
    least and greatest value of the whole table.
    """
    inner = np.ceil(np.quantile(sample, np.linspace(0, 1, (1 << bits) + 1)[1:-1], axis=0)).astype(np.int64)
    return np.concatenate([low[None], np.clip(inner, low, high + 1), high[None] + 1]).T


def cells_of(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cell number of every component."""
    return np.stack([np.searchsorted(e[1:-1], v, side="right") for e, v in zip(edges, vectors.T)], 1).astype(np.uint8)


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``[dimension, cell, centroid]``: least and greatest squared difference of a
    value in the cell from the centroid's component."""
    first, last = edges[:, :-1, None], edges[:, 1:, None] - 1
    c = centroids.T[:, None, :]
    nearest = np.clip(c, first, np.maximum(first, last))
    return (nearest - c) ** 2, np.maximum((first - c) ** 2, (last - c) ** 2)


def certain_clusters(cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each vector, or -1 where intervals overlap."""
    least, most = (sum(table[d][cells[:, d]] for d in range(len(table))) for table in tables)
    possible = least <= most.min(1, keepdims=True)
    return np.where(possible.sum(1) == 1, possible.argmax(1), -1).astype(np.int32)


def nearest_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector; of equally near ones the first."""
    dots = 2 * vectors @ centroids.T  # the vector's own length is the same for all centroids
    return ((centroids ** 2).sum(1)[None, :] - dots).argmin(1).astype(np.int32)


def _assign(stored: DataFrame, edges: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``stored`` (``cells`` and ``v`` among its columns) with the ``cluster`` of each row."""
    @pandas_udf("int")
    def from_cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = distance_tables(edges, centroids)
        for batch in batches:
            cells = np.frombuffer(b"".join(batch), np.uint8).reshape(len(batch), -1)
            parts = [certain_clusters(cells[i:i + ROWS_AT_ONCE], tables) for i in range(0, len(cells), ROWS_AT_ONCE)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0, np.int32))

    @pandas_udf("int")
    def from_vectors(batch: pd.Series) -> pd.Series:
        given = batch.dropna()
        out = pd.Series(-1, batch.index, dtype="int32")
        if len(given):
            out[given.index] = nearest_clusters(np.stack(given), centroids)
        return out

    certain = F.col("certain")
    return (stored.withColumn("certain", from_cells("cells"))
            .withColumn("fetched", from_vectors(F.when(certain < 0, F.col("v"))))
            .withColumn("cluster", F.when(certain < 0, F.col("fetched")).otherwise(certain)).drop("certain", "fetched"))


def _distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda s, x: s + x)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, start_order: Column, dimensions: int, bits: int = 8,
                    sample_rows: int = 4096, id_col: str = "vec_id",
                    vector_col: str = "vector") -> tuple[DataFrame, list[tuple[int, ...]]]:
    """``[id, cluster, distance]`` and the final centroids.

    Centroids start as the ``k`` vectors that come first by ``start_order``, an
    expression over the input's columns; rows where it is null come last.  Each of
    ``rounds`` rounds assigns every vector to the nearest centroid (of equally near
    ones the first) and moves each centroid to the mean of its vectors,
    rounded down.  A centroid without vectors stays.  Then vectors are assigned once more.

    Vectors are ``array<long>``.  Null ones, those that hold a null and those without
    exactly ``dimensions`` components take no part.  Squared distances must fit 64 bits.
    Repeated rows count as often as they occur.  With fewer than ``k`` vectors each starts a
    cluster; without any, the result is empty.

    Cells are fitted to the ``sample_rows`` vectors with the smallest hashes; every
    vector is then approximated, and the cells affect only the speed.
    """
    v = F.col(vector_col)
    held = vectors.where((F.size(v) == dimensions) & ~F.exists(v, lambda x: x.isNull()))
    start = held.select(start_order.alias("o"), v.alias("v")).orderBy(F.asc_nulls_last("o"), "v").limit(k).collect()
    held = held.select(F.col(id_col).alias("id"), v.cast("array<long>").alias("v"))
    if not start:
        return held.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.array([r["v"] for r in start], np.int64)

    part = [F.col("v")[d] for d in range(dimensions)]
    limits = held.agg(F.array(*[F.min(p) for p in part]).alias("low"), F.array(*[F.max(p) for p in part]).alias("high")).first()
    sample = np.array([r["v"] for r in held.orderBy(F.xxhash64("v")).limit(sample_rows).select("v").collect()])
    edges = cell_edges(sample, np.array(limits["low"]), np.array(limits["high"]), bits)

    @pandas_udf("binary")
    def approximate(batch: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in cells_of(np.stack(batch), edges)]) if len(batch) else pd.Series([], dtype=object)

    stored = materialize(held.withColumn("cells", approximate("v")), "approximated-vectors")
    for _ in range(rounds):
        sums = (_assign(stored, edges, centroids).groupBy("cluster")
                .agg(F.count(F.lit(1)).alias("n"), *[F.sum(p).alias(f"s{d}") for d, p in enumerate(part)]).collect())
        for cluster, n, *total in sums:
            centroids[cluster] = [s // n for s in total]

    final = [tuple(int(x) for x in c) for c in centroids]
    own = F.get(F.from_json(F.lit(json.dumps(final)), "array<array<bigint>>"), F.col("cluster"))
    assigned = materialize(_assign(stored, edges, centroids)
                           .select("id", "cluster", _distance(F.col("v"), own).alias("distance")), "clusters")
    return assigned, final
