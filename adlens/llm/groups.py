"""Comparing the rows of a group with each other, however large the group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet_in_parts(rows: DataFrame, keys: list[str], spread_by: str, most: int) -> DataFrame:
    """``rows`` with a number ``part``, so that any two rows with equal ``keys``
    share some part and no part has much more than ``most`` rows.

    A group of up to ``most`` rows is one part.  A larger one is cut by a hash
    of ``spread_by``, and every two of its cuts form one part.
    """
    large = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
             .select(*keys, F.ceil(F.col("n") / (most / 2)).cast("int").alias("cuts")))
    own = F.pmod(F.xxhash64(spread_by), F.col("cuts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1),
                        lambda other: F.least(other, own) * F.col("cuts") + F.greatest(other, own))
    parts = F.when(F.col("cuts").isNull(), F.array(F.lit(-1))).otherwise(pairs)
    return rows.join(large, keys, "left").select(*rows.columns, F.explode(parts).alias("part"))


def group_bounds(rows: pa.Table, keys: list[str]) -> list[tuple[int, int]]:
    """Start and end of each run of equal ``keys`` (integer columns without nulls)."""
    if not rows.num_rows:
        return []
    values = np.stack([rows.column(k).to_numpy().astype(np.int64) for k in keys])
    cuts = (np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, rows.num_rows]))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that never cut a run of equal ``keys`` in two, from batches in key order."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = group_bounds(pa.Table.from_batches([batch]), keys)[-1][0]
        same = bool(held) and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if held and not (same and last == 0):
            first = group_bounds(pa.Table.from_batches([batch]), keys)[0][1] if same else 0
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held, batch, last = [], batch.slice(first), last - first
        if last > 0:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(max(last, 0)))
    if held:
        yield pa.Table.from_batches(held)
